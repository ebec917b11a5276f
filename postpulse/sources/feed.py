"""Readers for the raw feed: text files with one message per line, usually a JSON post."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import file_stream

FEED_TOPIC = "feed"


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files into a DataFrame of `line_id`, `received_at` and `payload`."""
    return _to_feed_lines(spark.read.text(path))


def stream_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream feed files as they arrive in a folder, producing the rows of `read_feed_files`."""
    return _to_feed_lines(file_stream(spark).text(path))


def _to_feed_lines(text_df: DataFrame) -> DataFrame:
    """Assign each line an ID and use its file's modification time as the arrival time.

    The ID is a hash of the file path, the split's start offset and the line number in the split.
    Text files have no row index, so a pandas UDF numbers the lines. Only the split ID is sent to
    Python, not the text.
    """

    @F.pandas_udf("long")
    def index_in_split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        last_split_id, offset = None, 0
        for batch in batches:
            line_numbers = batch.groupby(batch).cumcount() + offset * (
                batch == last_split_id
            )
            last_split_id = batch.iloc[-1]
            offset = line_numbers.iloc[-1] + 1
            yield line_numbers

    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return text_df.select(
        F.xxhash64(split_id, index_in_split.asNondeterministic()(split_id)).alias(
            "line_id"
        ),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )


def drop_keep_alives(lines: DataFrame) -> DataFrame:
    """Filter out blank keep-alive lines."""
    return lines.where(F.col("payload").rlike(r"[^ \t\r\n]"))


def lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert feed lines to the topic message schema so both can share one decoder."""
    return lines.select(
        F.lit(FEED_TOPIC).alias("topic"),
        F.col("line_id").alias("msg_id"),
        F.col("payload").cast("binary").alias("msg_value"),
        F.col("received_at").alias("msg_ts"),
    )
