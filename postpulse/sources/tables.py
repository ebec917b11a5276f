"""Schemas and readers for input tables, each a `<name>.parquet` file or folder in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from postpulse.sources.folders import Folder

POINT_TYPE = "STRUCT<coordinates: ARRAY<DOUBLE>>"
PLACE_TYPE = (
    "STRUCT<full_name: STRING, place_type: STRING, "
    "bounding_box: STRUCT<coordinates: ARRAY<ARRAY<ARRAY<DOUBLE>>>>>"
)

SCHEMAS = {
    "posts": (
        "post_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, screen_name STRING, lang STRING, "
        f"text STRING, full_text STRING, coordinates {POINT_TYPE}, place {PLACE_TYPE}"
    ),
    "feed_lines": "line_id BIGINT, received_at TIMESTAMP, payload STRING",
    "topic_messages": (
        "msg_id BIGINT, topic STRING, msg_key BINARY, msg_value BINARY, msg_ts TIMESTAMP"
    ),
    "map_messages": "msg_id BIGINT, msg_value STRING, msg_ts TIMESTAMP",
    "board_pushes": (
        "push_id BIGINT, received_at TIMESTAMP, endpoint STRING, "
        "label_list ARRAY<STRING>, count_list ARRAY<BIGINT>"
    ),
    "film_reviews": "review_id BIGINT, text STRING, label STRING",
    "lexicon": "word STRING, role STRING, weight INT",
    "areas": (
        "area_id BIGINT, area_name STRING, west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE, "
        "languages ARRAY<STRING>"
    ),
}

_BATCH_BYTES_PER_CORE = 256 * 2**20
_MAX_FILE_AGE = f"{10_000 * 366}d"


def table_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the location of a table in `data_dir`."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name).path
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Read a table as a `file_stream`, with no guarantee of row order.

    Jobs that require arrival order pass the result through `replay_in_order`.
    """
    # The file source accepts a single file only when the path is a glob pattern.
    pattern = Folder(spark, data_dir) / f"{{{name}.parquet}}"
    return file_stream(spark, at_once).schema(SCHEMAS[name]).parquet(pattern.path)


def file_stream(spark: SparkSession, at_once: bool = False) -> DataStreamReader:
    """Return a reader for unprocessed files, capped at `batch_bytes` per batch unless `at_once`.

    `maxFileAge` is raised because by default Spark skips files more than a week older than the
    latest one, which can affect files moved into the folder.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader if at_once else reader.option("maxBytesPerTrigger", batch_bytes(spark))
    )


def batch_bytes(spark: SparkSession) -> int:
    """Return the target input bytes per micro-batch, scaled to the cluster's parallelism."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
