"""Derive row order and table fingerprints from a DataFrame's Parquet file metadata."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import with_preceding_aggregate


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Add or replace `position`, the zero-based index of each row in its source Parquet table.

    Spark writes a sorted table in order but may read its files in any order. This recovers the
    order from part file numbers and row indices, sorting only the per-file row counts.
    Rows that are not read from Parquet files get a null position.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        indexed_df = docs.select(
            metadata["file_path"].alias("path"),
            F.xxhash64(metadata["file_path"]).alias("file"),
            metadata["row_index"].alias("index"),
            F.struct("*").alias("row"),
        )
    except AnalysisException:
        return docs.withColumn("position", F.lit(None).cast("long"))
    row_counts_df = indexed_df.groupBy("path", "file").agg(
        (F.max("index") + 1).alias("rows")
    )
    # Part numbers are padded to five digits but can be longer, so sort by path length first.
    offsets_df = with_preceding_aggregate(
        row_counts_df, [], [F.length("path"), "path"], F.sum, F.col("rows"), "start"
    )
    offset_lookup = LookupTable.of(
        offsets_df.select("file", F.coalesce("start", F.lit(0)).alias("start"))
    )
    row = F.col("row").withField("position", F.col("start") + F.col("index"))
    return (
        offset_lookup.join_to(indexed_df, ["file"])
        .select(row.alias("row"))
        .select("row.*")
    )


def fingerprint_tables(*tables: DataFrame) -> str:
    """Return a 16-digit hex hash that changes when a file with rows is added, removed or modified."""

    def hash_file_metadata(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        fields = (
            metadata[name]
            for name in ("file_path", "file_size", "file_modification_time")
        )
        return df.select(F.xxhash64(*fields).alias("file"))

    fingerprint_df = (
        reduce(DataFrame.union, map(hash_file_metadata, tables))
        .distinct()
        .agg(F.bit_xor("file"))
    )
    return f"{(fingerprint_df.first()[0] or 0) % 2**64:016x}"
