"""Helpers for the document schema all operators share: a nullable BIGINT `doc_id` and `text`."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.joins import LookupTable
from postpulse.sources.tables import table_location


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of `<table_name>.parquet` from the data directory."""
    return spark.read.parquet(table_location(spark, data_dir, table_name).path)


def sanitise_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


ROW_KEY_TYPE = "STRUCT<no_id: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"


def filter_kept_rows(docs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row of `docs_df` for each `row_key` flagged as `kept`.

    `flags_df` has one row per row of `docs_df`. Only keys with rows to drop are joined, so the
    texts are not shuffled as long as that key set is small enough to broadcast.
    """
    key_stats_df = flags_df.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = LookupTable.of(
        key_stats_df.filter(~F.col("kept") | (F.col("rows") > 1)),
        repeated=F.count_if("kept"),
    )
    keyed_df = docs_df.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    retained_df = affected_keys.select("row_key").join_to(keyed_df, ["row_key"], "anti")
    if affected_keys.measured["repeated"]:
        duplicate_keys = LookupTable.of(
            affected_keys.rows.filter("kept").select("row_key")
        )
        deduplicated_df = duplicate_keys.join_to(
            keyed_df, ["row_key"], "semi"
        ).dropDuplicates(["row_key"])
        retained_df = retained_df.unionByName(deduplicated_df)
    return retained_df.select("row.*")
