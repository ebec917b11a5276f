"""Materialize intermediate results for reuse or to truncate lineage between iterations."""

from __future__ import annotations

from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation

from postpulse.sources.folders import ManagedFolders, scratch_folder

_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolders] = (
    WeakKeyDictionary()
)


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Eagerly write `rows` to shared scratch storage and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size
    of the result instead of an estimate that grows with every join. If `lasting` is set, the
    result outlives the enclosing `scratch_scope`.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows", lasting)
    rows.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders.setdefault(materialized_df, ManagedFolders()).add(folder)
    return materialized_df


def release_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again, e.g. in a loop."""
    for df in materialized_dfs:
        _materialized_folders.pop(df).remove_except(set())


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the given aggregates over all rows in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get
