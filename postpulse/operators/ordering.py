"""Skew-resistant rankings and running aggregates that spread large groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.basic import ColumnOrName
from postpulse.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    top_n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based rank in `rank_col`.

    Spark applies the limit in every map task before the shuffle (`WindowGroupLimit`), so a
    group's task receives at most `top_n` rows from each. This applies to limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`; larger ones fall back to `with_row_number`.
    """
    if top_n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(df, keys, order_by, rank_col).filter(
            F.col(rank_col) <= top_n
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("long"))


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` as `agg_fn` of `value` over a group's preceding rows (null for the first).

    `agg_fn` must be `F.sum`, `F.min` or `F.max`, and `order_by` must have no ties. Rows are
    range-partitioned about evenly, so a large group spans many partitions. Each partition gets
    one carry-in row that aggregates the preceding partitions, and is then processed independently.
    Only the carry-in rows, at most one per shuffle partition, are combined in a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_value", value)

    def aggregate_preceding(window: Window) -> Column:
        return agg_fn("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    carry_in = (
        partitioned.groupBy(*keys, "_range")
        .agg(agg_fn("_value").alias("_value"))
        .withColumn(
            "_value", aggregate_preceding(Window.partitionBy(*keys).orderBy("_range"))
        )
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy("_is_row", *order_by)
    return (
        partitioned.withColumn("_is_row", F.lit(True))
        .unionByName(
            carry_in.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumn(output_col, aggregate_preceding(partition_window))
        .filter("_is_row")
        .drop("_range", "_value", "_is_row")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    counted = with_preceding_aggregate(df, keys, order_by, F.sum, F.lit(1), output_col)
    return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)
