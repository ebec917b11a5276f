"""Projections that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so filters and joins reuse their values.

    Spark pushes a filter below a projection by inlining the projected expressions at every
    reference, which would parse a message several times. A filter cannot be pushed below a
    generator that it depends on, so the values are passed through one. Filters on the other
    columns are still pushed down to the scan.
    """
    projected = rows.withColumns(
        {f"_once_{name}": value for name, value in columns.items()}
    )
    values = F.struct(*(F.col(f"_once_{name}").alias(name) for name in columns))
    return projected.select(*rows.columns, F.inline(F.array(values)))
