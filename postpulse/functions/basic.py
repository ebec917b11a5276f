"""General-purpose helpers missing from the Column API."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding down. Unlike `floor(a / b)`, this is exact for every BIGINT."""
    value = to_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def round_div(value: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero. The divisor must be positive."""
    rounding_offset = F.when(value < 0, -divisor).otherwise(divisor)
    return F.call_function("div", 2 * value + rounding_offset, 2 * divisor)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null `value` to [low, high]."""
    return F.greatest(F.lit(low), F.least(F.lit(high), to_column(value)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark does not eliminate common subexpressions inside higher-order function lambdas, so an
    array referenced there would otherwise be recomputed for each element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def map_values(value: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up `value` in a small mapping, returning null if the key is missing."""
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup_map, to_column(value))
