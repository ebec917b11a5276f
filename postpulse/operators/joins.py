"""A many-to-one join that handles key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from postpulse.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 1000

_FIELD_BYTES = 16


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with size metrics, used as the unique-key side of a join."""

    rows: DataFrame
    measured: Mapping[str, Any]

    @classmethod
    def of(cls, rows: DataFrame, **aggregates: Column) -> LookupTable:
        """Materialize `rows`, collecting `count`, `bytes` and any `aggregates` in the same pass."""
        total_bytes = F.coalesce(
            F.sum(sum(map(_estimate_field_bytes, rows.schema), F.lit(0))), F.lit(0)
        )
        return cls(
            *materialize_with_metrics(
                rows, count=F.count("*"), bytes=total_bytes, **aggregates
            )
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.measured["bytes"] <= BROADCAST_BYTES

    def select(self, *columns: Column | str) -> LookupTable:
        """Project or rename columns, keeping the original metrics."""
        return LookupTable(self.rows.select(*columns), self.measured)

    def join_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return a skew-aware `facts.join(self.rows, keys, how)` (inner, left, semi or anti).

        A table of at most `BROADCAST_BYTES` is broadcast. A larger one is shuffled, and the
        `HOT_KEYS` most frequent keys of `facts` are salted by input partition, so their rows stay
        distributed across tasks. Rows with a null join key, which never match, are salted too.
        No other key can hold more than 1 / `HOT_KEYS` of the rows.
        """
        keys = list(keys)
        if self.is_small:
            return facts.join(F.broadcast(self.rows), keys, how)

        num_partitions = get_shuffle_partitions(facts)
        top_key_counts = (
            facts.groupBy(keys).count().orderBy(F.desc("count")).limit(HOT_KEYS)
        )
        hot_keys = F.broadcast(
            materialize(
                top_key_counts.select(*keys, F.lit(num_partitions).alias("_ways"))
            )
        )
        num_salts = F.coalesce("_ways", F.lit(1))
        partition_id = F.spark_partition_id()
        has_null_key = reduce(or_, map(F.isnull, keys))
        salt = F.when(has_null_key, partition_id).otherwise(partition_id % num_salts)
        salted_facts = facts.join(hot_keys, keys, "left").withColumn("_salt", salt)
        salted_lookup = self.rows.join(hot_keys, keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            salted_facts.drop("_ways")
            .join(salted_lookup.drop("_ways"), [*keys, "_salt"], how)
            .drop("_salt")
        )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of one value in bytes, erring on the high side."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        content_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        content_bytes = F.lit(0)
    else:
        content_bytes = 4 * F.octet_length(F.col(field.name).cast("string"))
    return F.coalesce(content_bytes, F.lit(0)).cast("long") + _FIELD_BYTES
