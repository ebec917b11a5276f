"""Balance shard sizes using longest-processing-time (LPT) scheduling.

Groups are processed from largest to smallest, and each is assigned to the least loaded shard.
The maximum shard load is then within a factor of 4/3 of the optimum (Graham, 1969).

The algorithm is sequential, but groups of equal size are interchangeable. The heap therefore runs
over the histogram of group sizes, which has fewer than sqrt(2 * S) rows for a total size S, and
determines how many groups of each size go to each shard. A join then maps groups to shards. The
resulting loads are identical to those from assigning groups one at a time.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.workers import prepare_workers
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import with_row_number
from postpulse.sources.folders import scratch_scope
from postpulse.sources.scratch import materialize

_SLOT_ORDER = ("group", "row.doc_id")
_QUOTA_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        "shards": pa.list_(pa.int32()),
        "last_ranks": pa.list_(pa.int64()),
    }
)


def assign_shards(
    df: DataFrame, shards: int, group_key: Column, size: Column
) -> DataFrame:
    """Add a 0-based `shard` id and `slot`, a contiguous 0-based row number within the shard.

    Rows with the same `group_key` share a shard and get consecutive slots, ordered by `doc_id`.
    Use a short key such as a digest, and pass only the columns needed in the output. `size` is
    a row's integer weight. Ties are broken by lowest group key and lowest shard id, so the result
    does not depend on input partitioning.

    Null keys form one group, and a null or negative size counts as 0. Duplicate rows each get
    their own slot. A group larger than the average shard is still not split, but its rows are
    numbered in parallel. Existing `shard` and `slot` columns are overwritten. Empty input returns
    an empty result.
    """
    members_df = materialize(
        _to_group_members(df, group_key, size).withColumn(
            "tie", F.monotonically_increasing_id()
        )
    )
    ranked_df = with_row_number(
        _with_shard(members_df, shards), ["shard"], [*_SLOT_ORDER, "tie"]
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("rank") - 1)
    )
    return ranked_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, path: str, shards: int, group_key: Column, size: Column
) -> None:
    """Write full rows as Parquet, partitioned into `shard=<n>` folders as in `assign_shards`.

    Each shard is written by multiple tasks, however large the shard or any of its groups is.
    Reading its files in part-number order yields the rows in slot order. Empty shards get no
    folder, an existing `shard` column is overwritten, and `path` must not exist yet.
    """
    members_df = _to_group_members(df, group_key, size).withColumn(
        "row", F.col("row").dropFields("shard")
    )
    with scratch_scope():
        sorted_df = _with_shard(members_df, shards).orderBy("shard", *_SLOT_ORDER)
        sorted_df.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def _to_group_members(df: DataFrame, group_key: Column, size: Column) -> DataFrame:
    return df.select(
        F.struct(group_key.alias("value")).alias("group"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.struct("*").alias("row"),
    )


def _with_shard(members_df: DataFrame, shards: int) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_workers(members_df.sparkSession)
    groups_df = materialize(
        members_df.groupBy("group").agg(F.sum("size").alias("size"))
    )
    quotas = LookupTable.of(
        groups_df.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
        .mapInArrow(
            partial(_plan_quotas, shards=shards),
            "size BIGINT, shards ARRAY<INT>, last_ranks ARRAY<BIGINT>",
        )
    )
    ranked_df = quotas.join_to(
        with_row_number(groups_df, ["size"], ["group"]), ["size"]
    )
    quota_index = F.size(
        F.filter("last_ranks", lambda last_rank: last_rank < F.col("rank"))
    )
    shard_lookup = LookupTable.of(
        ranked_df.select("group", F.get("shards", quota_index).alias("shard"))
    )
    return shard_lookup.join_to(members_df, ["group"])


def _plan_quotas(
    histogram: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """For each size, largest first, yield the assigned shards and each shard's last group rank."""
    heap = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        shard_ids, last_ranks = [], []
        for size, num_groups in zip(
            batch["size"].to_pylist(), batch["count"].to_pylist()
        ):
            quotas = _assign_to_least_loaded(heap, size, num_groups)
            shard_ids.append(list(quotas))
            last_ranks.append(list(accumulate(quotas.values())))
        yield pa.record_batch(
            [batch["size"], shard_ids, last_ranks], schema=_QUOTA_SCHEMA
        )


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter[int]:
    """Assign equal-sized groups to the least loaded shards, updating the (load, shard) heap."""
    if not size:
        return Counter({heap[0][1]: num_groups})
    quotas: Counter[int] = Counter()
    if num_groups > len(heap):
        # Bulk step: sequential assignment would first raise lighter shards to equal `load // size`.
        level_sums = accumulate(sorted(load // size for load, _ in heap))
        target_level = min(
            (num_groups + total) // count for count, total in enumerate(level_sums, 1)
        )
        quotas += {shard: target_level - load // size for load, shard in sorted(heap)}
        heap[:] = sorted((load + size * quotas[shard], shard) for load, shard in heap)
    for _ in range(num_groups - quotas.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        quotas[shard] += 1
    return quotas
