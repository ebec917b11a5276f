"""Interleave sources in target proportions using Pfair scheduling (Baruah et al., 1996).

The mixture is a sequence of slots, each holding one block of documents. Block k (0-based) of a
source with share w is released at slot floor(k / w) and is due before slot ceil((k + 1) / w).
Each slot is assigned to the released block with the earliest deadline. This guarantees that after
t slots, every source has received more than t * w - 1 and fewer than t * w + 1 of them.

With integer weights, the schedule repeats every sum(weights) slots. One period is computed from
the weights alone, and each block's slot is derived from it arithmetically. The driver performs
one heap step per slot of that period and writes the slots to a table in batches. The documents
themselves are processed only with DataFrame functions.
"""

from __future__ import annotations

import heapq
import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.joins import LookupTable, get_shuffle_partitions
from postpulse.sources.folders import scratch_folder
from postpulse.sources.scratch import materialize, materialize_with_metrics

# Maximum period for fractional weights. The period for integer weights is unbounded.
MAX_PERIOD = 100_000

# Weights key that pools all sources without an explicit weight into a single source.
OTHERS = None

Weights = Mapping[str | None, float]

_NO_SOURCE_INDEX = -1
_BUCKETS_PER_PARTITION = 8
_SLOTS_PER_WRITE = 2**17


def schedule(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each document a position in the source mixture.

    Adds `weight` (the source's target share), `block` (the document's block within its source,
    in a random order determined by `seed`), that block's `release`, `deadline` and `slot`, and
    the document's `position` and `selected` flag. The mixture ends at the first slot whose source
    has no full block left, since the proportions cannot hold beyond it. Documents before that
    slot are `selected`, and their positions are contiguous from 0.

    A null source is treated as "". A source with a missing or zero weight gets nulls and is not
    selected. A weighted source with no documents ends the mixture at its first slot. Deadline
    ties are broken by source name. Duplicate rows and null ids each get their own position.
    Existing columns with the names above are overwritten. Empty input returns an empty result.
    """
    if block_size < 1:
        raise ValueError("a block must hold a document")
    turns = weights_to_slot_counts(weights)
    period = sum(turns.values())
    sources_df = _build_source_table(docs.sparkSession, turns)

    is_excluded = F.col("source").isin(list(weights.keys() - {OTHERS, *turns}))
    fallback_index = F.when(
        is_excluded | F.lit(OTHERS not in turns), _NO_SOURCE_INDEX
    ).otherwise(len(turns) - 1)
    rows = (
        docs.select(_source_column(), "doc_id", F.struct("*").alias("row"))
        .join(F.broadcast(sources_df.select("source", "lane")), "source", "left")
        .select(F.coalesce("lane", fallback_index).alias("lane"), "doc_id", "row")
    )
    source_counts = LookupTable.of(
        rows.groupBy("lane").agg(F.count("*").alias("supply")), all=F.sum("supply")
    )

    block, slot_count = F.col("block"), F.col("turns")
    # With billions of documents, block * period overflows a BIGINT.
    scaled_block = block.cast("decimal(19, 0)") * period
    deadline = _div(scaled_block + period + slot_count - 1, slot_count)
    incomplete_blocks_df = sources_df.join(
        source_counts.rows, "lane", "left"
    ).withColumn("block", _div(F.coalesce("supply", F.lit(0)), F.lit(block_size)))
    last_deadline = incomplete_blocks_df.agg(F.max(deadline)).first()[0] or 0
    slot_lookup = _build_slot_lookup(
        docs.sparkSession, list(turns.values()), min(period, last_deadline)
    )

    def with_slot(blocks_df: DataFrame) -> DataFrame:
        keyed_df = blocks_df.withColumn("turn", F.col("block") % F.col("turns"))
        slot = _div(F.col("block"), F.col("turns")) * period + F.col("phase")
        return slot_lookup.join_to(keyed_df, ["lane", "turn"], "left").withColumn(
            "slot", slot
        )

    end_slot = with_slot(incomplete_blocks_df).agg(F.min("slot")).first()[0] or 0

    numbered_df = _number_within_sources(rows, source_counts, seed).join(
        F.broadcast(sources_df), "lane", "left"
    )
    scheduled_df = with_slot(
        numbered_df.withColumn("block", _div(F.col("nth"), F.lit(block_size)))
    )
    new_columns = {
        "weight": F.try_divide(slot_count, F.lit(period)),
        "block": F.when(slot_count.isNotNull(), block),
        "release": _div(scaled_block, slot_count),
        "deadline": deadline,
        "slot": F.col("slot"),
        "position": F.col("slot") * block_size + F.col("nth") % block_size,
        "selected": F.coalesce(F.col("slot") < end_slot, F.lit(False)),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return scheduled_df.select(row.alias("row")).select("row.*")


def mix(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Return the documents selected by `schedule`, in order, with their columns unchanged."""
    wrapped_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    scheduled_df = schedule(wrapped_df, weights, block_size, seed)
    return scheduled_df.filter("selected").orderBy("position").select("document.*")


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> dict[str | None, int]:
    """Compute weights that downsample large sources without oversampling any source.

    A source with n documents has weight n up to the mean size m, and m * (n / m) ** exponent
    above it. Weights are document counts, so with a block size of 1, sources up to the mean size
    are kept in full. Fully kept sources with a share below 1 / `MAX_PERIOD` are pooled as
    `OTHERS`, weighted by their combined size. Downsampled sources are never pooled, because their
    excess documents would displace those of the other pooled sources.
    """
    if not 0 <= exponent <= 1:
        raise ValueError("the exponent must lie between 0 and 1")
    counts_df, metrics = materialize_with_metrics(
        docs.groupBy(_source_column()).count(), mean=F.avg("count")
    )
    if metrics["mean"] is None:
        return {}
    tempered = F.ceil(
        metrics["mean"] * F.pow(F.col("count") / metrics["mean"], exponent)
    )
    targets_df = counts_df.withColumn("target", F.least("count", tempered))
    target = F.col("target")
    total = targets_df.agg(F.sum(target)).first()[0]
    source_key = F.when(
        (target * MAX_PERIOD >= total) | (target < F.col("count")), F.col("source")
    )
    return dict(targets_df.groupBy(source_key).agg(F.sum(target)).collect())


def weights_to_slot_counts(weights: Weights) -> dict[str | None, int]:
    """Return each source's number of slots per period, sorted by name with `OTHERS` last.

    Integer weights of any size are represented exactly, as are fractions such as 0.125. Fractions
    that would need more than `MAX_PERIOD` slots are rounded to that period. Raises `ValueError`
    if a positive weight rounds to zero slots.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = sorted(
        filter(weights.get, weights), key=lambda name: (name is OTHERS, name)
    )
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    if any(weight.denominator > 1 for weight in exact_weights):
        period = min(MAX_PERIOD, period)
    turns = {name: round(share * period) for name, share in zip(names, shares)}
    if not all(turns.values()):
        raise ValueError(f"a weight is too small for one slot in {MAX_PERIOD}")
    return turns


def schedule_period(turns: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield (source, block) for each slot in a period, using earliest-deadline-first scheduling."""
    period = sum(turns)
    ready_heap: list[tuple[int, int, int]] = []
    releases = defaultdict(list, {0: [(source, 0) for source in range(len(turns))]})
    for slot in range(period):
        for source, block in releases.pop(slot, ()):
            deadline = -(-(block + 1) * period // turns[source])
            heapq.heappush(ready_heap, (deadline, source, block))
        _, source, block = heapq.heappop(ready_heap)
        yield source, block
        release = (block + 1) * period // turns[source]
        releases[max(release, slot + 1)].append((source, block + 1))


def _build_source_table(
    spark: SparkSession, turns: Mapping[str | None, int]
) -> DataFrame:
    """Build a table of each `source`, its index (`lane`) and its slots per period (`turns`)."""
    sources = [{"source": name, "turns": count} for name, count in turns.items()]
    records = F.from_json(
        F.lit(json.dumps(sources)), "ARRAY<STRUCT<source: STRING, turns: BIGINT>>"
    )
    rows = spark.range(1, numPartitions=1).select(
        F.posexplode(records).alias("lane", "record")
    )
    return materialize(rows.select("lane", "record.*"))


def _build_slot_lookup(
    spark: SparkSession, turns: Sequence[int], length: int
) -> LookupTable:
    """Map (`lane`, `turn`) to its offset in the period (`phase`) for the first `length` slots."""
    folder = scratch_folder(spark, "slots")
    assignments = islice(schedule_period(turns), length)
    for offset in range(0, max(length, 1), _SLOTS_PER_WRITE):
        sources, blocks = np.fromiter(
            islice(assignments, _SLOTS_PER_WRITE), (np.int64, 2)
        ).T
        batch = {
            "lane": sources.astype(np.int32),
            "turn": blocks,
            "phase": offset + np.arange(len(sources)),
        }
        spark.createDataFrame(pa.table(batch)).coalesce(1).write.mode("append").parquet(
            folder.path
        )
    return LookupTable.of(spark.read.parquet(folder.path))


def _number_within_sources(
    rows: DataFrame, source_counts: LookupTable, seed: int
) -> DataFrame:
    """Add `nth`, a 0-based row number within each source, ordered by a seeded hash of `doc_id`.

    Each source is split by hash range into buckets much smaller than a partition. The per-source
    running total covers only the bucket counts, and the rows are shuffled once.
    """
    bucket_size = max(
        1,
        (source_counts.measured["all"] or 0)
        / (_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)),
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(
        2**53
    )
    bucketed_df = source_counts.join_to(rows, ["lane"]).withColumns(
        {
            "lot": sort_key,
            "pile": F.floor(sort_key * F.ceil(F.col("supply") / bucket_size)),
        }
    )
    running_total = F.sum("count").over(Window.partitionBy("lane").orderBy("pile"))
    counts_df = bucketed_df.groupBy("lane", "pile").count()
    offsets = LookupTable.of(
        counts_df.select(
            "lane", "pile", (running_total - F.col("count")).alias("start")
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("lane", "pile").orderBy("lot", "doc_id")
    )
    return offsets.join_to(bucketed_df, ["lane", "pile"]).withColumn(
        "nth", F.col("start") + rank_in_bucket - 1
    )


def _source_column() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")


def _div(value: Column, divisor: Column) -> Column:
    return F.call_function("div", value, divisor)
