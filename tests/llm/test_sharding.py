"""Test shard assignment against a sequential greedy reference implementation."""

import heapq
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postpulse.llm.sharding import _assign_to_least_loaded, assign_shards, write_shards
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id BIGINT, group STRING, size BIGINT"
LOADS = st.lists(st.integers(0, 300), min_size=1, max_size=8)


def reference_assignment(loads, sizes):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assignments[shard, size] += 1
    return assignments, sorted(heap)


@given(LOADS, st.integers(0, 20), st.integers(1, 99))
def test_bulk_assignment_matches_sequential_assignment(loads, size, num_groups):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = {
        (shard, size): count
        for shard, count in _assign_to_least_loaded(heap, size, num_groups).items()
    }
    assert (assignments, sorted(heap)) == reference_assignment(
        loads, [size] * num_groups
    )


def test_groups_are_colocated_and_loads_match_reference(spark, small_batches):
    rng = random.Random(4)
    rows = [(i, f"g{rng.randrange(300)}", int(400 ** rng.random())) for i in range(500)]
    rows += [(1000 + i, "hot", 5) for i in range(300)]
    rows += [(2000 + i, f"tie{i}", 16) for i in range(200)]
    rows += [
        (None, None, 7),
        (None, None, 7),
        (1, "unsized", None),
        (2, "negative", -3),
    ]
    input_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assigned_rows = assign_shards(input_df, 7, F.col("group"), F.col("size")).collect()

    assert Counter(
        (row.doc_id, row.group, row.size) for row in assigned_rows
    ) == Counter(rows)
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assigned_rows:
        group_sizes[row.shard, row.group] += max(row.size or 0, 0)
        slots_by_shard[row.shard].append(row.slot)
    assert len(group_sizes) == len({group for _, group, _ in rows})
    assignments = Counter((shard, size) for (shard, _), size in group_sizes.items())
    assert assignments == reference_assignment([0] * 7, group_sizes.values())[0]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    hot_key_slots = [
        row.slot for row in sorted(row for row in assigned_rows if row.group == "hot")
    ]
    assert hot_key_slots == list(range(hot_key_slots[0], hot_key_slots[0] + 300))


def test_shard_files_contain_full_rows_in_slot_order(spark, many_partitions, tmp_path):
    rng = random.Random(17)
    path = str(tmp_path / "shards")
    rows = [
        (i, random_text(rng, 40) if i % 3 else "a copy") for i in range(300)
    ] + EDGE_CASE_DOCUMENTS
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "shard", F.lit("old")
    )
    shard_args = 3, F.xxhash64("text"), F.octet_length("text")
    write_shards(docs, path, *shard_args)

    written_rows = [
        (file.parent.name, row["doc_id"], row["text"], row["row"])
        for file in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assigned_rows = assign_shards(docs, *shard_args).sort("shard", "slot").collect()
    assert written_rows == [
        (f"shard={row.shard}", row.doc_id, row.text, "mine") for row in assigned_rows
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs.limit(0), path, *shard_args)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert assign_shards(empty_df, 3, F.col("group"), F.col("size")).count() == 0
