"""Test source mixing against a slot-by-slot reference schedule, and its fairness guarantee."""

import math
from collections import Counter
from fractions import Fraction
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postpulse.llm import mixing
from tests.llm.samples import with_clashing_columns

SCHEMA = "doc_id BIGINT, source STRING"


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), SCHEMA)


def reference_schedule(weights, blocks):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    scheduled_counts, order = Counter(), []
    while True:
        released = [
            name
            for name in sorted(shares)
            if scheduled_counts[name] // shares[name] <= len(order)
        ]
        name = min(
            released,
            key=lambda name: math.ceil((scheduled_counts[name] + 1) / shares[name]),
        )
        if scheduled_counts[name] == blocks[name]:
            return order
        scheduled_counts[name] += 1
        order.append(name)


@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
def test_each_source_stays_within_one_block_of_its_share(slot_counts):
    scheduled_counts = Counter()
    for elapsed_slots, (source, block) in enumerate(
        mixing.schedule_period(slot_counts), 1
    ):
        assert block == scheduled_counts[source]
        scheduled_counts[source] += 1
        for i, slot_count in enumerate(slot_counts):
            assert abs(
                scheduled_counts[i] * sum(slot_counts) - elapsed_slots * slot_count
            ) < sum(slot_counts)


@pytest.mark.parametrize("block_rows", [1, 4])
def test_schedule_is_earliest_deadline_first(spark, many_partitions, block_rows):
    weights = {"hot": 7, "b": 3, "c": 1, "d": 1}
    sizes = {"hot": 900, "b": 150, "c": 43, "d": 80}
    docs = make_corpus(spark, {**sizes, "unwanted": 5})
    scheduled = mixing.schedule(docs, weights, block_rows).collect()
    selected = sorted(
        (row for row in scheduled if row.selected), key=lambda row: row.position
    )

    order = reference_schedule(
        weights, {name: size // block_rows for name, size in sizes.items()}
    )
    assert [row.source for row in selected] == [
        name for name in order for _ in range(block_rows)
    ]
    assert [row.position for row in selected] == list(range(len(selected)))
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert sorted(row.doc_id for row in scheduled) == list(range(1178))
    excluded = {
        (row.slot, row.selected) for row in scheduled if row.source == "unwanted"
    }
    assert excluded == {(None, False)}


def test_mix_orders_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None), (2, None), (3, "")]
    rows += [(4, "x"), (5, "y"), (6, "z")]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    mixed = mixing.mix(docs, {"": 0.25, "a": 0.25, mixing.OTHERS: 0.25, "z": 0})
    assert mixed.columns == docs.columns
    sources = [row.source or "" for row in mixed.collect()]
    assert [source.replace("y", "x") for source in sources] == ["", "a", "x"] * 2 + [
        "",
        "a",
    ]


def test_tempered_weights_downsample_large_source_and_pool_tiny_sources(
    spark, monkeypatch
):
    docs = make_corpus(spark, {"hot": 400, "b": 58, "c": 40, "tiny": 1, None: 1})
    weights = mixing.tempered_weights(docs)
    assert weights == {"hot": 200, "b": 58, "c": 40, "tiny": 1, "": 1}
    sources = [row.source or "" for row in mixing.mix(docs, weights).collect()]
    assert sources == reference_schedule(weights, weights | {"hot": 400})
    assert Counter(sources[:300]) == weights
    monkeypatch.setattr(mixing, "MAX_PERIOD", 150)
    assert mixing.tempered_weights(docs) == {
        "hot": 200,
        "b": 58,
        "c": 40,
        mixing.OTHERS: 2,
    }


def test_small_uneven_sources_are_fully_retained_in_large_corpus(spark):
    small_sizes = {"a": 20_011, "b": 19_997, "c": 91, "d": 7, "e": 3, "f": 1}
    source_dfs = (
        spark.range(size).selectExpr("id AS doc_id", f"'{name}' AS source")
        for name, size in {**small_sizes, "hot": 200_000}.items()
    )
    docs = reduce(lambda acc, df: acc.union(df), source_dfs)
    weights = mixing.tempered_weights(docs)
    selected = mixing.schedule(docs, weights).where("selected").toPandas()
    selected_counts = Counter(selected.source)
    assert {name: selected_counts[name] for name in small_sizes} == small_sizes
    assert selected_counts["hot"] >= weights["hot"] == 82_827
    assert len(selected) > mixing.MAX_PERIOD
    assert sorted(selected.position) == list(range(len(selected)))
    assert (
        (selected.release <= selected.slot) & (selected.slot < selected.deadline)
    ).all()


def test_long_period_schedule_is_earliest_deadline_first(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_PERIOD", 50)
    monkeypatch.setattr(mixing, "_SLOTS_PER_WRITE", 64, raising=False)
    sizes = {"a": 101, "b": 37, "c": 11, "d": 5}
    sources = [
        row.source for row in mixing.mix(make_corpus(spark, sizes), sizes).collect()
    ]
    assert Counter(sources) == sizes
    assert sources == reference_schedule(sizes, sizes)


def test_downsampled_sources_are_not_pooled_with_fully_retained_sources(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_PERIOD", 2)
    docs = make_corpus(spark, {"a": 20, "b": 20, "c": 3, "d": 1, "e": 1})
    assert mixing.tempered_weights(docs) == {"a": 14, "b": 14, mixing.OTHERS: 5}


def test_large_integer_weights_are_applied_exactly(spark):
    weights = {"a": 2 * 10**18 + 1, "b": 10**18}
    sizes = {"a": 20, "b": 7}
    assert mixing.weights_to_slot_counts(weights) == weights
    sources = [
        row.source for row in mixing.mix(make_corpus(spark, sizes), weights).collect()
    ]
    assert sources == reference_schedule(weights, sizes)


def test_rejects_invalid_weights():
    for weights in ({"a": -1}, {"a": math.nan}, {"a": 1, "b": 1e-9}):
        with pytest.raises(ValueError):
            mixing.weights_to_slot_counts(weights)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    docs = spark.range(0).selectExpr("id AS doc_id", "'a' AS source")
    assert mixing.mix(docs, mixing.tempered_weights(docs)).count() == 0
    plan = (
        mixing.mix(make_corpus(spark, {"a": 3}), {"a": 1})
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
