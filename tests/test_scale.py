"""Tests for skew-handling operators and job query plans."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import (
    with_row_number,
    top_per_group,
    with_preceding_aggregate,
)
from postpulse.plans import catalog
from postpulse.session import overridden
from tests.rows import values

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 3 > 0, 0).when(F.col("id") > 30, F.col("id") % 100)
    return spark.range(NUM_ROWS, numPartitions=16).withColumn("key", key)


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, nothing_is_small, how):
    names_df = spark.range(0, 100, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert values(LookupTable.of(names_df).join_to(skewed, ["key"], how)) == values(
        skewed.join(names_df, "key", how)
    )


def test_salted_join_distributes_hot_key(spark, skewed, nothing_is_small):
    lookup = LookupTable.of(spark.range(100).toDF("key"))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_max_partition_fraction(lookup.join_to(skewed, ["key"])) < 0.5
        assert get_max_partition_fraction(skewed.join(lookup.rows, "key")) > 0.66


def test_salted_join_distributes_null_keys(spark, skewed, nothing_is_small):
    lookup = LookupTable.of(spark.range(100).toDF("key"))
    mostly_null_df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_max_partition_fraction(lookup.join_to(mostly_null_df, ["key"], "left"))
            < 0.5
        )
        assert (
            get_max_partition_fraction(mostly_null_df.join(lookup.rows, "key", "left"))
            > 0.66
        )


def test_lookup_size_estimate_reflects_content(spark):
    wide_df = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert LookupTable.of(wide_df).measured["bytes"] >= 10_000
    assert (
        LookupTable.of(wide_df.select(F.array("text").alias("texts"))).measured["bytes"]
        >= 10_000
    )
    assert LookupTable.of(wide_df.limit(0)).measured == {"count": 0, "bytes": 0}


def test_running_sum_spans_range_partitions_of_hot_key(skewed, many_partitions):
    summed_df = with_preceding_aggregate(
        skewed, ["key"], ["id"], F.sum, F.col("id"), "before"
    )
    actual = values(summed_df, "key", "id", "before")
    for key in (0, 3, None):
        ids, preceding_sums = zip(*(row[1:] for row in actual if row[0] == key))
        assert preceding_sums == (None, *accumulate(ids[:-1]))
    assert len(actual) == NUM_ROWS


def test_row_number_distributes_hot_key(skewed, many_partitions):
    ranked_df = with_row_number(skewed, ["key"], [F.desc("id")]).filter("rank > 0")
    assert get_max_partition_fraction(ranked_df) < 0.6


@pytest.mark.parametrize("size", [3, 1500])
def test_top_per_group(skewed, size):
    top_rows = values(
        top_per_group(skewed, ["key"], ["id"], size).filter("key = 0"), "rank", "id"
    )
    ids = [row[0] for row in values(skewed.filter("key = 0"), "id")]
    assert top_rows == list(enumerate(ids[:size], start=1))


def test_leaderboard_pushes_down_filters_and_limits_before_shuffle(
    spark, week_dir, capsys
):
    plan = get_query_plan(catalog.get_jobs()["top_hashtags"](spark, week_dir), capsys)
    assert "GreaterThanOrEqual(ts," in plan and "EqualTo(lang,en)" in plan
    assert "row_number(), 10, Partial" in plan
    assert "full_text" not in plan and "full_name" not in plan


def test_scoring_avoids_shuffles_and_python_udfs(spark, week_dir, capsys):
    plan = get_query_plan(
        catalog.get_jobs()["lexicon_polarity"](spark, week_dir), capsys
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("parse_posts", "from_json("),
        ("feed_health", "from_json("),
        ("map_tiles", "split("),
    ],
)
def test_messages_are_parsed_once(spark, week_dir, capsys, name, parser):
    assert (
        get_query_plan(catalog.get_jobs()[name](spark, week_dir), capsys).count(parser)
        == 1
    )


@pytest.mark.parametrize(
    "name", ["area_trending", "mood_surface", "hashtag_pairs", "feed_pauses"]
)
def test_range_and_pair_queries_avoid_nested_loop_joins(spark, week_dir, capsys, name):
    plan = get_query_plan(catalog.get_jobs()[name](spark, week_dir), capsys)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
