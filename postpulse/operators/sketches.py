"""Approximate aggregations using Spark's mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock, geo, text
from postpulse.operators.history import leaderboards_by_tick, explode_window_periods
from postpulse.operators.joins import LookupTable
from postpulse.operators.posts import explode_tokens
from postpulse.settings import HOUR, HOURLY_LEADERBOARD, BoardSpec

# 2^14 registers give a distinct count a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# The error of a frequent-items sketch with k counters is at most this factor times total / k.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_FAN_IN = 64


def _author_sketch() -> Column:
    """Aggregate authors into an HLL sketch, hashing them first because it skips empty strings."""
    author_hash = F.xxhash64(text.account_name("screen_name"))
    return F.hll_sketch_agg(
        F.when(F.col("screen_name").isNotNull(), author_hash), _HLL_BITS
    )


def find_heavy_hitters(
    posts: DataFrame, share: float = 1 / 200, slack: float = 1 / 1000
) -> DataFrame:
    """Return the tokens that account for at least `share` of occurrences per day and kind.

    There are no false negatives, no token below `share - slack` is returned, and the error in
    `n_estimate` is at most `slack / 2` times the exact `total`. Sketches are merged in two stages
    so that a day's reduce task does not receive one from every map task.
    """
    if not 0 < slack < share <= 1:
        raise ValueError(
            "the slack must lie between 0 and the share, and the share be at most 1"
        )
    num_counters = F.lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR / slack))
    max_items = F.lit(math.ceil(1 / (share - slack)))
    salt = (F.spark_partition_id() % _MERGE_FAN_IN).alias("way")
    partial_sketches = (
        explode_tokens(posts, clock.utc_day("ts").alias("utc_day"), salt)
        .groupBy("utc_day", "kind", "way")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("token"), num_counters
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    daily_sketches = partial_sketches.groupBy("utc_day", "kind").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    )
    estimates = daily_sketches.select(
        "utc_day", "kind", top_items.alias("token", "n_estimate"), "total"
    )
    return estimates.filter(F.col("n_estimate") >= (share - slack / 2) * F.col("total"))


def estimate_leaderboard_reach(
    posts: DataFrame, spec: BoardSpec = HOURLY_LEADERBOARD
) -> DataFrame:
    """Return hourly leaderboard entries with approximate distinct author counts.

    Sketches are built once per token and hour, and only where a leaderboard requires them.
    """
    required_periods = LookupTable.of(
        leaderboards_by_tick(posts, spec)
        .withColumn("period", explode_window_periods("tick", spec))
        .groupBy("token", "period")
        .agg(F.collect_list(F.struct("tick", "kind", "n")).alias("entries"))
    )
    join_keys = ["token", "period"]
    occurrences = explode_tokens(
        posts, "screen_name", clock.period_index("ts", spec.slide).alias("period")
    )
    matched_occurrences = required_periods.select(*join_keys).join_to(
        occurrences, join_keys
    )
    sketches = matched_occurrences.groupBy(join_keys).agg(
        _author_sketch().alias("authors")
    )
    return (
        required_periods.join_to(sketches, join_keys)
        .select("token", "authors", F.inline("entries"))
        .groupBy(
            clock.period_index_to_timestamp("tick", spec.slide).alias("window_end"),
            "kind",
            "token",
            "n",
        )
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_estimate")
        )
    )


def cell_profiles(points: DataFrame) -> DataFrame:
    """Estimate distinct authors and polarity quartiles per grid cell.

    Expects scored posts with `lon` and `lat`.
    """
    quartiles = F.percentile_approx("polarity", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return points.groupBy(*geo.grid_cell_columns(geo.Position.of())).agg(
        F.count("*").alias("n"),
        F.hll_sketch_estimate(_author_sketch()).alias("authors_estimate"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("p25", "p50", "p75"))
        ),
    )


def hourly_delay_quantiles(posts: DataFrame) -> DataFrame:
    """Return the quantiles and maximum of ingestion delay per arrival hour, in microseconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return posts.groupBy(
        clock.period_start("received_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n"),
        *(quantiles[index].alias(f"p{p}_us") for index, p in enumerate((50, 95, 99))),
        F.max(delay).alias("max_us"),
    )
