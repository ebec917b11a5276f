"""Hourly leaderboard history and trend detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.operators.boards import top_tokens
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import top_per_group
from postpulse.operators.posts import explode_tokens
from postpulse.settings import HASHTAG, HOURLY_LEADERBOARD, KINDS, BoardSpec
from postpulse.sources.scratch import materialize

MAX_WINDOWS_PER_PERIOD = 288


def count_tokens_by_period(
    posts: DataFrame, spec: BoardSpec, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Count occurrences as `n` per `kind`, `token` and `period` (the slide index of `ts`)."""
    tokens = explode_tokens(
        posts, clock.period_index("ts", spec.slide).alias("period"), kinds=kinds
    )
    return tokens.groupBy("kind", "token", "period").agg(F.count("*").alias("n"))


def last_tick(posts: DataFrame, spec: BoardSpec, time_col: str = "ts") -> Column:
    """Return the index of the first tick after the latest post. Tick `t` occurs at `t * slide`."""
    return posts.agg(clock.period_index(F.max(time_col), spec.slide) + 1).scalar()


def explode_window_periods(tick_col: str, spec: BoardSpec) -> Column:
    """Explode a tick into one row per period in its window."""
    return F.explode(
        F.sequence(F.col(tick_col) - _periods_per_window(spec), F.col(tick_col) - 1)
    )


def _periods_per_window(spec: BoardSpec) -> int:
    periods = spec.length // spec.slide
    if periods > MAX_WINDOWS_PER_PERIOD:
        raise ValueError(
            f"{periods} windows overlap; use operators.sliding for so short a slide"
        )
    return periods


def leaderboards_by_tick(
    posts: DataFrame, spec: BoardSpec = HOURLY_LEADERBOARD
) -> DataFrame:
    """Return both leaderboards per tick up to `last_tick`: `tick`, `kind`, `rank`, `token`, `n`."""
    counts = _prune_long_tail(materialize(count_tokens_by_period(posts, spec)), spec)
    return _rank_window_tokens(counts, spec).filter(
        F.col("tick") <= last_tick(posts, spec)
    )


def _rank_window_tokens(counts: DataFrame, spec: BoardSpec) -> DataFrame:
    ticks = F.sequence(F.col("period") + 1, F.col("period") + _periods_per_window(spec))
    totals = (
        counts.withColumn("tick", F.explode(ticks))
        .groupBy("kind", "token", "tick")
        .agg(F.sum("n").alias("n"))
    )
    return top_tokens(totals, ["tick", "kind"], spec.size)


def _prune_long_tail(counts: DataFrame, spec: BoardSpec) -> DataFrame:
    """Drop counts that cannot put a token on any leaderboard, before exploding them into windows.

    Leaderboards built from only each period's top tokens give a lower bound on the true
    last-place counts. If a token's total across all windows containing a period is below the
    lowest of their bounds, it cannot appear on any of their leaderboards.
    """
    num_windows = _periods_per_window(spec)
    top_per_period = top_tokens(counts, ["period", "kind"], spec.size)
    thresholds = (
        _rank_window_tokens(top_per_period, spec)
        .filter(F.col("rank") == spec.size)
        .withColumn("period", explode_window_periods("tick", spec))
        .groupBy("period", "kind")
        .agg(F.when(F.count("*") == num_windows, F.min("n")).alias("bar"))
    )
    overlap_window = (
        Window.partitionBy("token")
        .orderBy("period")
        .rangeBetween(1 - num_windows, num_windows - 1)
    )
    return (
        LookupTable.of(thresholds)
        .join_to(counts, ["period", "kind"], "left")
        .withColumn("at_most", F.sum("n").over(overlap_window))
        .filter(F.col("at_most") >= F.coalesce("bar", F.lit(0)))
        .select(counts.columns)
    )


def build_leaderboard_history(
    posts: DataFrame, spec: BoardSpec = HOURLY_LEADERBOARD
) -> DataFrame:
    """Return both leaderboards per tick, with `previous_rank` for tokens ranked a tick earlier."""
    previous_tick_window = (
        Window.partitionBy("token", "kind").orderBy("tick").rangeBetween(-1, -1)
    )
    return leaderboards_by_tick(posts, spec).select(
        clock.period_index_to_timestamp("tick", spec.slide).alias("window_end"),
        "kind",
        "rank",
        "token",
        "n",
        F.min("rank").over(previous_tick_window).alias("previous_rank"),
    )


def find_leaderboard_streaks(
    posts: DataFrame, spec: BoardSpec = HOURLY_LEADERBOARD
) -> DataFrame:
    """Return one row per run of consecutive ticks in which a token stays on its leaderboard."""
    token_window = Window.partitionBy("token", "kind").orderBy("tick")
    streaks = (
        leaderboards_by_tick(posts, spec)
        .withColumn("spell", F.col("tick") - F.row_number().over(token_window))
        .withColumn("is_last", F.col("tick") == last_tick(posts, spec))
        .groupBy("kind", "token", "spell")
    )
    return streaks.agg(
        clock.period_index_to_timestamp(F.min("tick"), spec.slide).alias("first_end"),
        clock.period_index_to_timestamp(F.max("tick"), spec.slide).alias("last_end"),
        F.count("*").alias("n_hours"),
        F.min("rank").alias("best_rank"),
        F.max("n").alias("peak_n"),
        F.bool_or("is_last").alias("ongoing"),
    ).drop("spell")


def detect_hashtag_spikes(
    posts: DataFrame, spec: BoardSpec = HOURLY_LEADERBOARD
) -> DataFrame:
    """Return the hashtags in each hour whose usage most exceeds their recent baseline.

    `score` is the hour's count divided by one plus the hourly mean of the preceding window.
    Add-one smoothing keeps a hashtag's first use from counting as a spike.
    """
    periods = spec.length // spec.slide
    baseline_window = (
        Window.partitionBy("token").orderBy("period").rangeBetween(-periods, -1)
    )
    spikes = (
        count_tokens_by_period(posts, spec, (HASHTAG,))
        .withColumn("n_before", F.coalesce(F.sum("n").over(baseline_window), F.lit(0)))
        .withColumn("score", periods * F.col("n") / (F.col("n_before") + periods))
        .filter(F.col("score") > 1)
    )
    top_spikes = top_per_group(
        spikes, ["period"], [F.desc("score"), "token"], spec.size
    )
    hour_start = clock.period_index_to_timestamp("period", spec.slide).alias(
        "hour_start"
    )
    return top_spikes.select(hour_start, "rank", "token", "n", "n_before", "score")
