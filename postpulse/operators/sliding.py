"""Change history for long sliding windows with a short slide interval.

`F.window` duplicates each row for every window containing it: 43,200 times for a 24-hour window
with a 2-second slide. This module instead counts occurrences per tick, then adds each count to a
running total once and subtracts it once. Tick `t` corresponds to the instant `t * slide`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.functions.basic import floor_div
from postpulse.functions.text import token_kind
from postpulse.operators.boards import collect_leaderboards, top_tokens
from postpulse.operators.history import last_tick
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import with_preceding_aggregate
from postpulse.operators.posts import explode_tokens
from postpulse.settings import LIVE_LEADERBOARD, BoardSpec
from postpulse.sources.scratch import materialize

# Periods per window for each pass of leaderboard candidate pruning, from coarse to fine.
_PERIODS_PER_WINDOW = (8, 480)


def token_total_changes(
    posts: DataFrame, time_col: str = "ts", spec: BoardSpec = LIVE_LEADERBOARD
) -> DataFrame:
    """Return `window_end`, `kind`, `token` and the new total `n` when a token's total changes."""
    intervals = _token_total_intervals(
        posts, time_col, spec, last_tick(posts, spec, time_col)
    )
    changed = intervals.filter(F.col("change") != 0)
    window_end = clock.period_index_to_timestamp("since", spec.slide).alias(
        "window_end"
    )
    return changed.select(window_end, "kind", "token", "n")


def board_changes(
    posts: DataFrame, time_col: str = "received_at", spec: BoardSpec = LIVE_LEADERBOARD
) -> DataFrame:
    """Return `window_end`, `kind`, `labels` and `counts` at each tick where the ranking changes.

    Empty leaderboards are skipped, so the previous one remains in effect.
    """
    max_tick = F.lit(
        posts.sparkSession.range(1).select(last_tick(posts, spec, time_col)).first()[0]
    )
    intervals = _token_total_intervals(posts, time_col, spec, max_tick).filter(
        F.col("n") > 0
    )
    for num_periods in _PERIODS_PER_WINDOW:
        intervals = _prune_candidates(
            intervals, max(1, spec.length // spec.slide // num_periods), spec.size
        )
    intervals = materialize(intervals)

    # A leaderboard can only change at the start or end of a candidate's interval.
    boundaries = (
        intervals.select(
            "period", "kind", F.explode(F.array("since", "until")).alias("tick")
        )
        .filter(F.col("tick") <= max_tick)
        .groupBy("period", "kind")
        .agg(F.collect_set("tick").alias("ticks"))
    )
    interval_ticks = F.filter(
        "ticks", lambda tick: (tick >= F.col("since")) & (tick < F.col("until"))
    )
    totals = (
        LookupTable.of(boundaries)
        .join_to(intervals, ["period", "kind"])
        .select("kind", F.explode(interval_ticks).alias("tick"), "token", "n")
    )
    leaderboards = collect_leaderboards(
        top_tokens(totals, ["tick", "kind"], spec.size), ["tick", "kind"]
    )
    tick_labels = F.struct("tick", "labels")
    with_previous = with_preceding_aggregate(
        leaderboards, ["kind"], ["tick"], F.max, tick_labels, "before"
    )
    return with_previous.filter(
        ~F.col("labels").eqNullSafe(F.col("before.labels"))
    ).select(
        clock.period_index_to_timestamp("tick", spec.slide).alias("window_end"),
        "kind",
        "labels",
        "counts",
    )


def _token_total_intervals(
    posts: DataFrame, time_col: str, spec: BoardSpec, max_tick: Column
) -> DataFrame:
    """Return each token's total `n` over the ticks [`since`, `until`), and its `change` at `since`.

    Time is partitioned into blocks of one window length. A block's totals depend only on counts
    from that block and the previous one, so blocks are summed independently. This bounds skew:
    even the most frequent token sends a task at most two rows per tick of a block.
    """
    window_ticks = spec.length // spec.slide
    tick = F.col("tick")
    delta = F.col("move")
    block = F.col("block")
    deltas = (
        explode_tokens(
            posts, (clock.period_index(time_col, spec.slide) + 1).alias("tick")
        )
        .groupBy("token", "tick")
        .agg(F.count("*").alias("move"))
        .select(
            "token",
            F.stack(F.lit(2), tick, delta, tick + window_ticks, -delta).alias(
                "tick", "move"
            ),
        )
        .withColumn("block", floor_div(tick, window_ticks))
    )
    block_window = Window.partitionBy("token", "block").orderBy(tick)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = deltas.withColumns(
        {
            # The counts that expire during a block sum to the window total at the block's start.
            "opening": F.sum(F.greatest(-delta, F.lit(0))).over(full_block_window),
            "moved": F.sum(delta).over(block_window),
            "tick_before": F.lag(tick).over(block_window),
            "move_before": F.lag(delta).over(block_window),
            "tick_after": F.lead(tick).over(block_window),
        }
    )

    def make_interval(*values: Column) -> Column:
        return F.struct(*values).cast(
            "STRUCT<since: LONG, until: LONG, n: LONG, change: LONG>"
        )

    opening_total = F.col("opening")
    prev_tick = F.col("tick_before")
    opening_interval = make_interval(
        F.when(prev_tick.isNull(), block * window_ticks), tick, opening_total, F.lit(0)
    )
    interval_after_delta = make_interval(
        tick,
        F.coalesce("tick_after", (block + 1) * window_ticks),
        opening_total + F.col("moved"),
        delta + F.when(prev_tick == tick, F.col("move_before")).otherwise(0),
    )
    intervals = running_totals.select(
        token_kind("token").alias("kind"),
        "token",
        F.inline(F.array(opening_interval, interval_after_delta)),
    )
    since = F.col("since")
    return intervals.filter((since < F.col("until")) & (since <= max_tick))


def _prune_candidates(intervals: DataFrame, period_ticks: int, top_n: int) -> DataFrame:
    """Split intervals at `period` boundaries and drop those that cannot reach the leaderboard.

    If `top_n` tokens stay at or above a cutoff in the ranking order for a whole period, nothing
    below that cutoff can be on the leaderboard during the period. Only those intervals are dropped.
    """
    period = F.col("period")
    since = F.col("since")
    until = F.col("until")
    overlapping_periods = F.sequence(
        floor_div(since, period_ticks), floor_div(until - 1, period_ticks)
    )
    segments = (
        materialize(intervals.select("kind", "token", "since", "until", "n"))
        .withColumn("period", F.explode(overlapping_periods))
        .withColumn("since", F.greatest(since, period * period_ticks))
        .withColumn("until", F.least(until, (period + 1) * period_ticks))
    )
    min_totals = (
        segments.groupBy("kind", "period", "token")
        .agg(F.min("n").alias("n"), F.sum(until - since).alias("ticks"))
        .filter(F.col("ticks") == period_ticks)
    )
    cutoffs = (
        top_tokens(min_totals, ["period", "kind"], top_n)
        .filter(F.col("rank") == top_n)
        .select(
            "kind", "period", F.col("n").alias("bar"), F.col("token").alias("bar_token")
        )
    )
    n, cutoff = F.col("n"), F.col("bar")
    meets_cutoff = (
        cutoff.isNull()
        | (n > cutoff)
        | ((n == cutoff) & (F.col("token") <= F.col("bar_token")))
    )
    with_cutoffs = LookupTable.of(cutoffs).join_to(segments, ["period", "kind"], "left")
    return with_cutoffs.filter(meets_cutoff).drop("bar", "bar_token")
