"""Leaderboards pushed by an external publisher.

The dashboard shows the latest valid push of each kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.functions.basic import ColumnOrName, map_values
from postpulse.functions.wire import board_payload
from postpulse.operators.decoding import is_accepted
from postpulse.settings import ENDPOINTS, HOUR, KINDS


def validate_pushes(pushes: DataFrame) -> DataFrame:
    """Add the `kind` of leaderboard that a push updates, and a `reject_reason` if it is invalid."""
    kind = map_values(
        "endpoint", {endpoint: kind for kind, endpoint in ENDPOINTS.items()}
    )
    reason = (
        F.when(kind.isNull(), "unknown_endpoint")
        .when(
            F.col("label_list").isNull() | F.col("count_list").isNull(), "missing_list"
        )
        .when(F.size("label_list") != F.size("count_list"), "unequal_lists")
    )
    return pushes.withColumns({"kind": kind, "reject_reason": reason})


def pushes_to_leaderboards(valid_pushes: DataFrame) -> DataFrame:
    """Convert valid pushes to leaderboards: `kind`, `push_id`, `received_at`, `labels`, `counts`."""
    list_cols = (
        F.col("label_list").alias("labels"),
        F.col("count_list").alias("counts"),
    )
    return valid_pushes.select("kind", "push_id", "received_at", *list_cols)


def get_latest_pushes(
    leaderboards: DataFrame, keys: Sequence[ColumnOrName] = ("kind",)
) -> DataFrame:
    """Return the latest leaderboard received per group, breaking ties by highest `push_id`."""
    leaderboard = F.struct("push_id", "received_at", "labels", "counts")
    latest = F.max_by(leaderboard, F.struct("received_at", "push_id")).alias("_last")
    return leaderboards.groupBy(*keys).agg(latest).select("*", "_last.*").drop("_last")


def simulate_polling(pushes: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Return dashboard poll responses at each multiple of `interval` over the log's time range.

    The log is first deduplicated to one leaderboard per kind and polling period. Each is then
    forward-filled until the next update, starting from an empty leaderboard.
    """
    period = clock.period_index("received_at", interval)
    valid_pushes = validate_pushes(pushes).filter(is_accepted())
    leaderboards = get_latest_pushes(
        pushes_to_leaderboards(valid_pushes), ["kind", (period + 1).alias("since")]
    )
    empty_leaderboards = (
        pushes.agg(F.min(period).alias("since"), (F.max(period) + 1).alias("last_poll"))
        .dropna()
        .withColumn("kind", F.explode(F.lit(list(KINDS))))
    )
    window = Window.partitionBy("kind").orderBy("since")
    valid_through = F.coalesce(
        F.lead("since").over(window) - 1, F.max("last_poll").over(window)
    )
    snapshots = leaderboards.unionByName(
        empty_leaderboards, allowMissingColumns=True
    ).withColumns(
        {"through": valid_through, "payload": board_payload("labels", "counts")}
    )
    polls = snapshots.withColumn("poll", F.explode(F.sequence("since", "through")))
    polled_at = clock.period_index_to_timestamp("poll", interval).alias("polled_at")
    return polls.select(polled_at, "kind", "push_id", "payload")
