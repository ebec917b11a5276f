"""Deduplicate redelivered posts and report late arrivals.

Both jobs require batches in arrival order and write out-of-order rows to the rejects log.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import clock
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import with_preceding_aggregate
from postpulse.settings import DAY, LIVE_LEADERBOARD, BoardSpec
from postpulse.sources.folders import Folder
from postpulse.sources.scratch import materialize_with_metrics
from postpulse.sources.stores import AppendLog, ExpiringTable, BatchMetadata
from postpulse.streaming.runner import Runner

DEDUP_JOB = "redeliveries"
LATE_JOB = "late-posts"


def create_deduplicated_log(folder: Folder) -> AppendLog:
    """Create an append log for the output of `start_redelivery_filter`."""
    schema = "post_id BIGINT, received_at TIMESTAMP, ts TIMESTAMP, screen_name STRING, text STRING"
    return AppendLog(folder, schema)


def start_redelivery_filter(
    runner: Runner, posts: DataFrame, output: AppendLog, horizon: timedelta = DAY
) -> StreamingQuery:
    """Drop deliveries whose post was emitted less than `horizon` earlier, by `received_at`.

    `dropDuplicatesWithinWatermark` would evict IDs at the end of whichever batch advances the
    watermark. Here they expire at an exact time, so results do not depend on batch boundaries.
    """
    dedup_state = ExpiringTable(
        runner.state(DEDUP_JOB),
        "post_id BIGINT, passed_at TIMESTAMP",
        "passed_at",
        horizon,
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_arrival = batch_df.agg(F.max(F.unix_micros("received_at"))).first()[0]
        if latest_arrival is None:
            return
        if not output.has(batch_id):
            if dedup_state.now() is not None:
                post_ids = LookupTable.of(batch_df.select("post_id").distinct())
                emitted_by_post = post_ids.join_to(
                    dedup_state.read(), ["post_id"], "left_semi"
                ).groupBy("post_id")
                last_emitted = LookupTable.of(
                    emitted_by_post.agg(F.max("passed_at").alias("passed_at"))
                )
                batch_df = _drop_within_horizon(
                    last_emitted.join_to(batch_df, ["post_id"], "left"), horizon
                )
            output.append(batch_id, deduplicate_deliveries(batch_df, horizon))
        emitted = output.read(batch_id).withColumnRenamed("received_at", "passed_at")
        dedup_state.add(batch_id, emitted, latest_arrival)

    projected = posts.select(output.columns)
    return runner.start_ordered(DEDUP_JOB, projected, deduplicate_batch, "received_at")


def deduplicate_deliveries(posts: DataFrame, horizon: timedelta = DAY) -> DataFrame:
    """Keep each post's first delivery, then the first at least `horizon` after that, and so on.

    Each iteration runs one aggregation over only the posts that still have an eligible delivery.
    """
    results: list[DataFrame] = []
    candidates = posts
    while True:
        earliest = candidates.groupBy("post_id").agg(
            F.min_by(F.struct(*posts.columns), "received_at").alias("row"),
            (
                F.max("received_at")
                >= clock.shift_timestamp(F.min("received_at"), horizon)
            ).alias("again"),
        )
        earliest, metrics = materialize_with_metrics(
            earliest, posts=F.count_if("again")
        )
        results.append(earliest.select("row.*"))
        if not metrics["posts"]:
            return reduce(DataFrame.unionByName, results)
        pending = earliest.filter("again").select(
            "post_id", F.col("row.received_at").alias("passed_at")
        )
        candidates = _drop_within_horizon(
            LookupTable.of(pending).join_to(posts, ["post_id"]), horizon
        )


def _drop_within_horizon(df: DataFrame, horizon: timedelta) -> DataFrame:
    horizon_elapsed = F.col("received_at") >= clock.shift_timestamp(
        "passed_at", horizon
    )
    return df.filter(F.col("passed_at").isNull() | horizon_elapsed).drop("passed_at")


def create_late_posts_log(folder: Folder) -> AppendLog:
    """Create an append log for the output of `start_late_report`."""
    return AppendLog(
        folder,
        "post_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, window_end TIMESTAMP, status STRING",
    )


def start_late_report(
    runner: Runner,
    posts: DataFrame,
    output: AppendLog,
    spec: BoardSpec = LIVE_LEADERBOARD,
) -> StreamingQuery:
    """Report posts that are late relative to the window set by earlier arrivals.

    A post is `late` if its tick has already been published, and `expired` if it predates the
    window start. Posts with the same arrival time do not make each other late, even across
    batches. To support this, each batch's metadata records its last arrival time and the maximum
    event time, both excluding and including the posts that arrived at that instant.
    """
    window_end = clock.next_window_end(F.timestamp_micros("newest"), spec.slide)
    lag_micros = F.unix_micros(window_end) - F.col("time")
    status = F.when(lag_micros > clock.to_micros(spec.length), "expired").otherwise(
        "late"
    )

    def report_late_posts(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = batch_df.select("arrival", "time")
        if metadata := output.note(batch_id - 1):
            arrivals = arrivals.union(
                _arrivals_from_metadata(batch_df.sparkSession, metadata)
            )
        max_event_times = arrivals.groupBy("arrival").agg(F.max("time").alias("time"))
        high_watermarks = LookupTable.of(
            with_preceding_aggregate(
                max_event_times, [], ["arrival"], F.max, F.col("time"), "newest"
            ),
            last=F.max("arrival"),
            before=F.max("newest"),
            through=F.max("time"),
        )
        late_posts = (
            high_watermarks.select("arrival", "newest")
            .join_to(batch_df, ["arrival"])
            .filter(lag_micros > clock.to_micros(spec.slide))
            .withColumns({"window_end": window_end, "status": status})
        )
        output.append(
            batch_id, late_posts.select(output.columns), high_watermarks.measured
        )

    post_times = posts.select(
        "post_id",
        "ts",
        "received_at",
        F.unix_micros("received_at").alias("arrival"),
        F.unix_micros(F.least("ts", "received_at")).alias("time"),
    )
    return runner.start_ordered(LATE_JOB, post_times, report_late_posts, "received_at")


def _arrivals_from_metadata(spark: SparkSession, metadata: BatchMetadata) -> DataFrame:
    """Return up to two (`arrival`, `time`) rows that summarise all earlier batches."""
    last, before, through = (
        F.lit(metadata[key]).cast("long") for key in ("last", "before", "through")
    )
    return (
        spark.range(1)
        .select(F.stack(F.lit(2), last - 1, before, last, through))
        .dropna()
    )
