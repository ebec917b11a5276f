"""Feed monitoring: hourly health metrics, arrival gaps and batch summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock, text
from postpulse.operators.decoding import MALFORMED, decode_messages, is_accepted
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import top_per_group, with_preceding_aggregate
from postpulse.settings import HOUR, TICK
from postpulse.sources.feed import lines_to_messages

RATE_LIMIT_PAUSE = timedelta(minutes=15)


def hourly_feed_health(lines: DataFrame) -> DataFrame:
    """Count feed lines by class, distinct posts and bytes for each hour of arrival."""
    line_class = (
        F.when(
            F.btrim(F.col("msg_value").cast("string"), F.lit(" \t\r\n")) == "", "blank"
        )
        .when(F.col("reject_reason") == MALFORMED, "malformed")
        .when(is_accepted(), "posts")
        .when(F.col("limit_notice").isNotNull(), "limit")
        .otherwise("other")
    )
    classified = decode_messages(
        lines_to_messages(lines), "post_id", "limit_notice"
    ).select(
        clock.period_start("msg_ts", HOUR).alias("hour_start"),
        line_class.alias("class"),
        F.when(is_accepted(), F.col("post_id")).alias("post_id"),
        F.octet_length("msg_value").alias("bytes"),
    )
    return classified.groupBy("hour_start").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("class") == name).alias(f"n_{name}")
            for name in ("blank", "malformed", "posts", "limit", "other")
        ),
        F.count_distinct("post_id").alias("n_distinct_posts"),
        F.sum("bytes").alias("n_bytes"),
    )


def find_arrival_gaps(
    lines: DataFrame,
    min_gap: timedelta = RATE_LIMIT_PAUSE,
    backlog_window: timedelta = TICK,
) -> DataFrame:
    """Find gaps of at least `min_gap` between arrivals, with a rate-limit flag and backlog count.

    `after_limit` is true if a rate-limit notice arrived at the start of the gap. `n_backlog`
    counts the lines that arrived within `backlog_window` of its end.

    No such gap fits inside a period of length `min_gap`, so only the first and last arrival of
    each period are compared. Only the lines at the start of a gap are parsed.
    """
    periods = lines.groupBy(
        clock.period_index("received_at", min_gap).alias("period")
    ).agg(F.min("received_at").alias("pause_end"), F.max("received_at").alias("last"))
    gaps = with_preceding_aggregate(
        periods, [], ["period"], F.max, F.col("last"), "pause_start"
    ).filter(F.col("pause_end") >= clock.shift_timestamp("pause_start", min_gap))

    # The lines relevant to a gap fall in at most three short time buckets, used as the join key.
    start_bucket, end_bucket = (
        clock.period_index(name, backlog_window)
        for name in ("pause_start", "pause_end")
    )
    buckets = F.array_distinct(F.array(start_bucket, end_bucket, end_bucket + 1))
    gap_lookup = LookupTable.of(
        gaps.select("pause_start", "pause_end", F.explode(buckets).alias("slot"))
    )
    messages = lines_to_messages(lines).withColumn(
        "slot", clock.period_index("msg_ts", backlog_window)
    )
    gap_start_payload = F.when(
        F.col("msg_ts") == F.col("pause_start"), F.col("msg_value")
    )
    boundary_messages = gap_lookup.join_to(messages, ["slot"]).withColumn(
        "msg_value", gap_start_payload
    )
    in_backlog = clock.in_window(
        "msg_ts", clock.shift_timestamp("pause_end", backlog_window), backlog_window
    )
    by_gap = decode_messages(boundary_messages, "limit_notice").groupBy(
        "pause_start", "pause_end"
    )
    return by_gap.agg(
        (F.count("limit_notice") > 0).alias("after_limit"),
        F.count_if(in_backlog).alias("n_backlog"),
    )


def summarize_arrival_batches(
    posts: DataFrame, interval: timedelta = TICK, preview_size: int = 10
) -> DataFrame:
    """Batch posts by arrival time and return each batch's row count, token count and first IDs."""
    batched = posts.withColumn(
        "batch_end", clock.next_window_end("received_at", interval)
    )
    batch_counts = batched.groupBy("batch_end").agg(
        F.count("*").alias("n"),
        F.sum(F.size(text.tokens(F.coalesce("text", F.lit(""))))).alias("n_tokens"),
    )
    arrivals = batched.select("batch_end", "received_at", "post_id")
    first_ids = F.sort_array(F.collect_list(F.struct("rank", "post_id")))["post_id"]
    previews = (
        top_per_group(arrivals, ["batch_end"], ["received_at", "post_id"], preview_size)
        .groupBy("batch_end")
        .agg(F.array_join(first_ids.cast("array<string>"), ",").alias("preview"))
    )
    return batch_counts.join(previews, "batch_end")
