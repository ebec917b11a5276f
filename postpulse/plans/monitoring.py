"""Feed monitoring jobs: data quality, gaps, latency, duplicates and message loss."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import monitoring, sketches
from postpulse.plans import inputs
from postpulse.sources.replay import await_all, replay_in_order
from postpulse.sources.tables import read_table, stream_table
from postpulse.streaming import deliveries
from postpulse.streaming.runner import Runner
from postpulse.streaming.topic_match import TopicIntervalJoin


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, keep-alives, rate-limit notices and malformed lines per hour."""
    return monitoring.hourly_feed_health(read_table(spark, data_dir, "feed_lines"))


def feed_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed gaps of 15 minutes or more, with their backlog and any preceding rate limit."""
    return monitoring.find_arrival_gaps(read_table(spark, data_dir, "feed_lines"))


def micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and first ten posts of each 2-second micro-batch, by arrival time."""
    return monitoring.summarize_arrival_batches(inputs.all_posts(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of post arrival delay per hour."""
    return sketches.hourly_delay_quantiles(inputs.all_posts(spark, data_dir))


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Deduplicate posts within 24 hours, so redeliveries do not inflate the leaderboards."""
    runner = Runner.catching_up(spark, workspace)
    deduplicated_log = deliveries.create_deduplicated_log(runner.workspace / "passed")
    start_query = partial(
        deliveries.start_redelivery_filter, runner, output=deduplicated_log
    )
    posts = stream_table(spark, data_dir, "posts", at_once=True).select(
        deduplicated_log.columns
    )
    replay_in_order(posts, "received_at", start_query, runner.inbox)
    return deduplicated_log.read()


def stream_late_posts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """List late-arriving posts and whether each can still count towards the leaderboard."""
    runner = Runner.catching_up(spark, workspace)
    late_posts_log = deliveries.create_late_posts_log(runner.workspace / "late")
    start_query = partial(deliveries.start_late_report, runner, output=late_posts_log)
    posts = stream_table(spark, data_dir, "posts", at_once=True)
    post_timestamps = posts.select("post_id", "ts", "received_at")
    replay_in_order(post_timestamps, "received_at", start_query, runner.inbox)
    return late_posts_log.read()


def stream_topic_match(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Join geotagged posts across both post topics to find those missing or delayed on either."""
    runner = Runner.catching_up(spark, workspace)
    interval_join = TopicIntervalJoin(runner.workspace / "matches")
    topics = inputs.recorded_post_topics(spark, data_dir)
    topic_names = inputs.TOPICS
    streams = topics.subscribe(topic_names.all_posts), topics.subscribe(
        topic_names.point_posts
    )
    await_all(interval_join.start(runner, *streams))
    return interval_join.read()
