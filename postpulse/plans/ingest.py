"""Ingestion jobs that publish, decode and archive the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.archive import FeedArchive, PostArchive
from postpulse.operators.decoding import decode_messages, typed_posts
from postpulse.settings import Settings
from postpulse.sources.folders import workspace_folder
from postpulse.sources.replay import await_all
from postpulse.sources.tables import read_table, stream_table
from postpulse.sources.topics import FileTopics
from postpulse.streaming.collector import start_collector
from postpulse.streaming.runner import Runner


def ingest_all_posts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the feed's English posts inside the city geofence, unchanged."""
    return _collect_topic(
        spark, data_dir, workspace, settings, settings.topics.all_posts
    )


def ingest_point_posts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the city's English posts that have exact coordinates, unchanged."""
    return _collect_topic(
        spark, data_dir, workspace, settings, settings.topics.point_posts
    )


def _collect_topic(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    settings: Settings,
    topic: str,
) -> DataFrame:
    runner = Runner.catching_up(spark, workspace)
    topics = FileTopics(runner.workspace / "topics")
    lines = stream_table(spark, data_dir, "feed_lines")
    await_all(start_collector(runner, lines, topics, settings, only=[topic]))
    value = F.col("msg_value").cast("string").alias("value")
    return decode_messages(topics.read(topic), "post_id").select(
        "topic", "post_id", value
    )


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic message into a typed post, or report why it was rejected."""
    return typed_posts(read_table(spark, data_dir, "topic_messages"))


def post_archive_backfill(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill a day-partitioned post table from the stored feed and quarantine other lines."""
    archive = FeedArchive(workspace_folder(spark, workspace))
    archive.backfill("stored-feed", read_table(spark, data_dir, "feed_lines"))
    return archive.lines().select(
        "line_id",
        "destination",
        "reject_reason",
        "utc_day",
        "post_id",
        "ts",
        "screen_name",
        "text",
    )


def post_archive_merge(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Merge deliveries into an archive with one row per post, one arrival date at a time."""
    archive = PostArchive(workspace_folder(spark, workspace))
    archive.catch_up(stream_table(spark, data_dir, "posts", at_once=True))
    return archive.read()
