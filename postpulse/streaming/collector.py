"""Ingest the raw feed into the two post topics."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.decoding import MISSING_FIELD, decode_messages
from postpulse.operators.posts import matches_post_filter
from postpulse.settings import Settings
from postpulse.sources.feed import lines_to_messages, drop_keep_alives
from postpulse.sources.topics import TopicSink
from postpulse.streaming.runner import Runner

JOB = "collector"


def start_collector(
    runner: Runner,
    lines: DataFrame,
    topics: TopicSink,
    settings: Settings = Settings(),
    only: Collection[str] | None = None,
) -> StreamingQuery:
    """Publish the feed lines that match the geofence and language filters, byte for byte.

    All matches go to the all-posts topic, and those with `coordinates` also go to the exact-point
    topic; `only` restricts output to the named topics. Author and text are not validated here.
    Blank keep-alives are dropped, and other lines that are not JSON objects go to the rejects log.
    """
    routes = {
        settings.topics.all_posts: F.col("wanted").isNotNull(),
        settings.topics.point_posts: F.col("wanted").isNotNull()
        & F.col("has_coordinates"),
    }
    messages = lines_to_messages(drop_keep_alives(lines))
    decoded = decode_messages(messages, "lang", "coordinates", "place").select(
        *messages.columns,
        F.nullif("reject_reason", F.lit(MISSING_FIELD)).alias("reject_reason"),
        F.when(
            matches_post_filter(settings.fence, settings.languages), F.col("msg_value")
        ).alias("wanted"),
        F.col("coordinates").isNotNull().alias("has_coordinates"),
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        for topic in only or routes:
            routed = batch_df.filter(routes[topic]).select(
                F.col("wanted").alias("msg_value"), "msg_ts"
            )
            topics.publish(topic, batch_id, routed)

    return runner.start_checked(JOB, decoded, publish_batch)
