"""Enrich individual posts and publish the sentiment topic that feeds the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.geo import exact_point, has_point
from postpulse.functions.wire import FEED_FIELDS, encode_feed
from postpulse.operators.decoding import MALFORMED, decode_messages
from postpulse.operators.posts import (
    matches_post_filter,
    enrich_place_posts,
    point_posts,
    untruncated_text,
)
from postpulse.operators.scoring import Scorer
from postpulse.settings import Settings
from postpulse.sources.feed import lines_to_messages, drop_keep_alives
from postpulse.sources.folders import Folder
from postpulse.sources.stores import AppendLog
from postpulse.sources.topics import TopicSink
from postpulse.streaming.runner import ProcessBatch, Runner

PLACE_JOB = "place-posts"
POINT_JOB = "point-posts"
SENTIMENT_JOB = "sentiment"
ARCHIVE_JOB = "scored-archive"
NO_POINT = "no_point"


def create_enriched_log(folder: Folder) -> AppendLog:
    """Create an append log for enriched posts."""
    return AppendLog(
        folder,
        "msg_id BIGINT, post_id BIGINT, ts TIMESTAMP, screen_name STRING, lon DOUBLE, lat DOUBLE, "
        "text STRING, polarity DOUBLE, sentiment STRING",
    )


def start_place_posts(
    runner: Runner, messages: DataFrame, scorer: Scorer, output: AppendLog
) -> StreamingQuery:
    """Store each post with its author, place centre, cleaned text and sentiment."""

    def write_batch(posts: DataFrame, batch_id: int) -> None:
        output.append(
            batch_id, enrich_place_posts(posts, scorer).select(output.columns)
        )
        runner.show(PLACE_JOB, batch_id, output.read(batch_id))

    decoded = decode_messages(messages, "post_id", "ts", "place")
    return runner.start_checked(PLACE_JOB, decoded, write_batch)


def start_point_posts(
    runner: Runner, messages: DataFrame, scorer: Scorer, output: AppendLog
) -> StreamingQuery:
    """Store each post that has exact coordinates with its author, cleaned text and sentiment."""

    def write_batch(posts: DataFrame, batch_id: int) -> None:
        output.append(batch_id, point_posts(posts, scorer).select(output.columns))
        runner.show(POINT_JOB, batch_id, output.read(batch_id))

    return runner.start_checked(
        POINT_JOB, _decode_point_posts(messages, "post_id", "ts"), write_batch
    )


def start_sentiment_feed(
    runner: Runner,
    messages: DataFrame,
    scorer: Scorer,
    topics: TopicSink,
    settings: Settings = Settings(),
    also: ProcessBatch | None = None,
) -> StreamingQuery:
    """Publish the position, polarity and sentiment class of each post with exact coordinates.

    Published messages omit the author, ID and text. The optional `also` callback receives each
    full batch of scored posts, for callers that need to store more fields.
    """

    def publish_batch(posts: DataFrame, batch_id: int) -> None:
        scored = point_posts(posts, scorer)
        if also:
            scored = scored.persist()
        try:
            _publish_feed(scored, batch_id, topics, settings)
            runner.show(SENTIMENT_JOB, batch_id, scored.select(*FEED_FIELDS))
            if also:
                also(scored, batch_id)
        finally:
            scored.unpersist()

    if settings.scored_text == "whole":
        decoded = _decode_point_posts(messages, "full_text").withColumn(
            "text", untruncated_text()
        )
    else:
        decoded = _decode_point_posts(messages)
    return runner.start_checked(SENTIMENT_JOB, decoded.drop("full_text"), publish_batch)


def create_scored_archive(folder: Folder) -> AppendLog:
    """Create an append log for the output of `start_scored_archive`."""
    return AppendLog(
        folder,
        "line_id BIGINT, post_id BIGINT, ts TIMESTAMP, screen_name STRING, text STRING, "
        "lon DOUBLE, lat DOUBLE, whole_text STRING, is_extended BOOLEAN, polarity DOUBLE, "
        "sentiment STRING",
    )


def start_scored_archive(
    runner: Runner,
    lines: DataFrame,
    scorer: Scorer,
    archive: AppendLog,
    topics: TopicSink,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Score and archive posts that match the filter, and publish those with exact coordinates.

    Both the original and untruncated text are stored. Malformed lines and matching posts without
    an author or text go to the rejects log.
    """
    text_col = "whole_text" if settings.scored_text == "whole" else "text"

    def write_batch(posts: DataFrame, batch_id: int) -> None:
        scored = scorer.score(posts, text_col)
        archive.append(batch_id, scored.select(archive.columns))
        _publish_feed(scored.filter(F.isnotnull("lon")), batch_id, topics, settings)
        runner.show(ARCHIVE_JOB, batch_id, archive.read(batch_id))

    messages = lines_to_messages(drop_keep_alives(lines))
    fields = ("post_id", "ts", "lang", "full_text", "coordinates", "place")
    is_match_or_malformed = matches_post_filter(settings.fence, settings.languages) | (
        F.col("reject_reason") == MALFORMED
    )
    decoded = (
        decode_messages(messages, *fields)
        .filter(is_match_or_malformed)
        .select(
            *messages.columns,
            *("reject_reason", "post_id", "ts", "screen_name", "text"),
            *exact_point().named(),
            F.col("msg_id").alias("line_id"),
            untruncated_text().alias("whole_text"),
            F.isnotnull("full_text").alias("is_extended"),
        )
    )
    return runner.start_checked(ARCHIVE_JOB, decoded, write_batch)


def _publish_feed(
    scored: DataFrame, batch_id: int, topics: TopicSink, settings: Settings
) -> None:
    feed = scored.select(encode_feed(settings.wire_format).alias("msg_value"), "msg_ts")
    topics.publish(settings.topics.sentiment, batch_id, feed)


def _decode_point_posts(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode messages, also marking posts without exact coordinates as rejected."""
    reason = F.coalesce("reject_reason", F.when(~has_point(), NO_POINT))
    return decode_messages(messages, "coordinates", *columns).withColumn(
        "reject_reason", reason
    )
