"""Serving jobs: the map's marker layer, SSE frames for browsers and the last hour's feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import clock
from postpulse.functions.wire import (
    FEED_FIELDS,
    encode_sse_frame,
    decode_sse_frame,
    decode_utf8,
)
from postpulse.operators.markers import decode_feed, read_markers, style_markers
from postpulse.operators.posts import point_posts
from postpulse.operators.scoring import Scorer
from postpulse.settings import HOUR, TICK
from postpulse.sources.folders import Folder
from postpulse.sources.stores import AppendLog, ExpiringTable
from postpulse.sources.topics import TopicSource
from postpulse.streaming.runner import ProcessBatch, Runner, advance_window

MARKERS_JOB = "markers"
RECENT_JOB = "recent-feed"


def create_marker_layer(folder: Folder) -> AppendLog:
    """Create an append log for styled map markers."""
    return AppendLog(
        folder,
        "msg_id BIGINT, lon DOUBLE, lat DOUBLE, polarity DOUBLE, sentiment STRING, color STRING, "
        "fill_color STRING, fill_opacity DOUBLE, radius BIGINT, caption STRING",
    )


def start_markers(
    runner: Runner, messages: DataFrame, layer: AppendLog, wire_format: str = "tuple"
) -> StreamingQuery:
    """Append a styled marker to the layer for each valid message on the sentiment topic."""
    decoded = decode_feed(messages, wire_format).withColumn(
        "reject_reason", F.when(~F.col("is_marker"), "not_a_marker")
    )
    return runner.start_checked(
        MARKERS_JOB,
        decoded,
        lambda markers, batch_id: layer.append(batch_id, style_markers(markers)),
    )


def create_frame_log(folder: Folder) -> AppendLog:
    """Create an append log for one topic's SSE frames."""
    return AppendLog(
        folder, "topic STRING, msg_id BIGINT, frame STRING, msg_ts TIMESTAMP"
    )


def stream_markers_from_frames(
    frames: AppendLog, wire_format: str = "tuple"
) -> DataFrame:
    """Stream markers from the sentiment topic's SSE frames, as a browser would receive them."""
    messages = frames.follow().withColumn("msg_value", decode_sse_frame("frame"))
    return read_markers(messages, wire_format)


def start_relay(
    runner: Runner, topics: TopicSource, topic: str, frames: AppendLog
) -> StreamingQuery:
    """Wrap each topic message in an SSE frame without parsing it, skipping non-UTF-8 payloads."""
    framed = topics.subscribe(topic, group="relay").select(
        "topic",
        "msg_id",
        encode_sse_frame(decode_utf8("msg_value")).alias("frame"),
        "msg_ts",
    )
    return runner.start(
        f"relay-{topic}",
        framed.filter(F.col("frame").isNotNull()),
        lambda batch_df, batch_id: frames.append(batch_id, batch_df),
    )


class RecentFeed:
    """Retains the sentiment feed for the last `length` of arrival time, so old markers expire."""

    def __init__(
        self, folder: Folder, length: timedelta = HOUR, slide: timedelta = TICK
    ) -> None:
        self._length = length
        self._slide = slide
        schema = "received_at TIMESTAMP, lon DOUBLE, lat DOUBLE, polarity DOUBLE, sentiment STRING"
        self._rows = ExpiringTable(folder, schema, "received_at", length)

    def start(
        self,
        runner: Runner,
        posts: DataFrame,
        scorer: Scorer,
        emit: ProcessBatch | None = None,
    ) -> StreamingQuery:
        """Start consuming posts, passing the full current window to `emit` on each refresh."""
        projected = posts.select("received_at", "text", "coordinates")
        return self._start(runner, projected, partial(point_posts, scorer=scorer), emit)

    def start_on_markers(
        self, runner: Runner, markers: DataFrame, emit: ProcessBatch | None = None
    ) -> StreamingQuery:
        """Like `start`, but for a stream of markers that are already scored."""
        projected = markers.select(F.col("msg_ts").alias("received_at"), *FEED_FIELDS)
        return self._start(runner, projected, lambda df: df, emit)

    def _start(
        self,
        runner: Runner,
        stream: DataFrame,
        to_feed: Callable[[DataFrame], DataFrame],
        emit: ProcessBatch | None,
    ) -> StreamingQuery:
        def refresh_window(batch_df: DataFrame, batch_id: int) -> None:
            window_end = advance_window(
                batch_df, "received_at", self._slide, self._rows.now()
            )
            if window_end is None:
                return
            recent_df = batch_df.filter(
                clock.in_window(
                    "received_at", clock.timestamp_lit(window_end), self._length
                )
            )
            self._rows.add(
                batch_id, to_feed(recent_df).filter(F.isnotnull("lon")), window_end
            )
            window_df = self.read()
            runner.show(RECENT_JOB, batch_id, window_df)
            if emit:
                emit(window_df, batch_id)

        return runner.start(
            RECENT_JOB, runner.with_heartbeat(stream, "received_at"), refresh_window
        )

    def read(self) -> DataFrame:
        """Return the current window: `window_end`, `lon`, `lat`, `polarity` and `sentiment`."""
        window_end = clock.timestamp_lit(self._rows.now()).alias("window_end")
        return self._rows.read().select(window_end, *FEED_FIELDS)
