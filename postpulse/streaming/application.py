"""The end-to-end application: collection, analysis and serving, connected by three topics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.basic import map_values
from postpulse.operators.boards import explode_leaderboards
from postpulse.operators.scoring import Scorer
from postpulse.settings import PANELS, Settings
from postpulse.sources.receivers import Receiver
from postpulse.sources.replay import await_all
from postpulse.sources.stores import AppendLog
from postpulse.sources.topics import TopicTransport, TopicSource
from postpulse.streaming.boards import LEADERBOARDS_JOB, BoardStore, start_leaderboards
from postpulse.streaming.collector import start_collector
from postpulse.streaming.enrichment import SENTIMENT_JOB, start_sentiment_feed
from postpulse.streaming.map_layers import MapLayers
from postpulse.streaming.runner import ProcessBatch, Runner
from postpulse.streaming.serving import (
    MARKERS_JOB,
    RecentFeed,
    create_frame_log,
    stream_markers_from_frames,
    create_marker_layer,
    start_markers,
    start_relay,
)

LEADERBOARDS_FOLDER = "boards"
MARKERS_FOLDER = "markers"
FRAMES_FOLDER = "frames"
LAYERS_FOLDER = "map-layers"
RECENT_FOLDER = "last-hour"


@dataclass(frozen=True)
class Application:
    """Orchestrates seven streaming jobs, each resuming independently from its own checkpoint.

    feed -> collector -> all-posts topic   -> leaderboards -> leaderboard store and receiver
                      -> exact-point topic -> sentiment    -> sentiment topic
    sentiment topic -> marker layer
                    -> relay -> frames -> per-cell sentiment
                                       -> last-hour feed -> `on_last_hour`

    If `live_map` is False, the relay and its two downstream jobs are skipped.
    """

    runner: Runner
    topics: TopicTransport
    scorer: Scorer
    settings: Settings = Settings()
    receiver: Receiver | None = None
    on_last_hour: ProcessBatch | None = None
    live_map: bool = True

    @cached_property
    def boards(self) -> BoardStore:
        """The leaderboard store."""
        return BoardStore(self.runner.workspace / LEADERBOARDS_FOLDER)

    @cached_property
    def markers(self) -> AppendLog:
        """The stored marker layer."""
        return create_marker_layer(self.runner.workspace / MARKERS_FOLDER)

    @cached_property
    def frames(self) -> AppendLog:
        """The log of sentiment messages encoded as frames for browser clients."""
        return create_frame_log(self.runner.workspace / FRAMES_FOLDER)

    @cached_property
    def map_layers(self) -> MapLayers:
        """The map layers holding per-cell sentiment."""
        return MapLayers(
            self.runner.workspace / LAYERS_FOLDER, self.settings.board.slide
        )

    @cached_property
    def last_hour(self) -> RecentFeed:
        """The feed of markers from the last hour."""
        return RecentFeed(
            self.runner.workspace / RECENT_FOLDER, slide=self.settings.board.slide
        )

    def run(self, lines: DataFrame | None) -> None:
        """Run all stages on a stream of feed lines. Pass None if topics are populated externally.

        If the runner has a refresh interval, the stages run concurrently until stopped or one fails.
        Otherwise they run sequentially, and the call returns once the last stage has caught up.
        """
        stages = [self.start_analysis, self.start_serving]
        if self.live_map:
            stages.append(self.start_map)
        if lines is not None:
            stages.insert(0, lambda: self.start_collection(lines))
        if self.runner.refresh is None:
            if self.settings.starting == "latest":
                # Pin the analysis starting offsets first, or it would skip what this run collects.
                stages.insert(0, self.start_analysis)
            for start_stage in stages:
                await_all(start_stage())
        else:
            await_all(
                query for start_stage in reversed(stages) for query in start_stage()
            )

    def start_collection(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start the collector, which publishes the feed to both post topics."""
        return [start_collector(self.runner, lines, self.topics, self.settings)]

    def start_analysis(self, source: TopicSource | None = None) -> list[StreamingQuery]:
        """Start the leaderboard and sentiment jobs, reading post topics from `source` if given."""
        source = source or self.topics
        settings = self.settings
        posts = source.subscribe(
            settings.topics.all_posts, settings.starting, LEADERBOARDS_JOB
        )
        point_posts = source.subscribe(
            settings.topics.point_posts, settings.starting, SENTIMENT_JOB
        )
        return [
            start_leaderboards(
                self.runner, posts, self.boards, settings.board, receiver=self.receiver
            ),
            start_sentiment_feed(
                self.runner, point_posts, self.scorer, self.topics, settings
            ),
        ]

    def start_serving(self) -> list[StreamingQuery]:
        """Stream the sentiment topic to the marker layer and, if enabled, the live map relay."""
        topic = self.settings.topics.sentiment
        messages = self.topics.subscribe(topic, group=MARKERS_JOB)
        queries = [
            start_markers(
                self.runner, messages, self.markers, self.settings.wire_format
            )
        ]
        if self.live_map:
            queries.append(start_relay(self.runner, self.topics, topic, self.frames))
        return queries

    def start_map(self) -> list[StreamingQuery]:
        """Start the jobs that update per-cell sentiment and the last-hour feed from the frames."""
        markers = stream_markers_from_frames(self.frames, self.settings.wire_format)
        return [
            self.map_layers.start(self.runner, markers),
            self.last_hour.start_on_markers(self.runner, markers, self.on_last_hour),
        ]

    def board_panels(self) -> DataFrame:
        """Return `panel`, `label`, `rank` and `n` for each current leaderboard entry."""
        return explode_leaderboards(self.boards.current()).select(
            map_values("kind", PANELS).alias("panel"),
            F.col("token").alias("label"),
            "rank",
            "n",
        )

    def dashboard(self) -> DataFrame:
        """Return `board_panels` plus a `map` panel of marker counts by sentiment and `color`."""
        by_sentiment = self.markers.read().groupBy(
            F.col("sentiment").alias("label"), "color"
        )
        legend = by_sentiment.agg(F.count("*").alias("n"), F.lit("map").alias("panel"))
        return self.board_panels().unionByName(legend, allowMissingColumns=True)
