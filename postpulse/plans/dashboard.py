"""Dashboard storage and serving jobs, and the end-to-end pipelines that populate it."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.boards import explode_leaderboards
from postpulse.operators.markers import decode_feed
from postpulse.operators.pushes import simulate_polling
from postpulse.plans import inputs
from postpulse.settings import Settings
from postpulse.sources.replay import await_all, replay_in_order
from postpulse.sources.tables import read_table, stream_table
from postpulse.sources.topics import FileTopics, RecordedTopics
from postpulse.streaming.application import Application
from postpulse.streaming.boards import (
    create_pushed_leaderboard_store,
    start_push_intake,
)
from postpulse.streaming.runner import Runner
from postpulse.streaming.serving import create_frame_log, start_relay


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the full pipeline from the raw feed through three topics to the leaderboards and map."""
    application = replace(
        _build_application(spark, data_dir, workspace, settings), live_map=False
    )
    application.run(stream_table(spark, data_dir, "feed_lines"))
    return application.dashboard()


def feed_to_live_map(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the pipeline with its relay and return all-time, day and hour sentiment per cell."""
    application = _build_application(spark, data_dir, workspace, settings)
    application.run(stream_table(spark, data_dir, "feed_lines"))
    return application.map_layers.read()


def run_all_outputs(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run both leaderboards and the sentiment feed together, with a restart mid-stream."""
    application = _build_application(spark, data_dir, workspace, settings)
    replay_in_order(
        stream_table(spark, data_dir, "topic_messages", at_once=True),
        "msg_ts",
        lambda stream_df: application.start_analysis(RecordedTopics(stream_df)),
        application.runner.inbox,
    )
    messages = application.topics.read(settings.topics.sentiment)
    published = decode_feed(messages, settings.wire_format)
    sentiment_counts = published.groupBy(F.col("sentiment").alias("label")).agg(
        F.count("*").alias("n"), F.lit("sentiment").alias("output")
    )
    leaderboards = application.board_panels().withColumnRenamed("panel", "output")
    return leaderboards.unionByName(sentiment_counts, allowMissingColumns=True)


def _build_application(
    spark: SparkSession, data_dir: str, workspace: str | None, settings: Settings
) -> Application:
    runner = Runner.catching_up(spark, workspace)
    topics = FileTopics(runner.workspace / "topics")
    return Application(
        runner, topics, inputs.load_lexicon_scorer(spark, data_dir), settings
    )


def board_store_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert pushed leaderboards, keeping the latest valid one of each kind."""
    runner = Runner.catching_up(spark, workspace)
    store = create_pushed_leaderboard_store(runner.workspace / "boards")
    await_all(
        start_push_intake(runner, stream_table(spark, data_dir, "board_pushes"), store)
    )
    return explode_leaderboards(store.read()).select(
        "kind", "rank", "token", "n", "push_id", "received_at"
    )


def board_refresh_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON a polling dashboard receives per leaderboard and hour of the push log."""
    return simulate_polling(read_table(spark, data_dir, "board_pushes"))


def topic_relay_frames(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Relay all three topics as server-sent event (SSE) frames for browsers."""
    runner = Runner.catching_up(spark, workspace)
    sources = {
        inputs.TOPICS.all_posts: inputs.recorded_post_topics(spark, data_dir),
        inputs.TOPICS.point_posts: inputs.recorded_post_topics(spark, data_dir),
        inputs.TOPICS.sentiment: inputs.recorded_sentiment_topic(spark, data_dir),
    }
    frame_logs = {
        topic: create_frame_log(runner.workspace / "frames" / topic)
        for topic in sources
    }
    await_all(
        start_relay(runner, sources[topic], topic, frame_logs[topic])
        for topic in sources
    )
    return reduce(
        DataFrame.unionByName, (log.read() for log in frame_logs.values())
    ).drop("msg_ts")
