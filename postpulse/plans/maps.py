"""Sentiment map jobs: markers, grid cells, tiles, surfaces and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import cells, events, markers, sketches
from postpulse.plans import inputs
from postpulse.sources.replay import await_all, replay_in_order
from postpulse.sources.tables import stream_table
from postpulse.streaming.cell_mood import CellSentimentWindows, SentimentAlerts
from postpulse.streaming.runner import Runner
from postpulse.streaming.serving import create_marker_layer, start_markers


def area_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per grid cell from posts with exact coordinates."""
    return cells.aggregate_cell_sentiment(inputs.read_scored_points(spark, data_dir))


def place_spread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cell sentiment, distributing each post without coordinates across its place."""
    posts = inputs.read_english_posts(spark, data_dir)
    return cells.weighted_cell_sentiment(
        posts, inputs.load_lexicon_scorer(spark, data_dir)
    )


def mood_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent cells with the same sentiment into regions."""
    return cells.find_sentiment_regions(inputs.read_scored_points(spark, data_dir))


def local_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtags that are overrepresented among each grid cell's authors."""
    return cells.find_distinctive_hashtags(inputs.all_posts(spark, data_dir))


def local_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local spikes in active authors, with the subject and sentiment of each event."""
    return events.detect_gatherings(
        inputs.all_posts(spark, data_dir), inputs.load_lexicon_scorer(spark, data_dir)
    )


def approx_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct author count and sentiment spread of each cell."""
    return sketches.cell_profiles(inputs.read_scored_points(spark, data_dir))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate markers per tile and zoom level, so the map scales to millions of markers."""
    return markers.build_tile_pyramid(inputs.read_stored_markers(spark, data_dir))


def mood_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed sentiment surface from the markers' overlapping 200-metre circles."""
    return markers.aggregate_by_grid_node(inputs.read_stored_markers(spark, data_dir))


def map_marker_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to twenty markers per cell, weighted to preserve each cell's sentiment."""
    return markers.sample_per_cell(inputs.read_stored_markers(spark, data_dir))


def map_markers_live(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stream the sentiment topic into an append-only layer of coloured, captioned markers."""
    runner = Runner.catching_up(spark, workspace)
    layer = create_marker_layer(runner.workspace / "markers")
    messages = inputs.recorded_sentiment_topic(spark, data_dir).subscribe(
        inputs.TOPICS.sentiment
    )
    await_all(start_markers(runner, messages, layer))
    return layer.read()


def stream_area_mood(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Aggregate sentiment per cell over a one-hour window that slides every ten minutes."""
    runner = Runner.catching_up(spark, workspace)
    windows = CellSentimentWindows(runner.workspace / "windows")
    messages = stream_table(spark, data_dir, "map_messages")
    await_all(windows.start(runner, markers.read_markers(messages)))
    return windows.read()


def stream_mood_alerts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Raise an alert when a cell's sentiment turns negative and clear it when it turns positive."""
    runner = Runner.catching_up(spark, workspace)
    alerts = SentimentAlerts(runner.workspace / "alerts")
    replay_in_order(
        stream_table(spark, data_dir, "map_messages", at_once=True),
        "msg_ts",
        lambda messages: alerts.start(runner, markers.read_markers(messages)),
        runner.inbox,
    )
    return alerts.read()
