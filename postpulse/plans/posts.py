"""Post-level jobs: geolocation, tokenization, enrichment and author profiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.geo import exact_point
from postpulse.operators import posts
from postpulse.operators.authors import build_author_profiles
from postpulse.operators.cells import compute_centroid_errors
from postpulse.plans import inputs
from postpulse.sources.replay import await_all
from postpulse.streaming.enrichment import (
    create_enriched_log,
    start_place_posts,
    start_point_posts,
)
from postpulse.streaming.runner import Runner


def geofence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to English posts in the city geofence by coordinates, falling back to their place."""
    city_posts = inputs.read_city_posts(spark, data_dir)
    return city_posts.select(
        "post_id", "screen_name", *exact_point().named(), posts.geofence_match_type()
    )


def locate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each post by its exact coordinates, falling back to its place centroid."""
    located = posts.with_best_position(inputs.all_posts(spark, data_dir))
    return located.select(
        "post_id", "centre_lon", "centre_lat", "lon", "lat", "located_by"
    )


def author_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each post's ASCII-cleaned text into space-separated words, with their author."""
    return posts.explode_words(
        inputs.all_posts(spark, data_dir), "post_id", "screen_name"
    )


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hashtag and mention with its post, author and position."""
    return posts.explode_tokens_with_position(
        inputs.all_posts(spark, data_dir), "post_id", "screen_name"
    )


def place_posts_live(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Enrich the all-posts topic with the place centroid, cleaned text and sentiment."""
    return _enrich_topic(
        spark, data_dir, workspace, inputs.TOPICS.all_posts, start_place_posts
    )


def point_posts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Enrich the point-posts topic with exact coordinates, cleaned text and sentiment."""
    return _enrich_topic(
        spark, data_dir, workspace, inputs.TOPICS.point_posts, start_point_posts
    )


def _enrich_topic(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    topic: str,
    start: Callable[..., StreamingQuery],
) -> DataFrame:
    runner = Runner.catching_up(spark, workspace)
    enriched_log = create_enriched_log(runner.workspace / "enriched")
    messages = inputs.recorded_post_topics(spark, data_dir).subscribe(topic)
    await_all(
        start(
            runner, messages, inputs.load_lexicon_scorer(spark, data_dir), enriched_log
        )
    )
    return enriched_log.read()


def place_centre_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between each place's centroid and its posts' exact coordinates."""
    return compute_centroid_errors(inputs.all_posts(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each author to help identify bots that affect the leaderboards and map."""
    return build_author_profiles(
        inputs.all_posts(spark, data_dir), inputs.load_lexicon_scorer(spark, data_dir)
    )
