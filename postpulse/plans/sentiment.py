"""Jobs that score post sentiment and publish the sentiment feed for the map."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.wire import FEED_FIELDS, encode_feed
from postpulse.operators import mood
from postpulse.operators.markers import decode_feed
from postpulse.operators.scoring import FunctionScorer, make_emoticon_score_fn
from postpulse.plans import inputs
from postpulse.settings import Settings
from postpulse.sources.replay import await_all
from postpulse.sources.tables import read_table, stream_table
from postpulse.sources.topics import FileTopics
from postpulse.streaming import enrichment
from postpulse.streaming.runner import Runner
from postpulse.streaming.serving import RecentFeed


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post with the lexicon and assign one of five sentiment classes."""
    scored = inputs.load_lexicon_scorer(spark, data_dir).score(
        inputs.all_posts(spark, data_dir)
    )
    return scored.select("post_id", "polarity", "sentiment")


def custom_scorer(
    spark: SparkSession, data_dir: str, function: Callable[[str], float] | None = None
) -> DataFrame:
    """Score each post with a custom Python function, defaulting to emoticon-based scoring."""
    scored = FunctionScorer(function or make_emoticon_score_fn()).score(
        inputs.all_posts(spark, data_dir)
    )
    return scored.select("post_id", "raw_score", "polarity", "sentiment")


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the city's hourly sentiment and its 24-hour rolling mean."""
    return mood.sentiment_by_hour(
        inputs.read_city_posts(spark, data_dir),
        inputs.load_lexicon_scorer(spark, data_dir),
    )


def token_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment per hashtag and per mentioned user."""
    posts = inputs.read_english_posts(spark, data_dir)
    return mood.sentiment_by_token(posts, inputs.load_lexicon_scorer(spark, data_dir))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten positive and negative words by contribution to each day's sentiment."""
    posts = inputs.read_english_posts(spark, data_dir)
    return mood.top_sentiment_words(posts, inputs.load_lexicon_scorer(spark, data_dir))


def full_text_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how truncating long posts affects their sentiment and tokens."""
    posts = inputs.all_posts(spark, data_dir)
    return mood.measure_truncation_errors(
        posts, inputs.load_lexicon_scorer(spark, data_dir)
    )


def feed_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the position and sentiment of posts with exact coordinates in both wire formats."""
    return inputs.read_scored_points(spark, data_dir).select(
        "post_id",
        encode_feed("tuple", rounded=True).alias("tuple_text"),
        encode_feed("json", rounded=True).alias("json_text"),
    )


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sentiment message and flag whether it is a valid map marker."""
    decoded = decode_feed(read_table(spark, data_dir, "map_messages"))
    return decoded.select("msg_id", *FEED_FIELDS, "is_marker")


def sentiment_feed_live(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score the point-posts topic and publish position, polarity and class for the map."""
    runner = Runner.catching_up(spark, workspace)
    topics = FileTopics(runner.workspace / "topics")
    messages = inputs.recorded_post_topics(spark, data_dir).subscribe(
        inputs.TOPICS.point_posts
    )
    scorer = inputs.load_lexicon_scorer(spark, data_dir)
    await_all(enrichment.start_sentiment_feed(runner, messages, scorer, topics))
    return decode_feed(topics.read(inputs.TOPICS.sentiment)).select(*FEED_FIELDS)


def whole_text_live(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    settings: Settings = Settings(scored_text="whole"),
) -> DataFrame:
    """Archive, score and publish the city's posts from the live feed using untruncated text."""
    runner = Runner.catching_up(spark, workspace)
    archive = enrichment.create_scored_archive(runner.workspace / "posts")
    lines = stream_table(spark, data_dir, "feed_lines")
    scorer = inputs.load_lexicon_scorer(spark, data_dir)
    topics = FileTopics(runner.workspace / "topics")
    await_all(
        enrichment.start_scored_archive(
            runner, lines, scorer, archive, topics, settings
        )
    )
    return archive.read()


def recent_sentiment(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Retain the last hour of the sentiment feed, so older markers expire from the map."""
    runner = Runner.catching_up(spark, workspace)
    feed = RecentFeed(runner.workspace / "recent")
    posts = stream_table(spark, data_dir, "posts")
    await_all(feed.start(runner, posts, inputs.load_lexicon_scorer(spark, data_dir)))
    return feed.read()
