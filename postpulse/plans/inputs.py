"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.markers import read_markers
from postpulse.operators.posts import in_languages, matches_post_filter, point_posts
from postpulse.operators.scoring import LexiconScorer
from postpulse.settings import TopicNames
from postpulse.sources.tables import read_table, stream_table
from postpulse.sources.topics import RecordedTopics

TOPICS = TopicNames()


def all_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored posts, including redeliveries."""
    return read_table(spark, data_dir, "posts")


def read_english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts tagged as English."""
    return all_posts(spark, data_dir).filter(in_languages())


def read_city_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the English posts inside the city geofence."""
    return all_posts(spark, data_dir).filter(matches_post_filter())


def load_lexicon_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    """Build a sentiment scorer from the stored lexicon."""
    return LexiconScorer(read_table(spark, data_dir, "lexicon"))


def read_scored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts with text and exact coordinates, scored with the stored lexicon."""
    return point_posts(all_posts(spark, data_dir), load_lexicon_scorer(spark, data_dir))


def read_stored_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid map markers from the sentiment topic's log."""
    return read_markers(read_table(spark, data_dir, "map_messages"))


def recorded_post_topics(spark: SparkSession, data_dir: str) -> RecordedTopics:
    """Return a source that replays both post topics from their log."""
    return RecordedTopics(stream_table(spark, data_dir, "topic_messages"))


def recorded_sentiment_topic(spark: SparkSession, data_dir: str) -> RecordedTopics:
    """Return a source that replays the sentiment topic from its log."""
    messages = stream_table(spark, data_dir, "map_messages")
    return RecordedTopics(messages.withColumn("topic", F.lit(TOPICS.sentiment)))
