"""Jobs that process multiple monitored areas in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.archive import AreaArchive
from postpulse.operators import areas
from postpulse.plans import inputs
from postpulse.sources.folders import workspace_folder
from postpulse.sources.tables import read_table


def area_subscriptions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Route each post to every monitored area whose bounding box and languages it matches."""
    archive = AreaArchive(workspace_folder(spark, workspace))
    archive.route(
        inputs.all_posts(spark, data_dir), read_table(spark, data_dir, "areas")
    )
    return archive.read().select("area_id", "post_id", "matched_by")


def area_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten hashtags per monitored area and day."""
    areas_df = read_table(spark, data_dir, "areas")
    return areas.daily_hashtag_leaderboards(inputs.all_posts(spark, data_dir), areas_df)


def area_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per monitored area and day from posts with exact coordinates."""
    areas_df = read_table(spark, data_dir, "areas")
    return areas.daily_sentiment_by_area(
        inputs.read_scored_points(spark, data_dir), areas_df
    )
