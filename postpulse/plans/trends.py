"""Batch hashtag and mention jobs: leaderboards, leaderboard history and token statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import hashtags
from postpulse.operators import boards, history, sketches, sliding, tokens
from postpulse.operators.posts import matches_post_filter
from postpulse.plans import inputs
from postpulse.settings import HASHTAG, MENTION


def top_hashtags(
    spark: SparkSession, data_dir: str, window_end: datetime | None = None
) -> DataFrame:
    """Rank the top ten hashtags in the city's English posts over the last 24 hours."""
    return boards.build_leaderboard(_city_window(spark, data_dir, window_end), HASHTAG)


def top_mentions(
    spark: SparkSession, data_dir: str, window_end: datetime | None = None
) -> DataFrame:
    """Rank the ten most mentioned users in the city's English posts over the last 24 hours."""
    return boards.build_leaderboard(_city_window(spark, data_dir, window_end), MENTION)


def top_tokens_by_authors(
    spark: SparkSession, data_dir: str, window_end: datetime | None = None
) -> DataFrame:
    """Rank the city's hashtags and mentions by distinct authors, so no account inflates them."""
    return boards.rank_by_distinct_authors(_city_window(spark, data_dir, window_end))


def _city_window(spark: SparkSession, data_dir: str, end: datetime | None) -> DataFrame:
    return boards.filter_to_window(
        inputs.all_posts(spark, data_dir), keep=matches_post_filter(), window_end=end
    )


def sorted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hashtags and mentions over the last 24 hours."""
    return boards.rank_all_tokens(
        boards.filter_to_window(inputs.all_posts(spark, data_dir))
    )


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes in each token's count over a 24-hour window that slides every 2 seconds."""
    return sliding.token_total_changes(inputs.all_posts(spark, data_dir))


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated leaderboard at each 2-second slide where the top-ten order changed."""
    changes = sliding.board_changes(inputs.all_posts(spark, data_dir))
    counts = F.array_join(F.col("counts").cast("array<string>"), " ")
    return changes.withColumns(
        {"labels": F.array_join("labels", " "), "counts": counts}
    )


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of both 24-hour leaderboards, with the previous hour's ranks."""
    return history.build_leaderboard_history(inputs.all_posts(spark, data_dir))


def board_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each token's streaks of consecutive hours in the top ten."""
    return history.find_leaderboard_streaks(inputs.all_posts(spark, data_dir))


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in each hashtag's count against its trailing 24-hour baseline."""
    return history.detect_hashtag_spikes(inputs.all_posts(spark, data_dir))


def folded_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normalized hashtags, ignoring case and trailing punctuation."""
    return tokens.count_normalized_hashtags(inputs.all_posts(spark, data_dir))


def token_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and authors per token to separate broad trends from single-account activity."""
    return tokens.compute_token_reach(inputs.all_posts(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs and compute their lift."""
    return tokens.frequent_pairs(inputs.all_posts(spark, data_dir), hashtags("text"))


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter hashtags and mentions without counting every rare token."""
    return sketches.find_heavy_hitters(inputs.all_posts(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct author count for each entry in the hourly leaderboards."""
    return sketches.estimate_leaderboard_reach(inputs.all_posts(spark, data_dir))
