"""Author profiles aggregated from posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock, text
from postpulse.functions.polarity import to_hundredths, mean_of_hundredths
from postpulse.operators.scoring import Scorer
from postpulse.settings import DAY, HASHTAG, MENTION

_BUCKET_DURATION = timedelta(minutes=1)


def build_author_profiles(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each author's post counts, time span, token counts, 24-hour peak and mean polarity."""
    authored_posts = posts.filter(F.col("screen_name").isNotNull()).withColumn(
        "author", text.account_name("screen_name")
    )
    post_text = F.coalesce("text", F.lit(""))
    post_metrics = scorer.score(authored_posts).select(
        "author",
        "post_id",
        "ts",
        F.size(text.tokens(post_text, (HASHTAG,))).alias("hashtags"),
        F.size(text.tokens(post_text, (MENTION,))).alias("mentions"),
        to_hundredths().alias("hundredths"),
    )
    # With a single distinct count, Spark first groups by author and post, reducing author skew.
    profiles = post_metrics.groupBy("author").agg(
        F.count("*").alias("n"),
        F.count_distinct("post_id").alias("n_posts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("hashtags").alias("n_hashtags"),
        F.sum("mentions").alias("n_mentions"),
        mean_of_hundredths(F.sum("hundredths"), F.count("hundredths")).alias(
            "mean_polarity"
        ),
    )
    peaks = max_rolling_count(authored_posts, "author", "ts", DAY).withColumnRenamed(
        "peak", "peak_24h"
    )
    leading_cols = profiles.drop("mean_polarity").columns
    return profiles.join(peaks, "author").select(
        *leading_cols, "peak_24h", "mean_polarity"
    )


def max_rolling_count(
    df: DataFrame, key_col: str, time_col: str, duration: timedelta
) -> DataFrame:
    """Return each key's `peak`: its maximum row count in any rolling window of length `duration`.

    Each row adds 1 to a running count at its timestamp and subtracts 1 after `duration`. Deltas
    are pre-aggregated per key and minute to a net change and a local maximum, so only those
    summaries are shuffled to a single task per key.
    """
    deltas = F.array(
        F.struct(F.col(time_col).alias("at"), F.lit(1).alias("move")),
        F.struct(
            clock.shift_timestamp(time_col, duration).alias("at"),
            F.lit(-1).alias("move"),
        ),
    )
    buckets = (
        df.select(key_col, F.inline(deltas))
        .groupBy(key_col, "at")
        .agg(F.sum("move").alias("move"))
        .withColumn("block", clock.period_index("at", _BUCKET_DURATION))
        .withColumn(
            "level",
            F.sum("move").over(Window.partitionBy(key_col, "block").orderBy("at")),
        )
        .groupBy(key_col, "block")
        .agg(F.sum("move").alias("net"), F.max("level").alias("highest"))
    )
    bucket_start_count = F.sum("net").over(
        Window.partitionBy(key_col).orderBy("block")
    ) - F.col("net")
    bucket_peaks = buckets.withColumn("level", bucket_start_count + F.col("highest"))
    return bucket_peaks.groupBy(key_col).agg(F.max("level").alias("peak"))
