"""Sentiment aggregations by time, token and word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock, text
from postpulse.functions.polarity import (
    CLASS_COLUMNS,
    MILD_THRESHOLD,
    class_counts,
    to_hundredths,
    mean_of_hundredths,
    mean_polarity,
)
from postpulse.operators.ordering import top_per_group
from postpulse.operators.scoring import SCORE_UNITS, LexiconScorer, Scorer
from postpulse.settings import DAY, HOUR
from postpulse.sources.scratch import materialize_with_metrics


def sentiment_by_hour(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return hourly class counts, mean polarity and 24-hour rolling mean, including empty hours."""
    scored = scorer.score(posts.filter(F.col("text").isNotNull()))
    hourly_stats, hour_bounds = materialize_with_metrics(
        scored.groupBy(clock.period_index("ts", HOUR).alias("hour")).agg(
            F.count("*").alias("n"),
            *class_counts(),
            F.sum(to_hundredths()).alias("total"),
        ),
        start=F.coalesce(F.min("hour"), F.lit(0)),
        end=F.coalesce(F.max("hour") + 1, F.lit(0)),
    )
    rolling_means = (
        hourly_stats.withColumn(
            "hour", F.explode(F.sequence("hour", F.col("hour") + DAY // HOUR - 1))
        )
        .groupBy("hour")
        .agg(mean_of_hundredths(F.sum("total"), F.sum("n")).alias("mean_24h"))
    )
    all_hours = posts.sparkSession.range(hour_bounds["start"], hour_bounds["end"]).toDF(
        "hour"
    )
    timeline = all_hours.join(hourly_stats, "hour", "left").join(
        rolling_means, "hour", "left"
    )
    return timeline.fillna(0, ["n", *CLASS_COLUMNS]).select(
        clock.period_index_to_timestamp("hour", HOUR).alias("hour_start"),
        "n",
        *CLASS_COLUMNS,
        mean_of_hundredths("total", "n").alias("mean_polarity"),
        "mean_24h",
    )


def sentiment_by_token(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate post sentiment by token, counting each post once per distinct token."""
    token = F.explode(F.array_distinct(text.tokens("text")))
    post_tokens = scorer.score(posts).select("polarity", token.alias("token"))
    return post_tokens.groupBy(text.token_kind("token").alias("kind"), "token").agg(
        F.count("*").alias("n"),
        mean_polarity().alias("mean_polarity"),
        (F.count_if(F.col("polarity") > MILD_THRESHOLD) / F.count("*")).alias(
            "positive_share"
        ),
        (F.count_if(F.col("polarity") < -MILD_THRESHOLD) / F.count("*")).alias(
            "negative_share"
        ),
    )


def top_sentiment_words(
    posts: DataFrame, scorer: LexiconScorer, top_n: int = 10
) -> DataFrame:
    """Return the words with the most positive and most negative total scores for each day."""
    occurrences = scorer.polar_words(
        posts.select(clock.utc_day("ts").alias("utc_day"), "text")
    )
    word_totals = (
        occurrences.groupBy("utc_day", "word")
        .agg(
            F.count("*").alias("n"),
            F.count_if("negated").alias("n_negated"),
            F.sum("score").alias("units"),
        )
        .filter(F.col("units") != 0)
        .withColumn("direction", F.when(F.col("units") > 0, "up").otherwise("down"))
    )
    order_by = [F.abs("units").desc(), "word"]
    top_words = top_per_group(word_totals, ["utc_day", "direction"], order_by, top_n)
    total_score = (F.col("units") / SCORE_UNITS).alias("total_score")
    return top_words.select(
        "utc_day", "direction", "rank", "word", "n", "n_negated", total_score
    )


def measure_truncation_errors(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compare the sentiment of truncated and full texts, and count lost and spurious tokens."""
    truncated = posts.filter(F.col("text").isNotNull() & F.col("full_text").isNotNull())
    compared = (
        scorer.score(scorer.score(truncated, "text", "cut_"), "full_text", "full_")
        .withColumns(
            {"in_cut": text.tokens("text"), "in_full": text.tokens("full_text")}
        )
        .withColumn(
            "shared",
            text.multiset_intersection_size(F.col("in_cut"), F.col("in_full")).cast(
                "long"
            ),
        )
    )
    return compared.select(
        "post_id",
        "cut_polarity",
        "cut_sentiment",
        "full_polarity",
        "full_sentiment",
        (F.size("in_full") - F.col("shared")).alias("tokens_lost"),
        (F.size("in_cut") - F.col("shared")).alias("tokens_false"),
    )
