"""Learning lexicon weights from labelled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import extract_words
from postpulse.models.bayes import class_sizes, training_reviews
from postpulse.sources.folders import Folder
from postpulse.sources.lexicon import POLAR
from postpulse.sources.stores import StateTable
from postpulse.sources.tables import SCHEMAS

_PRIOR_REVIEW_COUNT = 2


def learn_weights(
    reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Learn a `weight` from -100 to 100 for each word found in at least `min_reviews` reviews.

    The weight is the difference between the positive rate of the word's reviews and the overall
    base rate, as a percentage of the largest possible difference. Two pseudo-reviews smooth it
    towards the base rate, so a rare word needs more consistent labels to match a common one.
    """
    train_df = training_reviews(reviews)
    num_positive, num_negative = train_df.agg(*class_sizes()).first()
    base_rate = num_positive / max(1, num_positive + num_negative)
    n = F.col("n_reviews")
    n_pos = F.col("n_pos_reviews")
    smoothed_deviation = (n_pos - base_rate * n) / (n + _PRIOR_REVIEW_COUNT)
    word_counts = (
        train_df.select(
            "positive", F.explode(F.array_distinct(extract_words("text"))).alias("word")
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if("positive").alias("n_pos_reviews"),
        )
        .filter(n >= min_reviews)
    )
    return word_counts.join(lexicon.select("word", "role"), "word", "left").select(
        *word_counts.columns,
        F.col("role").isNotNull().alias("in_lexicon"),
        F.round(100 * smoothed_deviation / max(base_rate, 1 - base_rate))
        .cast("int")
        .alias("weight"),
    )


def as_lexicon(weights: DataFrame) -> DataFrame:
    """Convert learned weights to the schema that `LexiconScorer` expects."""
    return weights.select("word", F.lit(POLAR).alias("role"), "weight")


def create_lexicon_store(folder: Folder) -> StateTable:
    """Create a state table for a lexicon that can be replaced atomically."""
    return StateTable(folder, SCHEMAS["lexicon"])
