"""Polarity scores, the five sentiment classes, and their aggregates.

Sums use integers or decimals, so means are deterministic regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.basic import ColumnOrName, to_column

# Sentiment classes from most positive to most negative, and their exclusive polarity thresholds.
SENTIMENT_CLASSES = (
    "very positive",
    "positive",
    "neutral",
    "negative",
    "very negative",
)
MILD_THRESHOLD = 0.10
STRONG_THRESHOLD = 0.60

VERY_POSITIVE, POSITIVE, NEUTRAL, NEGATIVE, VERY_NEGATIVE = SENTIMENT_CLASSES
CLASS_COLUMNS = tuple(f"n_{name.replace(' ', '_')}" for name in SENTIMENT_CLASSES)


def rounded_polarity(score: ColumnOrName) -> Column:
    """Round a score to two decimal places, with ties rounded away from zero."""
    return F.round(score, 2)


def sentiment_class(polarity: ColumnOrName) -> Column:
    """Classify a rounded polarity. Values on a threshold get the class closer to neutral."""
    polarity = to_column(polarity)
    return (
        F.when(polarity > STRONG_THRESHOLD, VERY_POSITIVE)
        .when(polarity > MILD_THRESHOLD, POSITIVE)
        .when(polarity >= -MILD_THRESHOLD, NEUTRAL)
        .when(polarity >= -STRONG_THRESHOLD, NEGATIVE)
        .when(polarity.isNotNull(), VERY_NEGATIVE)
    )


def to_hundredths(polarity: ColumnOrName = "polarity") -> Column:
    """Scale a two-decimal polarity to an integer from -100 to 100."""
    return F.rint(to_column(polarity) * 100).cast("long")


def mean_of_hundredths(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean polarity from a sum of `to_hundredths` values; null if the count is 0."""
    return F.try_divide(total, to_column(count) * 100)


def mean_polarity(polarity: ColumnOrName = "polarity") -> Column:
    """Aggregate two-decimal polarities to their exact mean, ignoring nulls."""
    return mean_of_hundredths(F.sum(to_hundredths(polarity)), F.count(polarity))


def mean_of_decimals(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean polarity from a decimal sum."""
    return to_column(total).cast("double") / to_column(count)


def class_counts(sentiment: ColumnOrName = "sentiment") -> list[Column]:
    """Return a row count aggregate per class, aliased `n_very_positive` to `n_very_negative`."""
    return [
        F.count_if(to_column(sentiment) == name).alias(alias)
        for name, alias in zip(SENTIMENT_CLASSES, CLASS_COLUMNS)
    ]
