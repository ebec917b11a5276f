"""A multinomial Naive Bayes sentiment model, trained on labelled reviews.

The model is a table with one row per word, so training is a single aggregation and the vocabulary
can be any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.polarity import rounded_polarity
from postpulse.functions.text import extract_words
from postpulse.operators.scoring import Scorer
from postpulse.operators.word_table import WordLookup
from postpulse.sources.folders import Folder
from postpulse.sources.scratch import materialize_with_metrics
from postpulse.sources.stores import StateTable

POSITIVE_LABEL = "pos"
NEGATIVE_LABEL = "neg"

_MIN_PROBABILITY = 1e-300


def training_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with non-null text and a valid label, and add the boolean column `positive`."""
    is_valid = F.col("text").isNotNull() & F.col("label").isin(
        POSITIVE_LABEL, NEGATIVE_LABEL
    )
    return reviews.filter(is_valid).withColumn(
        "positive", F.col("label") == POSITIVE_LABEL
    )


def class_sizes() -> list[Column]:
    """Return aggregates counting the rows where `positive` is true (`n_pos`) or false (`n_neg`)."""
    return [
        F.count_if("positive").alias("n_pos"),
        F.count_if(~F.col("positive")).alias("n_neg"),
    ]


class BayesModel:
    """A persisted model. Retraining replaces it atomically, so readers never see partial writes."""

    def __init__(self, folder: Folder) -> None:
        self._table = StateTable(
            folder,
            "word STRING, n_pos BIGINT, n_neg BIGINT, p_pos DOUBLE, p_neg DOUBLE",
        )

    def train(self, reviews: DataFrame) -> BayesModel:
        """Train on the `text` and `label` columns with add-one smoothing, and persist the model."""
        training = training_reviews(reviews)
        word_counts, totals = materialize_with_metrics(
            training.select("positive", F.explode(extract_words("text")).alias("word"))
            .groupBy("word")
            .agg(*class_sizes()),
            pos=F.sum(F.col("n_pos") + 1),
            neg=F.sum(F.col("n_neg") + 1),
        )
        word_probs = word_counts.withColumns(
            {
                f"p_{name}": (F.col(f"n_{name}") + 1) / F.lit(total)
                for name, total in totals.items()
            }
        )
        num_positive, num_negative = training.agg(*class_sizes()).first()
        prior = (num_positive + 1) / (num_positive + num_negative + 2)
        self._table.overwrite(
            self._table.next_batch_id(), word_probs, note={"prior": prior}
        )
        return self

    def is_trained(self) -> bool:
        """Return whether the folder contains a trained model."""
        return bool(self._table.note())

    def prior(self) -> float:
        """Return the prior probability of the positive class."""
        if not self.is_trained():
            raise FileNotFoundError(f"no model is stored in {self._table.folder.path}")
        return self._table.note()["prior"]

    def words(self) -> DataFrame:
        """Return each `word` with its per-class counts and probabilities, plus the prior."""
        return self._table.read().withColumn("prior_pos", F.lit(self.prior()))


class BayesScorer(Scorer):
    """Scores a text as 2 * `p_positive` - 1. Out-of-vocabulary words are ignored.

    The model is loaded at construction, so later retraining does not affect the scorer.
    """

    def __init__(self, model: BayesModel) -> None:
        prior = model.prior()
        self._prior_log_odds = math.log(prior / (1 - prior))
        log_odds = F.log(F.col("p_pos") / F.col("p_neg"))
        self._words = WordLookup(model.words().withColumn("entry", log_odds))

    def _with_polarity(self, df: DataFrame, text_col: str, prefix: str) -> DataFrame:
        probability = 1 / (1 + F.exp(-(F.col("_log_odds") + self._prior_log_odds)))
        thresholded = F.when(probability < _MIN_PROBABILITY, 0.0).otherwise(probability)
        probability_col = f"{prefix}p_positive"
        return (
            self._words.with_total(df, text_col, "_log_odds")
            .withColumn(probability_col, thresholded)
            .withColumn(
                f"{prefix}polarity", rounded_polarity(2 * F.col(probability_col) - 1)
            )
            .drop("_log_odds")
        )
