"""Shared training utilities for the binary text classifiers: bounded sampling and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.ordering import with_preceding_aggregate
from postpulse.sources.scratch import materialize

LABELS = (0, 1)

_L2_PENALTY = 1e-3
# Calibration bins are 1 / 256 of their value wide, and stop narrowing for values below about 1e-6.
_BINS_PER_NAT = 256
_MIN_SCALE = 1e-6


@dataclass(frozen=True)
class SampleBound:
    """Per-label limits on the rows and bytes of text used to train a classifier."""

    rows: int
    text_bytes: int

    def draw_rows(self, labelled: DataFrame, key: str) -> DataFrame:
        """Sample at most `rows` rows per `label` from a materialized table, by the hash of `key`.

        A hash threshold is applied first, so only about twice that many rows are sorted.
        """
        label_counts = dict(labelled.groupBy("label").count().collect())
        hash_fraction = F.xxhash64(key) / float(2**64) + 0.5
        samples = (
            labelled.filter(F.col("label") == label)
            .filter(hash_fraction * label_counts.get(label, 0) <= 2 * self.rows + 100)
            .orderBy(hash_fraction, key)
            .limit(self.rows)
            for label in LABELS
        )
        return materialize(DataFrame.unionByName(*samples))

    def draw_texts(self, sampled_rows: DataFrame) -> DataFrame:
        """Sample distinct, untruncated `text` values, up to `text_bytes` in total per `label`.

        A text that exceeds the limit by itself is dropped. One sampled id may map to any number of
        texts, so the running total of their sizes is computed across many tasks.
        """
        texts = materialize(
            sampled_rows.filter(F.octet_length("text") <= self.text_bytes)
            .select("label", "text", F.xxhash64(F.lit(1), "text").alias("lot"))
            .distinct()
        )
        sizes = texts.select("label", "lot", F.octet_length("text").alias("bytes"))
        running_totals = with_preceding_aggregate(
            sizes, ["label"], ["lot"], F.sum, F.col("bytes"), "before"
        )
        within_limit = running_totals.filter(
            F.zeroifnull("before") + F.col("bytes") <= self.text_bytes
        )
        return materialize(
            texts.join(F.broadcast(within_limit), ["label", "lot"], "semi").drop("lot")
        )


@dataclass(frozen=True)
class Calibration:
    """An increasing logistic function mapping a model's raw score to the probability of label 1."""

    slope: float
    intercept: float

    def probability(self, raw_score: Column) -> Column:
        """Return the calibrated probability, between 0 and 1."""
        return 1 / (1 + F.exp(-(self.slope * raw_score + self.intercept)))

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit on the `value` and `label` of all rows, without sampling.

        Spark aggregates the rows to a count and mean per label in narrow logarithmic bins. Values
        between -100 and 100 fall into fewer than 10,000 bins.

        If either label has no examples, or the values are uninformative, every probability is the
        smoothed fraction of label 1, which is below 0.5 when there are no labels at all.
        """
        bin_index = F.round(_BINS_PER_NAT * F.asinh(F.col("value") / _MIN_SCALE))
        bins = scored.groupBy("label", bin_index.alias("bin")).agg(
            F.avg("value").alias("value"), F.count("*").alias("count")
        )
        table = bins.toArrow().sort_by([("label", "ascending"), ("bin", "ascending")])
        values, labels, counts = (
            table[name].to_numpy() for name in ("value", "label", "count")
        )
        label_counts = np.bincount(labels, counts, len(LABELS))
        label_means = np.bincount(labels, counts * values, len(LABELS)) / np.maximum(
            label_counts, 1
        )
        if not label_counts.all() or label_means[1] - label_means[0] < 1e-12:
            return cls(
                0.0, float(np.log((label_counts[1] + 1) / (label_counts[0] + 2)))
            )
        mean = np.average(values, weights=counts)
        std = np.sqrt(np.average((values - mean) ** 2, weights=counts))
        slope, intercept = _fit_logistic_regression(
            (values - mean) / std, labels, counts
        )
        return cls(float(slope / std), float(intercept - slope * mean / std))


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept with a damped Newton method.

    A small L2 penalty keeps the coefficients finite on separable data.
    """
    design, coef = np.column_stack([values, np.ones(len(values))]), np.zeros(2)

    def loss(coef: np.ndarray) -> float:
        logits = design @ coef
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY * coef @ coef / 2
        )

    while True:
        probs = np.exp(-np.logaddexp(0, -design @ coef))
        gradient = design.T @ (weights * (probs - labels)) + _L2_PENALTY * coef
        hessian = (
            design.T * (weights * probs * (1 - probs))
        ) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        if loss(coef) - loss(coef - step) < 1e-10:
            return coef - step
        coef -= step
