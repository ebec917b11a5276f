"""Toxicity scoring based on the likelihood ratio between toxic and ordinary language models."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.corpus import sanitise_text
from postpulse.llm.kneser_ney import KneserNeyPair
from postpulse.llm.training import LABELS, Calibration, SampleBound
from postpulse.llm.workers import broadcast_model
from postpulse.operators.joins import LookupTable
from postpulse.sources.folders import scratch_scope
from postpulse.sources.scratch import materialize

TRAINING_SAMPLE = SampleBound(rows=10_000, text_bytes=16 * 2**20)


@dataclass(frozen=True)
class ToxicityModel:
    """Class-conditional Kneser-Ney models and the calibration that maps their ratio to a score."""

    models: KneserNeyPair
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        order: int = 2,
        sample: SampleBound = TRAINING_SAMPLE,
    ) -> ToxicityModel:
        """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

        `sample` limits the language models' training data, and therefore their size. Calibration
        uses all labelled texts after deduplication. It can include the training sample because
        the models prune anything that occurs in only a few texts.

        Null ids and other labels are ignored, and an id with both labels counts as toxic. If either
        label has no examples, every text is scored with the smoothed fraction of toxic labels.
        """
        label = F.col("toxic").cast("int")
        with scratch_scope():
            label_lookup = LookupTable.of(
                labels.filter(F.isnotnull("doc_id") & label.isin(*LABELS))
                .groupBy("doc_id")
                .agg(F.max(label).alias("label"))
                .join(docs.select("doc_id").distinct(), "doc_id", "semi")
            )
            texts = docs.select("doc_id", sanitise_text().alias("text"))
            sampled_labels = F.broadcast(sample.draw_rows(label_lookup.rows, "doc_id"))
            models = KneserNeyPair.fit(
                sample.draw_texts(texts.join(sampled_labels, "doc_id")), order
            )
            return cls(
                models, Calibration.fit(_score_labelled(texts, label_lookup, models))
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole `text` is toxic, without a shuffle.

        Also adds the underlying values: `toxic_log_likelihood` and `ordinary_log_likelihood`,
        both per word, and `log_ratio`, their difference minus that of a neutral text. A null text
        is treated as empty, and an empty text consists of only the end-of-text token.
        Rows are scored independently, and input columns with these four names are replaced.
        """
        columns = _log_likelihood_columns(docs.sparkSession, self.models)
        score = self.calibration.probability(columns["log_ratio"])
        return docs.withColumns({"score": score, **columns})

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below `threshold`, with all of their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") < threshold).select("row.*")


def _score_labelled(
    texts: DataFrame, label_lookup: LookupTable, models: KneserNeyPair
) -> DataFrame:
    """Return the `label` and log-likelihood ratio (`value`) of each distinct labelled text.

    If the labels are small enough to broadcast, they filter the texts before scoring. Otherwise
    they are joined to the scores instead, so the texts are never shuffled.
    """
    log_ratio = _log_likelihood_columns(texts.sparkSession, models)["log_ratio"].alias(
        "value"
    )
    content_hash = F.xxhash64("text").alias("content")
    if label_lookup.is_small:
        scored = label_lookup.join_to(texts, ["doc_id"]).select(
            "label", content_hash, log_ratio
        )
    else:
        scored = label_lookup.join_to(
            materialize(texts.select("doc_id", content_hash, log_ratio)), ["doc_id"]
        )
    return scored.groupBy("label", "content").agg(F.min("value").alias("value"))


def _log_likelihood_columns(
    spark: SparkSession, models: KneserNeyPair
) -> dict[str, Column]:
    models_bc = broadcast_model(spark, models)

    @F.arrow_udf("STRUCT<ordinary: DOUBLE, toxic: DOUBLE>")
    def compute_log_likelihoods(texts: pa.Array) -> pa.Array:
        by_label = models_bc.value.log_likelihoods(texts).T
        return pa.StructArray.from_arrays(list(by_label), ["ordinary", "toxic"])

    log_likelihoods = compute_log_likelihoods(sanitise_text())
    return {
        "toxic_log_likelihood": log_likelihoods["toxic"],
        "ordinary_log_likelihood": log_likelihoods["ordinary"],
        "log_ratio": log_likelihoods["toxic"]
        - log_likelihoods["ordinary"]
        - models.neutral_ratio,
    }
