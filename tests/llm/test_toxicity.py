"""Test the Kneser-Ney models against their definition, and toxicity scores on held-out data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm.kneser_ney import DISCOUNT, KneserNeyPair, hash_words
from postpulse.llm.toxicity import ToxicityModel
from postpulse.llm.training import Calibration, SampleBound
from postpulse.operators import joins
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    make_documents,
    random_text,
    with_clashing_columns,
)

# Made-up insults. The last is toxic only as a bigram; its individual words are harmless.
INSULTS = ("Grobnik", "snarf,", "PLONK!", "w3 w2999")
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_text(rng, is_toxic):
    words = random_text(rng, rng.randrange(60, 300), vocabulary=2000).split()
    for _ in range(2 + len(words) // 40):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS) if is_toxic else "w1"
        )
    words.insert(rng.randrange(len(words)), f"w{rng.randrange(4, 2000)} w2999")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [(i, make_text(rng, i % 5 == 0)) for i in range(1200)]
    # Many near-duplicates of one toxic text must not make its harmless words look toxic.
    rows += [(2000 + 5 * i, f"{rows[0][1]} copy {i}") for i in range(150)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(None, 1), (1, None), (2, 7), (3, 0), (9001, 0), (123_456, 1)]
    docs = with_clashing_columns(make_documents(spark, rows + EDGE_CASE_DOCUMENTS))
    return ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_classifies_unseen_texts_accurately(spark, model):
    rng = random.Random(7)
    rows = [(i, make_text(rng, i % 2)) for i in range(300)]
    scored_rows = model.score(make_documents(spark, rows)).collect()
    assert (
        np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored_rows]) >= 0.98
    )


def test_detects_toxic_bigram_of_harmless_words(spark, model):
    scored_df = model.score(
        make_documents(spark, [(1, "w3 w2999"), (2, "w2999 w3")])
    ).sort("doc_id")
    assert [row.score >= 0.5 for row in scored_df.collect()] == [True, False]


def test_edge_case_rows_are_scored_and_retained_with_original_columns(
    spark, small_batches, model
):
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "you grobnik")])
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert [row.score for row in filtered_df.collect()] == ["mine"] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert model.drop_toxic(docs.limit(0)).count() == 0


def test_reloaded_model_returns_same_scores(spark, model, reloaded):
    docs = make_documents(spark, [*EDGE_CASE_DOCUMENTS, *enumerate(INSULTS)])
    assert row_multiset(reloaded(model).score(docs)) == row_multiset(model.score(docs))


def test_probabilities_match_kneser_ney_definition_and_sum_to_one(spark):
    contexts = [f"c{i}" for i in range(30)]
    rows = [(1, f"{context} bad") for context in contexts] + [
        (0, context) for context in contexts
    ]
    models = KneserNeyPair.fit(
        spark.createDataFrame(rows * 2, "label INT, text STRING")
    )

    def get_conditional_probs(history, word):
        word_hashes, sizes = hash_words(pa.array([f"{history} {word}"]))
        return models.probabilities(word_hashes, sizes)[1]

    # "bad" has 30 contexts, the end token 31, and the 30 single-context words map to the unknown token.
    # Label 1 has all contexts of "bad", one of the end token's, and half of each of the others.
    pooled_prob = 30 / 92
    label_prob = (30 - DISCOUNT) / 46
    backoff_weights = [1 - (30 - DISCOUNT) / 45, 1 - label_prob - (1 - DISCOUNT) / 46]
    assert get_conditional_probs("new", "bad") == pytest.approx(
        [
            backoff_weights[0] * pooled_prob,
            label_prob + backoff_weights[1] * pooled_prob,
        ]
    )
    for history in ("new", "bad", "c1"):
        assert sum(
            get_conditional_probs(history, word) for word in ("bad", "", "new")
        ) == pytest.approx([1, 1])


def test_model_fit_on_empty_data_scores_text_as_non_toxic(spark, reloaded):
    empty_model = ToxicityModel.fit(
        make_documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    docs = make_documents(spark, [(1, "anything")])
    assert empty_model.score(docs).first().score == pytest.approx(1 / 3)
    assert reloaded(empty_model).score(docs).first().score == pytest.approx(1 / 3)


def test_training_sample_respects_row_and_text_size_limits(spark, many_partitions):
    rows = [(i % 2, f"{i:010}") for i in range(200)] + [(0, "x" * 999)]
    labelled_df = spark.createDataFrame(rows, "label INT, text STRING")
    bound = SampleBound(50, 205)
    sampled_df = bound.draw_rows(labelled_df, "text")
    assert dict(sampled_df.groupBy("label").count().collect()) == {0: 50, 1: 50}
    assert dict(bound.draw_texts(sampled_df).groupBy("label").count().collect()) == {
        0: 20,
        1: 20,
    }


def test_calibration_recovers_true_logistic_parameters(spark):
    rng = np.random.default_rng(15)
    values = rng.normal(0, 1e-3, 200_000)
    labels = rng.random(len(values)) < 1 / (1 + np.exp(1.5 - 2000 * values))
    scored_df = spark.createDataFrame(
        pa.table({"value": values, "label": labels.astype(np.int32)})
    )
    calibration = Calibration.fit(scored_df)
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (2000, -1.5), rel=0.02
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_calibration_includes_texts_outside_training_sample(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    short_examples = [(f"c{i} grobnik", 1) for i in range(60)] + [
        (f"c{i} fine", 0) for i in range(60)
    ]
    # Too long for the sample, but with the same words as the toxic texts. Duplicates count once.
    padded_examples = [(f"c{i} grobnik" + " " * 2000, 0) for i in range(20)]
    texts, labels = zip(*short_examples, *padded_examples, *padded_examples[:1] * 500)
    labels_df = spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA)
    docs = make_documents(spark, list(enumerate(texts)))
    model = ToxicityModel.fit(docs, labels_df, sample=SampleBound(1000, 1000))
    assert model.score(docs.filter("doc_id = 0")).first().score == pytest.approx(
        0.75, abs=0.01
    )
