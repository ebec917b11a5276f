"""Test class bigram scores against a reference implementation, and clustering on known classes."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm import class_model
from postpulse.llm.class_model import ClassBigramModel
from postpulse.llm.exchange import (
    best_classes,
    class_bigrams,
    exchange_classes,
    log_likelihood,
)
from postpulse.sources.folders import scratch_scope
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_documents,
    with_clashing_columns,
)

PARTS_OF_SPEECH = [
    [f"{part}{i}" for i in range(12)] for part in ("the", "noun", "verb")
]


def random_sentences(rng):
    return " ".join(map(rng.choice, PARTS_OF_SPEECH * rng.randrange(1, 20)))


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), ""]


def test_scores_match_reference_implementation(spark, small_batches, monkeypatch):
    monkeypatch.setattr(class_model, "BROADCAST_WORDS", 25)
    monkeypatch.setattr("postpulse.llm.word_exchange.BLOCK_WORDS", 20)
    rng, num_classes = random.Random(10), 5
    training = [(i, random_sentences(rng)) for i in range(50)] + EDGE_CASE_DOCUMENTS
    rows = [*training, (500, "unseen words THE1 noun2 " + "y" * 100)]
    model = ClassBigramModel.fit(
        make_documents(spark, training), num_classes, single_words=20, endings=8
    )

    words = sorted({word for _, text in rows for word in tokens(text)})
    class_of = dict(zip(words, model.classes.of(pa.array(words))))
    counts = Counter(word for _, text in training for word in tokens(text))
    transition_counts = np.zeros((num_classes, num_classes))
    emission_totals = np.ones(num_classes)
    for _, text in training:
        for prev_word, word in zip(["", *tokens(text)], tokens(text)):
            transition_counts[class_of[prev_word], class_of[word]] += 1
    for word, count in counts.items():
        emission_totals[class_of[word]] += count + 1
    class_priors = (transition_counts.sum(axis=0) + 1) / (
        transition_counts.sum() + num_classes
    )
    num_successors = np.count_nonzero(transition_counts, axis=1)
    transition_probs = [
        (row + n * class_priors) / (row.sum() + n)
        for row, n in zip(transition_counts, num_successors)
    ]
    smoothed_total = counts.total() + len(counts) + 1

    def compute_expected_scores(text):
        doc_tokens = tokens(text)
        base_score = sum(
            math.log10((counts[word] + 1) / smoothed_total) for word in doc_tokens
        )
        transitions = zip(
            map(class_of.get, ["", *doc_tokens]),
            map(class_of.get, doc_tokens),
            doc_tokens,
        )
        score = sum(
            math.log10(transition_probs[a][b] * (counts[w] + 1) / emission_totals[b])
            for a, b, w in transitions
        )
        return (
            len(doc_tokens),
            sum(word in counts for word in doc_tokens),
            base_score,
            score,
            10 ** (-score / len(doc_tokens)),
        )

    scored = (
        model.score(with_clashing_columns(make_documents(spark, rows)))
        .fillna(-1)
        .collect()
    )
    expected = [
        (-1 if doc_id is None else doc_id, *compute_expected_scores(text))
        for doc_id, text in rows
    ]
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    assert np.array(sorted(scored)) == pytest.approx(
        np.array(sorted(expected)), rel=1e-9
    )


def test_recovers_parts_of_speech_and_generalizes_to_unseen_text(spark):
    rng = random.Random(11)
    training = make_documents(spark, [(i, random_sentences(rng)) for i in range(200)])
    model = ClassBigramModel.fit(training, classes=4, single_words=64, endings=4)
    classes_per_part = [
        set(model.classes.of(pa.array(part))) for part in PARTS_OF_SPEECH
    ]
    assert [len(class_ids) for class_ids in classes_per_part] == [1, 1, 1] and len(
        set.union(*classes_per_part)
    ) == 3

    text = random_sentences(rng)
    reversed_text = " ".join(reversed(text.split()))
    original_row, reversed_row = sorted(
        model.score(make_documents(spark, [(1, text), (2, reversed_text)])).collect()
    )
    assert original_row.score > original_row.base_score > reversed_row.score


def test_rare_words_with_same_suffix_are_clustered_by_context(spark, monkeypatch):
    monkeypatch.setattr(class_model, "BROADCAST_WORDS", 8)
    rng = random.Random(18)
    nouns, verbs = ([f"{part}{i}ing" for i in range(9)] for part in ("noun", "verb"))
    rows = [(i, f"the {rng.choice(nouns)} is {rng.choice(verbs)}") for i in range(200)]
    rows.append((200, "the oncething is oncedoing"))
    model = ClassBigramModel.fit(
        make_documents(spark, rows), classes=5, single_words=3, endings=4
    )
    parts = ([*nouns, "oncething"], [*verbs, "oncedoing"])
    classes_per_part = [set(model.classes.of(pa.array(part))) for part in parts]
    assert [len(class_ids) for class_ids in classes_per_part] == [
        1,
        1,
    ] and classes_per_part[0] != classes_per_part[1]

    texts = [(1, "the oncething is oncedoing"), (2, "the oncedoing is oncething")]
    original_row, swapped_row = sorted(
        model.score(make_documents(spark, texts)).collect()
    )
    assert original_row.score > swapped_row.score + 1


def test_saved_model_works_after_scratch_cleanup(spark, reloaded, monkeypatch):
    monkeypatch.setattr(class_model, "BROADCAST_WORDS", 5)
    rng = random.Random(17)
    docs = make_documents(
        spark, [(i, f"{random_sentences(rng)} école") for i in range(20)]
    )
    with scratch_scope():
        model = ClassBigramModel.fit(docs, classes=3, single_words=4, endings=4)
        expected = sorted(model.score(docs).collect())
        loaded_model = reloaded(model)
    actual = sorted(loaded_model.score(docs).collect())
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-12)


def test_exchange_clustering_converges_to_local_optimum():
    def compute_log_likelihood(class_of):
        transition_counts = class_bigrams(bigrams, class_of, 4)
        count_arrays = (
            transition_counts,
            transition_counts.sum(axis=0),
            transition_counts.sum(axis=1),
        )
        joint_term, column_term, row_term = (
            (counts * np.log(np.maximum(counts, 1))).sum() for counts in count_arrays
        )
        return joint_term - column_term - row_term

    bigrams = np.random.default_rng(12).geometric(0.1, (20, 20)).astype(float) - 1
    best = exchange_classes(bigrams, 4, tolerance=1e-12)
    for unit, target in np.ndindex(20, 4):
        assert (
            compute_log_likelihood(np.where(np.arange(20) == unit, target, best))
            <= compute_log_likelihood(best) + 1e-6
        )


def test_proposed_reassignments_have_near_optimal_gain():
    rng = np.random.default_rng(19)
    sequence = rng.integers(300, size=3000)
    class_of = rng.integers(4, size=300)
    bigrams = np.zeros((300, 300))
    membership = np.eye(4)[class_of]
    sequence = sequence[
        (class_of[sequence] == np.roll(class_of[sequence], 1)) | (sequence % 2 > 0)
    ]
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    transition_counts = class_bigrams(bigrams, class_of, 4)
    gains = np.zeros((300, 4))
    for word, target in np.ndindex(gains.shape):
        updated_counts = class_bigrams(
            bigrams, np.where(np.arange(300) == word, target, class_of), 4
        )
        gains[word, target] = log_likelihood(updated_counts) - log_likelihood(
            transition_counts
        )
    context_counts = np.hstack([bigrams @ membership, bigrams.T @ membership]).astype(
        np.int64
    )
    proposed = best_classes(context_counts, class_of, transition_counts)
    assert gains[np.arange(300), proposed].sum() > 0.9 * gains.max(axis=1).sum() > 0


def test_fit_on_empty_input_gives_empty_vocabulary(spark):
    model = ClassBigramModel.fit(
        make_documents(spark, []), classes=2, single_words=4, endings=2
    )
    row = model.score(make_documents(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(2)
    assert model.score(make_documents(spark, [])).count() == 0
