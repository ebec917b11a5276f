"""Two interpolated Kneser-Ney word models, one per label, that back off to shared counts.

    P(w | h) = max(n(h w) - D, 0) / n(h .) + backoff(h) P(w | h without its first word)

Every n is a continuation count: the number of distinct contexts in which the n-gram occurs. A
context seen under both labels is split between them in proportion to its occurrences. A passage
duplicated a thousand times therefore counts once, and the counts of the two labels stay
comparable regardless of class imbalance. Below the unigram level, both models back off to a
single distribution over the pooled continuation counts of both labels.

Per-label counts are kept only for discriminative n-grams. The probability mass of rare and
neutral n-grams goes to the backoff, so they get the same probability from both models.
Otherwise, their sampling noise would outweigh a few discriminative words in a long text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    as_lists,
    list_sizes,
    sizes_to_offsets,
    list_parent_indices,
    text_ranges,
)
from postpulse.llm.ngrams import (
    Table,
    context_keys,
    iter_context_keys,
    lag_symbols,
    extend,
)
from postpulse.llm.training import LABELS
from postpulse.llm.workers import prepare_workers
from postpulse.sources.scratch import materialize_with_metrics

DISCOUNT = 0.75
MIN_RATE_RATIO = 4.0

_BOUNDARY = 0
_COUNT_COLUMNS = [f"count_{label}" for label in LABELS]
_TOTAL_COLUMNS = [f"total_{label}" for label in LABELS]


@dataclass(frozen=True)
class KneserNeyPair:
    """A pair of fitted Kneser-Ney models, stored as n-gram tables with one value per label."""

    shared: Table
    discounted: list[Table]
    rests: list[Table]

    @classmethod
    def fit(cls, train_df: DataFrame, order: int = 2) -> KneserNeyPair:
        """Count the n-grams in `text` per `label` in Spark and collect the tables to the driver.

        Table size per order is bounded by the number of input words, so limit the training data.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        prepare_workers(train_df.sparkSession)
        words = [f"word_{position}" for position in range(order + 1)]
        schema = ", ".join(f"{name} BIGINT" for name in (*words, *_COUNT_COLUMNS))
        ngrams_df = train_df.select("label", "text").mapInArrow(
            partial(_extract_ngrams, words=words), schema
        )
        ngrams_df = _aggregate_counts(ngrams_df, words)

        has_multiple_contexts = _sum_columns(_COUNT_COLUMNS) > 1.5
        tables_by_order = []
        num_tested = F.count_if(has_multiple_contexts)
        while len(words) > 2:
            words = words[1:]
            ngrams_df, metrics = materialize_with_metrics(
                _continuation_counts(ngrams_df, words), tested=num_tested
            )
            totals = _aggregate_counts(ngrams_df, words[:-1]).toDF(
                *words[:-1], *_TOTAL_COLUMNS
            )
            tables_by_order.append(
                _fit_ngram_order(
                    ngrams_df.where(has_multiple_contexts).join(totals, words[:-1]),
                    words,
                    **metrics,
                )
            )

        words = words[1:]
        total_exprs = {
            total: F.sum(count) for total, count in zip(_TOTAL_COLUMNS, _COUNT_COLUMNS)
        }
        ngrams_df, metrics = materialize_with_metrics(
            _continuation_counts(ngrams_df, words), tested=num_tested, **total_exprs
        )
        totals = {total: metrics[total] or 0.0 for total in _TOTAL_COLUMNS}
        vocabulary_df = ngrams_df.where(has_multiple_contexts).withColumns(
            {name: F.lit(totals[name]) for name in totals}
        )
        tables_by_order.append(
            _fit_ngram_order(vocabulary_df, words, metrics["tested"])
        )
        discounted, backoff_weights = zip(*reversed(tables_by_order))
        return cls(
            _fit_shared_unigrams(vocabulary_df, words[0], sum(totals.values())),
            list(discounted),
            list(backoff_weights),
        )

    def probabilities(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the per-label probability of each word in a batch of concatenated texts."""
        probability = self.shared[words]
        histories = iter_context_keys(words, sizes, len(self.rests) - 1, _BOUNDARY)
        for history, discounted, backoff in zip(histories, self.discounted, self.rests):
            probability = (
                discounted[extend(history, words)] + backoff[history] * probability
            )
        return probability

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean natural log-probability of each text's words and end token, per label."""
        result = np.empty((len(texts), len(LABELS)))
        for row_slice in text_ranges(texts):
            words, sizes = hash_words(texts[row_slice])
            log_probs = np.log(self.probabilities(words, sizes))
            result[row_slice] = (
                np.add.reduceat(log_probs, sizes_to_offsets(sizes)[:-1])
                / sizes[:, None]
            )
        return result

    @property
    def neutral_ratio(self) -> float:
        """The natural log-likelihood ratio of label 1 to label 0 for a non-discriminative word."""
        backoff = self.rests[0][context_keys(np.zeros((1, 1), np.int64))][0]
        return math.log(backoff[1] / backoff[0])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened word hashes, with a boundary token after each text, and per-text counts.

    A word is a lowercased sequence of letters, marks and digits. The regex runs only on distinct
    whitespace-delimited tokens, which is several times faster than running it on the full texts.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+")
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    word_strings = parts.flatten().filter(is_word).to_numpy(zero_copy_only=False)
    words_per_token = np.bincount(
        list_parent_indices(list_sizes(parts))[is_word], minlength=len(parts)
    )
    words = as_lists(
        pd.util.hash_array(word_strings, categorize=False).view(np.int64),
        words_per_token,
    )
    words = words.take(encoded.indices)
    text_offsets = sizes_to_offsets(list_sizes(words))[
        sizes_to_offsets(list_sizes(tokens))
    ]
    return (
        np.insert(words.flatten().to_numpy(), text_offsets[1:], _BOUNDARY),
        np.diff(text_offsets) + 1,
    )


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], words: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_ranges(batch["text"]):
            hashes, sizes = hash_words(batch["text"][row_slice])
            labels = np.repeat(batch["label"][row_slice].to_numpy(), sizes)
            lagged_hashes = [
                lag_symbols(hashes, sizes, lag, _BOUNDARY) for lag in range(len(words))
            ]
            counts = [(labels == label).astype(np.int64) for label in LABELS]
            yield pa.record_batch(
                [*reversed(lagged_hashes), *counts], names=[*words, *_COUNT_COLUMNS]
            )


def _sum_columns(names: list[str]) -> Column:
    return F.col(names[0]) + F.col(names[1])


def _aggregate_counts(ngrams_df: DataFrame, words: list[str]) -> DataFrame:
    return ngrams_df.groupBy(words).agg(
        *(F.sum(count).alias(count) for count in _COUNT_COLUMNS)
    )


def _continuation_counts(higher_order_df: DataFrame, words: list[str]) -> DataFrame:
    """Count distinct higher-order n-grams per suffix, splitting each proportionally by label."""
    label_fractions = {
        count: F.col(count) / _sum_columns(_COUNT_COLUMNS) for count in _COUNT_COLUMNS
    }
    return _aggregate_counts(higher_order_df.withColumns(label_fractions), words)


def _is_discriminative(tested: int) -> Column:
    """Check that the label rates differ significantly and by a factor of at least `MIN_RATE_RATIO`.

    To correct for multiple testing, the likelihood-ratio statistic must exceed the maximum expected
    by chance across `tested` n-grams (the risk inflation criterion of Foster and George, 1994).
    """
    counts = map(F.col, _COUNT_COLUMNS)
    totals = map(F.col, _TOTAL_COLUMNS)
    pooled_rate = _sum_columns(_COUNT_COLUMNS) / _sum_columns(_TOTAL_COLUMNS)
    statistic = 2 * sum(
        F.when(count > 0, count * F.log(count / total / pooled_rate)).otherwise(0)
        for count, total in zip(counts, totals)
    )
    scaled_rates = [
        F.col(count) * F.col(total)
        for count, total in zip(_COUNT_COLUMNS, reversed(_TOTAL_COLUMNS))
    ]
    meets_min_ratio = F.greatest(*scaled_rates) >= MIN_RATE_RATIO * F.least(
        *scaled_rates
    )
    return meets_min_ratio & (statistic > 2 * math.log(tested + 1))


def _fit_ngram_order(
    ngrams: DataFrame, words: list[str], tested: int
) -> tuple[Table, Table]:
    """Return discounted probabilities of discriminative n-grams and per-history backoff weights."""
    table = ngrams.where(_is_discriminative(tested)).toArrow()
    ngrams, counts, totals = (
        np.column_stack([table[name].to_numpy() for name in names])
        for names in (words, _COUNT_COLUMNS, _TOTAL_COLUMNS)
    )
    discounted = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, DISCOUNT)
    keys = context_keys(ngrams)
    histories, history_indices = np.unique(keys, return_inverse=True)
    backoff = np.ones((len(histories), len(LABELS)))
    np.subtract.at(backoff, history_indices, discounted)
    return Table(extend(keys, ngrams[:, -1]), discounted, [0, 0]), Table(
        histories, backoff, [1, 1]
    )


def _fit_shared_unigrams(
    vocabulary_df: DataFrame, word_col: str, total_contexts: float
) -> Table:
    """Fit pooled unigrams, assigning the mass of single-context words to the unknown word."""
    table = vocabulary_df.select(
        word_col, _sum_columns(_COUNT_COLUMNS).alias("count")
    ).toArrow()
    probabilities = table["count"].to_numpy() / (total_contexts + 1)
    return Table(
        table[word_col].to_numpy(), probabilities[:, None], [1 - probabilities.sum()]
    )
