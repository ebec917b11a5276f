"""Perplexity scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(its class | previous class) P(word | its class)

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Spark
counts all unigrams and bigrams in the training texts. The vocabulary remains a DataFrame, so it
can be arbitrarily large.

Exchange clustering assigns classes in two stages. The first clusters units in a fixed-size matrix:
each of the most frequent words is its own unit, and rarer words are bucketed by suffix hash. The
second runs in Spark and reassigns each rarer word based on its own bigram contexts. Only
out-of-vocabulary words fall back to the class of their suffix.
Transitions use Witten-Bell smoothing. Emissions use add-one smoothing, with one unknown word per
class.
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
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm import word_exchange
from postpulse.llm.arrays import as_lists, list_sizes, sum_lists, text_ranges
from postpulse.llm.corpus import sanitise_text
from postpulse.llm.exchange import class_bigrams, exchange_classes
from postpulse.llm.workers import prepare_workers, broadcast_model
from postpulse.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

# Number of frequent words whose counts are broadcast; the rest are joined. Does not affect scores.
BROADCAST_WORDS = 2**18

_BROADCAST_WORD_BYTES = 64
_SUFFIX_LENGTH = 3
_END_TOKEN = ""
_PARTIAL_SCORE_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, sequence BINARY, log_counts DOUBLE, rare ARRAY<STRING>"


@dataclass(frozen=True)
class ClusteringUnits:
    """First-stage clustering units: individual frequent words, followed by suffix hash buckets."""

    words: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.words) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit index of each word."""
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
        distinct_suffixes = suffixes.dictionary.to_numpy(zero_copy_only=False)
        buckets = (
            pd.util.hash_array(distinct_suffixes, categorize=False) % self.endings
        ).astype(np.int64)
        word_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.where(
            word_indices >= 0,
            word_indices,
            len(self.words) + buckets[suffixes.indices.to_numpy()],
        )


@dataclass(frozen=True)
class WordClasses:
    """The `count` and `class` of each training `word`, with per-unit classes for unseen words.

    `log_steps[i, j]` is the log10 score contribution of class j following class i. It combines
    the transition probability with the emission denominator of class j.
    """

    vocabulary: DataFrame
    units: ClusteringUnits
    class_of: np.ndarray
    log_steps: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class of each word. Runs a Spark job, so it cannot be called from a task."""
        words_df = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"word": words})
        )
        known = self.vocabulary.join(words_df, "word", "semi").toArrow()
        known_classes = (
            known["class"]
            .take(pc.index_in(words, known["word"]))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            known_classes >= 0, known_classes, self.class_of[self.units.of(words)]
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model: training token count, vocabulary size, frequent words and word classes."""

    tokens: int
    distinct: int
    frequent: pa.RecordBatch
    classes: WordClasses

    @property
    def vocabulary(self) -> DataFrame:
        """The `count` and `class` of each `word` in the training data."""
        return self.classes.vocabulary

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        classes: int = 64,
        single_words: int = 2048,
        endings: int = 1024,
    ) -> ClassBigramModel:
        """Fit the model on the full `text` of every row, treating null text as empty.

        The clustering matrix takes 8 * (single_words + endings)**2 bytes in each counting task and
        on the driver. While rarer words are reassigned, their classes are broadcast at one byte
        per word for up to 256 classes. Fitting on empty input produces an empty vocabulary.
        """
        if min(classes, endings) < 1 or single_words < 0:
            raise ValueError(
                "there must be at least one class and one group of endings"
            )
        prepare_workers(docs_df.sparkSession)
        texts = docs_df.select(sanitise_text().alias("text"))
        grouped_counts = texts.mapInArrow(
            _count_words, "word STRING, count BIGINT"
        ).groupBy("word")
        counts_df, metrics = materialize_with_metrics(
            grouped_counts.agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            distinct=F.count("*"),
        )
        n_tokens = metrics["tokens"] or 0
        vocab_size = metrics["distinct"]
        blocks = word_exchange.count_blocks(vocab_size, n_tokens)
        word_ids_df = materialize(word_exchange.assign_word_ids(counts_df, blocks))
        frequent = _most_frequent(word_ids_df, max(BROADCAST_WORDS, single_words))
        units = ClusteringUnits(
            pa.array(frequent["word"][:single_words].to_pylist(), pa.string()), endings
        )

        bigrams = _count_unit_bigrams(texts, units)
        unit_classes = exchange_classes(bigrams, classes)
        n_fixed = len(units.words)
        frequent_ids = frequent["id"].to_numpy()
        fixed_bigrams = class_bigrams(
            bigrams[:n_fixed, :n_fixed], unit_classes[:n_fixed], classes
        )

        passages_df = _encode_passages(texts, frequent["word"])
        contexts_df = word_exchange.store_contexts(
            passages_df, word_ids_df, blocks, frequent_ids, n_fixed
        )
        initial_classes = word_exchange.classes_by_id(
            word_ids_df, blocks, classes, lambda words: unit_classes[units.of(words)]
        )
        class_by_id, transition_counts = word_exchange.exchange_words(
            contexts_df, blocks, initial_classes, fixed_bigrams
        )
        vocabulary = materialize(_with_classes(word_ids_df, class_by_id))
        release_materialized(counts_df, word_ids_df, contexts_df)

        sizes = vocabulary.groupBy("class").count().toArrow()
        class_sizes = np.bincount(
            sizes["class"].to_numpy(), sizes["count"].to_numpy(), classes
        )
        word_classes = WordClasses(
            vocabulary,
            units,
            unit_classes,
            _log_transition_matrix(transition_counts, class_sizes),
        )
        frequent_columns = {name: frequent[name] for name in ("word", "count")}
        frequent_columns["class"] = class_by_id[frequent_ids].astype(np.int64)
        return cls(
            n_tokens, vocab_size, pa.record_batch(frequent_columns), word_classes
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return one row per input row, with the log10 probability of its full text as `score`.

        The other output columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
        `base_score` (the score under an add-one smoothed unigram model) and `perplexity`.
        Null or empty text contains only the end token. Duplicate rows and null ids are scored
        normally. Other input columns are ignored, and empty input produces empty output.

        Short, frequent training words use a broadcast lookup, and the rest are joined. If a joined
        word is a hot key here, such as a long URL, adaptive query execution handles the skew.
        """
        units = self.classes.units
        unit_classes = self.classes.class_of
        log_steps = self.classes.log_steps
        broadcast_lookups = broadcast_model(
            docs_df.sparkSession, (self.frequent, units, unit_classes, len(log_steps))
        )

        @F.arrow_udf("double")
        def score_transitions(sequences: pa.Array, joined: pa.Array) -> pa.Array:
            return pa.array(
                map(partial(_sum_log_transitions, log_steps), sequences, joined),
                pa.float64(),
            )

        partial_scores_df = materialize(
            docs_df.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
            .mapInArrow(
                partial(_compute_partial_scores, model=broadcast_lookups),
                _PARTIAL_SCORE_SCHEMA,
            )
            .withColumn("row", F.monotonically_increasing_id())
        )
        rare_scores_df = (
            partial_scores_df.select("row", F.posexplode("rare").alias("nth", "word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
                F.collect_list(F.struct("nth", "class")).alias("joined"),
            )
        )
        n_tokens = F.col("n_tokens")
        log_counts = F.col("log_counts") + F.col("log_rare")
        score = log_counts + score_transitions("sequence", "joined")
        base_score = log_counts - n_tokens * math.log10(self.tokens + self.distinct + 1)
        return (
            partial_scores_df.withColumn("rare", F.size("rare"))
            .join(rare_scores_df, "row", "left")
            .fillna(0, ["known", "log_rare"])
            .select(
                "doc_id",
                "n_tokens",
                (n_tokens - F.col("rare") + F.col("known")).alias("n_known"),
                base_score.alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / n_tokens).alias("perplexity"),
            )
        )


def _tokenise_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, pa.DictionaryArray, np.ndarray]]:
    """Yield (row slice, tokens, tokens per row) in chunks. The end token is the empty string."""
    for row_slice in text_ranges(batch["text"]):
        texts = pc.ascii_trim_whitespace(
            pc.ascii_lower(batch["text"][row_slice].cast(pa.string()))
        )
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(texts, _END_TOKEN, " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated)
        yield row_slice, token_lists.flatten().dictionary_encode(), list_sizes(
            token_lists
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, tokens, _ in _tokenise_batch(batch):
            counts = np.bincount(tokens.indices.to_numpy())
            yield pa.record_batch({"word": tokens.dictionary, "count": counts})


def _most_frequent(vocabulary: DataFrame, words: int) -> pa.RecordBatch:
    """Return the top short words by descending count, prefiltering with a histogram of counts."""
    short_words_df = vocabulary.where(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
    histogram = (
        short_words_df.groupBy("count").agg(F.count("*").alias("words")).toPandas()
    )
    histogram = histogram.sort_values("count", ascending=False)
    thresholds = histogram["count"][histogram["words"].cumsum() >= words]
    candidates_df = short_words_df.where(
        F.col("count") >= int(max(thresholds, default=0))
    )
    table = candidates_df.orderBy(F.desc("count"), "word").limit(words).toArrow()
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _count_unit_bigrams(texts: DataFrame, units: ClusteringUnits) -> np.ndarray:
    """Return the unit bigram count matrix. A text's first word counts as following an end token."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(units) ** 2, np.int64)
        for batch in batches:
            for _, tokens, _ in _tokenise_batch(batch):
                sequence = units.of(tokens.dictionary)[tokens.indices.to_numpy()]
                np.add.at(counts, np.roll(sequence, 1) * len(units) + sequence, 1)
        for unit, row in enumerate(counts.reshape(len(units), -1)):
            if len(next_units := np.flatnonzero(row)):
                yield pa.record_batch(
                    {"pair": unit * len(units) + next_units, "count": row[next_units]}
                )

    grouped_counts = texts.mapInArrow(count_pairs, "pair BIGINT, count BIGINT").groupBy(
        "pair"
    )
    bigrams = np.zeros(len(units) ** 2)
    for batch in (
        grouped_counts.agg(F.sum("count").alias("count")).toArrow().to_batches()
    ):
        bigrams[batch["pair"].to_numpy()] = batch["count"].to_numpy()
    return bigrams.reshape(len(units), -1)


def _encode_passages(texts: DataFrame, frequent: pa.Array) -> DataFrame:
    """Encode a chunk of texts per row as `codes`: indices into `frequent` followed by `rare`."""
    broadcast_words = broadcast_model(texts.sparkSession, frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in _tokenise_batch(batch):
                indices = (
                    pc.index_in(tokens.dictionary, broadcast_words.value)
                    .fill_null(-1)
                    .to_numpy()
                )
                codes = np.where(
                    indices < 0,
                    len(broadcast_words.value) + np.cumsum(indices < 0) - 1,
                    indices,
                )
                packed = word_exchange.pack(codes[tokens.indices.to_numpy()])
                rare_words = tokens.dictionary.filter(indices < 0)
                yield pa.record_batch(
                    {"codes": [packed], "rare": as_lists(rare_words, [len(rare_words)])}
                )

    return texts.mapInArrow(encode, "codes BINARY, rare ARRAY<STRING>")


def _with_classes(word_ids_df: DataFrame, class_by_id: np.ndarray) -> DataFrame:
    broadcast_classes = broadcast_model(word_ids_df.sparkSession, class_by_id)

    @F.arrow_udf("long")
    def lookup_class(ids: pa.Array) -> pa.Array:
        return pa.array(broadcast_classes.value[ids.to_numpy()], pa.int64())

    return word_ids_df.select("word", "count", lookup_class("id").alias("class"))


def _sum_log_transitions(
    log_steps: np.ndarray, packed: pa.BinaryScalar, joined: pa.ListScalar
) -> float:
    """Sum `log_steps` over one text, using the classes in `joined` for its known rare words."""
    n_classes = len(log_steps)
    flagged_classes = np.frombuffer(packed.as_py(), np.min_scalar_type(2 * n_classes))
    sequence = flagged_classes % n_classes
    if joined.is_valid:
        rare_indices, rare_classes = (
            field.to_numpy() for field in joined.values.flatten()
        )
        sequence[np.flatnonzero(flagged_classes >= n_classes)[rare_indices]] = (
            rare_classes
        )
    return log_steps[np.roll(sequence, 1), sequence].sum()


def _log_transition_matrix(
    transition_counts: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    token_counts = transition_counts.sum(axis=0)
    unigram_probs = (token_counts + 1) / (token_counts.sum() + len(token_counts))
    n_successors = np.maximum((transition_counts > 0).sum(axis=1, keepdims=True), 1)
    transition_probs = (transition_counts + n_successors * unigram_probs) / (
        transition_counts.sum(axis=1, keepdims=True) + n_successors
    )
    return np.log10(transition_probs / (token_counts + class_sizes + 1))


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each text's summed frequent-word log counts, `rare` words and class `sequence`.

    In `sequence`, a rare word gets the class of its suffix, offset by the class count to flag it.
    """
    frequent, units, unit_classes, n_classes = model.value
    for batch in batches:
        for row_slice, tokens, sizes in _tokenise_batch(batch):
            token_indices = tokens.indices.to_numpy()
            frequent_indices = pc.index_in(tokens.dictionary, frequent["word"])
            counts = (
                frequent["count"]
                .take(frequent_indices)
                .fill_null(0)
                .to_numpy()[token_indices]
            )
            rare_sizes = sum_lists(counts == 0, sizes).astype(np.int64)
            known_classes = (
                frequent["class"].take(frequent_indices).fill_null(-1).to_numpy()
            )
            flagged_classes = np.where(
                known_classes >= 0,
                known_classes,
                n_classes + unit_classes[units.of(tokens.dictionary)],
            )
            sequence = flagged_classes.astype(np.min_scalar_type(2 * n_classes))[
                token_indices
            ]
            sequences = np.split(sequence, np.cumsum(sizes)[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": sizes.astype(np.int64),
                    "sequence": [part.tobytes() for part in sequences],
                    "log_counts": sum_lists(np.log10(counts + 1), sizes),
                    "rare": as_lists(
                        tokens.dictionary.take(token_indices[counts == 0]), rare_sizes
                    ),
                }
            )
