"""Two variable-order Markov models over characters, one per label, with Witten-Bell smoothing.

    P(c | h) = (n(h c) + t(h) P(c | h without its first character)) / (n(h) + t(h))

Here t(h) is the number of distinct characters seen after h. Histories below a minimum count for
a label are pruned from that label's model, so the effective order at each character depends on
the training data. Characters are UTF-8 bytes, and an end symbol is appended to each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import bounded_ranges, sizes_to_offsets
from postpulse.llm.ngrams import Table, iter_context_keys, extend
from postpulse.llm.training import LABELS
from postpulse.llm.workers import prepare_workers
from postpulse.sources.scratch import materialize

_END_SYMBOL = 256
_CHARACTER_BATCH_SIZE = 2**18
_COUNTS_SCHEMA = "history BIGINT, gram BIGINT, label BIGINT, count BIGINT"


@dataclass(frozen=True)
class MarkovPair:
    """A pair of fitted Markov models, stored as n-gram tables with one value per label."""

    max_history: int
    seen: Table
    escape: Table

    @classmethod
    def fit(
        cls, train_df: DataFrame, max_history: int = 6, min_count: int = 5
    ) -> MarkovPair:
        """Count the n-grams in `text` per `label` in Spark and collect histories meeting `min_count`.

        Table size per order is bounded by the number of input bytes, so limit the training data.
        """
        if max_history < 0:
            raise ValueError("a history cannot have a negative length")
        prepare_workers(train_df.sparkSession)
        history_window = Window.partitionBy("history", "label")
        total = F.sum("count").over(history_window)
        num_distinct = F.count("*").over(history_window)
        weights_df = materialize(
            train_df.select("label", "text")
            .mapInArrow(partial(_count_ngrams, max_history=max_history), _COUNTS_SCHEMA)
            .groupBy("history", "gram", "label")
            .agg(F.sum("count").alias("count"))
            .withColumns(
                {
                    "total": total,
                    "seen": F.col("count") / (total + num_distinct),
                    "escape": num_distinct / (total + num_distinct),
                }
            )
            .filter(F.col("total") >= min_count)
        )
        discounted = _table(weights_df, "gram", "seen", 0.0)
        return cls(
            max_history, discounted, _table(weights_df, "history", "escape", 1.0)
        )

    def probabilities(self, characters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the per-label probability of each character in a batch of concatenated texts."""
        probability = 1 / (_END_SYMBOL + 1)
        for history in iter_context_keys(
            characters, sizes, self.max_history, _END_SYMBOL
        ):
            discounted = self.seen[extend(history, characters)]
            probability = discounted + self.escape[history] * probability
        return probability

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean natural log-probability of each text's bytes and end symbol, per label."""
        result = np.empty((len(texts), len(LABELS)))
        for row_slice, characters, sizes in _encode_characters(texts):
            log_probs = np.log(self.probabilities(characters, sizes))
            result[row_slice] = (
                np.add.reduceat(log_probs, sizes_to_offsets(sizes)[:-1])
                / sizes[:, None]
            )
        return result


def _encode_characters(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each batch's row slice, UTF-8 bytes with end symbols, and per-row symbol counts."""
    lengths = pc.binary_length(texts).to_numpy()
    for row_slice in bounded_ranges(lengths, _CHARACTER_BATCH_SIZE):
        utf8_bytes = np.frombuffer(
            "".join(texts[row_slice].to_pylist()).encode(), np.uint8
        )
        symbols = np.insert(
            utf8_bytes.astype(np.int64),
            sizes_to_offsets(lengths[row_slice])[1:],
            _END_SYMBOL,
        )
        yield row_slice, symbols, lengths[row_slice] + 1


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_history: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, characters, sizes in _encode_characters(batch["text"]):
            labels = np.repeat(
                batch["label"][row_slice].to_numpy().astype(np.int64), sizes
            )
            for history in iter_context_keys(
                characters, sizes, max_history, _END_SYMBOL
            ):
                keys = {
                    "history": history,
                    "gram": extend(history, characters),
                    "label": labels,
                }
                counts = pa.table(keys).group_by(keys, use_threads=False)
                counts = counts.aggregate([([], "count_all")])
                yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _table(
    weights_df: DataFrame, key_col: str, value_col: str, default: float
) -> Table:
    pivoted = (
        weights_df.groupBy(key_col)
        .pivot("label", LABELS)
        .max(value_col)
        .fillna(default)
        .toArrow()
    )
    values = np.column_stack([pivoted[str(label)].to_numpy() for label in LABELS])
    return Table(pivoted[key_col].to_numpy(), values, [default] * len(LABELS))
