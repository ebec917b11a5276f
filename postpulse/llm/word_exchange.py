"""Exchange clustering for vocabularies too large for one matrix (after Uszkoreit and Brants, 2008).

Words are hash-partitioned into blocks, and each block is stored with its words' neighbours. In each
pass, tasks count each word's neighbours by class and propose its best class. The driver holds only
the class assignments, at one byte per word for up to 256 classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.exchange import best_classes, log_likelihood
from postpulse.llm.workers import broadcast_model
from postpulse.sources.scratch import release_materialized, materialize

BLOCK_WORDS = 2**14
BLOCK_TOKENS = 2**20

_BLOCK_SCHEMA = "block BIGINT, packed BINARY"


def count_blocks(words: int, num_tokens: int) -> int:
    """Return the block count needed to average at most `BLOCK_WORDS` and `BLOCK_TOKENS` each."""
    return max(1, math.ceil(words / BLOCK_WORDS), math.ceil(num_tokens / BLOCK_TOKENS))


def assign_word_ids(vocabulary: DataFrame, blocks: int) -> DataFrame:
    """Add a nearly contiguous `id` such that `id % blocks` is the block of the `word`."""
    partitioned = vocabulary.withColumn(
        "block", F.pmod(F.xxhash64("word"), F.lit(blocks))
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("block").orderBy("word")).cast("long")
        - 1
    )
    return partitioned.withColumn("id", index_in_block * blocks + F.col("block")).drop(
        "block"
    )


def classes_by_id(
    indexed_vocab: DataFrame,
    blocks: int,
    classes: int,
    class_of: Callable[[pa.Array], np.ndarray],
) -> np.ndarray:
    """Apply `class_of` to each word and return the classes as an array indexed by word id."""

    def classify_block(words: pa.Table) -> pa.Table:
        block_classes = class_of(words.sort_by("id")["word"].combine_chunks())
        return pa.table({"block": words["block"][:1], "packed": [pack(block_classes)]})

    by_block = indexed_vocab.withColumn("block", F.col("id") % blocks).groupBy("block")
    dtype = np.min_scalar_type(classes - 1)
    rows = by_block.applyInArrow(classify_block, _BLOCK_SCHEMA).collect()
    classes_by_block = {block: unpack(packed).astype(dtype) for block, packed in rows}
    assignments = np.zeros(
        blocks * max(map(len, classes_by_block.values()), default=0), dtype
    )
    for block, block_classes in classes_by_block.items():
        assignments[block::blocks][: len(block_classes)] = block_classes
    return assignments


def store_contexts(
    passages: DataFrame,
    indexed_vocab: DataFrame,
    blocks: int,
    frequent_ids: np.ndarray,
    num_fixed: int,
) -> DataFrame:
    """Materialize one row per block, containing every occurrence of the block's words.

    The first `num_fixed` frequent words have fixed classes and are excluded.

    Each row of `passages` holds whole texts as packed `codes`: indices into the frequent word list
    followed by the row's own `rare` list. An occurrence consists of the word's index in its block,
    the previous and next word ids, and whether the previous word is fixed.
    """
    frequent_ids_bc = broadcast_model(passages.sparkSession, frequent_ids)

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, passage_rare_ids in zip(batch["codes"], batch["ids"]):
                codes = unpack(packed.as_py())
                ids = np.concatenate(
                    [frequent_ids_bc.value, passage_rare_ids.values.to_numpy()]
                )[codes]
                positions = np.flatnonzero(codes >= num_fixed)
                if not len(positions):
                    continue
                positions = positions[np.argsort(ids[positions] % blocks)]
                block_ids, offsets = np.unique(
                    ids[positions] % blocks, return_index=True
                )
                prev_ids = ids[positions - 1]
                next_ids = ids[(positions + 1) % len(ids)]
                occurrences = np.stack(
                    [
                        ids[positions] // blocks,
                        prev_ids,
                        next_ids,
                        codes[positions - 1] < num_fixed,
                    ]
                )
                chunks = [
                    pack(chunk) for chunk in np.split(occurrences, offsets[1:], axis=1)
                ]
                yield pa.record_batch({"block": block_ids, "packed": chunks})

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        occurrences = np.hstack(
            [unpack(chunk.as_py()).reshape(4, -1) for chunk in chunks["packed"]]
        )
        packed = pack(occurrences[:, np.argsort(occurrences[0])])
        return pa.table({"block": chunks["block"][:1], "packed": [packed]})

    indexed_passages = materialize(
        passages.withColumn("passage", F.monotonically_increasing_id())
    )
    rare_ids = (
        indexed_passages.select("passage", F.posexplode("rare").alias("nth", "word"))
        .join(indexed_vocab.hint("merge"), "word")
        .groupBy("passage")
        .agg(F.sort_array(F.collect_list(F.struct("nth", "id")))["id"].alias("ids"))
    )
    encoded = indexed_passages.drop("rare").join(
        rare_ids.hint("merge"), "passage", "left"
    )
    chunks = encoded.select(
        "codes", F.coalesce("ids", F.array()).alias("ids")
    ).mapInArrow(split_by_block, _BLOCK_SCHEMA)
    by_block = chunks.repartition(blocks, "block").groupBy("block")
    contexts = materialize(by_block.applyInArrow(merge_chunks, _BLOCK_SCHEMA))
    release_materialized(indexed_passages)
    return contexts


def exchange_words(
    contexts: DataFrame,
    blocks: int,
    class_of: np.ndarray,
    fixed_bigrams: np.ndarray,
    tolerance: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimised class of each word id and the resulting class bigram counts.

    `fixed_bigrams` holds the class bigram counts for pairs of fixed words. Simultaneous moves can
    conflict, so about half are reverted at random until the recomputed likelihood improves.
    Iteration stops when a pass gains at most `tolerance` nats per token.
    """

    def run_pass(assignments: np.ndarray, bigram_counts: np.ndarray) -> np.ndarray:
        state_bc = broadcast_model(contexts.sparkSession, (assignments, bigram_counts))
        propose_fn = partial(_propose_moves, blocks=blocks, state=state_bc)
        proposed = assignments.copy()
        for block, packed in contexts.mapInArrow(propose_fn, _BLOCK_SCHEMA).collect():
            block_classes = unpack(packed)
            proposed[block::blocks][: len(block_classes)] = block_classes
        state_bc.destroy()
        return proposed

    def count_bigrams(assignments: np.ndarray) -> np.ndarray:
        assignments_bc = broadcast_model(contexts.sparkSession, assignments)
        count_fn = partial(
            _count_class_bigrams,
            blocks=blocks,
            classes=len(fixed_bigrams),
            class_of=assignments_bc,
        )
        rows = contexts.mapInArrow(count_fn, "packed BINARY").collect()
        assignments_bc.destroy()
        partial_counts = (
            unpack(row.packed).reshape(fixed_bigrams.shape) for row in rows
        )
        return sum(partial_counts, fixed_bigrams)

    bigram_counts, rng = count_bigrams(class_of), np.random.default_rng(0)
    proposed = run_pass(class_of, bigram_counts)
    while (proposed != class_of).any():
        proposed_counts = count_bigrams(proposed)
        gain = log_likelihood(proposed_counts) - log_likelihood(bigram_counts)
        if gain <= 0:
            proposed = np.where(
                rng.integers(2, size=len(class_of), dtype=bool), proposed, class_of
            )
            continue
        class_of, bigram_counts = proposed, proposed_counts
        if gain > tolerance * bigram_counts.sum():
            proposed = run_pass(class_of, bigram_counts)
    return class_of, bigram_counts


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, after grouping their bytes by significance."""
    planes = values.astype("<i8").ravel().view(np.uint8).reshape(-1, 8).T
    width = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 8))
    return bytes([width]) + zstandard.compress(planes[:width].tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of `pack` into a flat integer array."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block, packed in zip(batch["block"], batch["packed"]):
            yield block.as_py(), unpack(packed.as_py()).reshape(4, -1)


def _count_class_bigrams(
    batches: Iterator[pa.RecordBatch], blocks: int, classes: int, class_of: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count the class bigrams that contain at least one movable word.

    A bigram of two movable words is counted once, at its first word.
    """
    counts = np.zeros(classes**2, np.int64)
    for block, (word_indices, prev_ids, next_ids, prev_is_fixed) in _unpack_blocks(
        batches
    ):
        word_classes = class_of.value[block::blocks].astype(np.int64)[word_indices]
        counts += np.bincount(
            word_classes * classes + class_of.value[next_ids], minlength=classes**2
        )
        incoming_bigrams = (
            class_of.value[prev_ids].astype(np.int64) * classes + word_classes
        )
        counts += np.bincount(incoming_bigrams[prev_is_fixed > 0], minlength=classes**2)
    yield pa.record_batch({"packed": [pack(counts)]})


def _propose_moves(
    batches: Iterator[pa.RecordBatch], blocks: int, state: Broadcast
) -> Iterator[pa.RecordBatch]:
    class_of, bigram_counts = state.value
    classes = len(bigram_counts)
    for block, (word_indices, prev_ids, next_ids, _) in _unpack_blocks(batches):
        block_classes = class_of[block::blocks]
        counts_by_side = (
            np.bincount(
                word_indices * classes + class_of[neighbour_ids],
                minlength=len(block_classes) * classes,
            )
            for neighbour_ids in (next_ids, prev_ids)
        )
        neighbour_counts = np.hstack(
            [counts.reshape(-1, classes) for counts in counts_by_side]
        )
        proposed = best_classes(neighbour_counts, block_classes, bigram_counts)
        yield pa.record_batch({"block": [block], "packed": [pack(proposed)]})
