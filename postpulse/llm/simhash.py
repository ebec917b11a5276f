"""Near-duplicate detection with 64-bit SimHash, a byte-position index and a count filter.

Fingerprints within Hamming distance d have the same byte in at least 8 - d of their 8 positions.
An inverted index maps each (position, byte) to a posting list of fingerprints. Pairs that co-occur
in at least 8 - d posting lists become candidates, and their Hamming distance is then verified.

A single index over the whole corpus would have posting lists of n / 256 entries and cost O(n^2).
Fingerprints are therefore bucketed by subsets of their bytes, chosen so that every close pair
shares a bucket. Those bytes initialise the match count, and the bucket's own posting lists add the
other positions. Oversized buckets are split until they are small, without losing any close pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.basic import bind
from postpulse.llm.arrays import (
    bounded_ranges,
    list_sizes,
    sizes_to_offsets,
    list_parent_indices,
)
from postpulse.llm.components import propagate_component_min, union_sets
from postpulse.llm.corpus import (
    ROW_KEY_TYPE,
    ascii_lower,
    filter_kept_rows,
    row_key,
    sanitise_text,
)
from postpulse.llm.workers import prepare_workers
from postpulse.operators.joins import LookupTable
from postpulse.sources.scratch import materialize

CELL_ROWS = 256

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BYTE_POSITIONS = range(8)
_BUCKET_KEYS = ["mask", "bits"]
_INDEX_ROWS = 4096
_VOTE_BATCH_SIZE = 2**19
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents whose fingerprints differ in at most `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint` (the 64 bits as a BIGINT), `component_id`
    (the smallest id in the connected component), `kept` (true for that document) and `row_key`.

    A null text or one with no words has fingerprint 0 and is matched like any other. Duplicate
    rows get identical results. A null id represents its component only if it has no other id.
    Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < len(_BYTE_POSITIONS):
        raise ValueError(
            "shingles need a word, and the distance must lie between 0 and 7"
        )
    prepare_workers(docs.sparkSession)
    hashed = docs.select(
        row_key().alias("row_key"),
        _shingle_hashes(sanitise_text(), shingle_words).alias("hashes"),
    )
    fingerprints = materialize(
        hashed.mapInArrow(_compute_fingerprints, f"row_key {ROW_KEY_TYPE}, node BIGINT")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("row_key").alias("first"))
    )
    components = LookupTable.of(
        propagate_component_min(
            nodes, find_near_duplicate_edges(nodes, max_distance), "first"
        )
    )
    return components.join_to(fingerprints, ["node"]).select(
        F.col("row_key.doc_id").alias("doc_id"),
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("first")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, with all of its columns unchanged."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return the XXH64 hash of each shingle in the text, including duplicates.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            shingle = (F.get(words, start + offset) for offset in range(shingle_words))
            return F.xxhash64(F.concat_ws(" ", *shingle))

        num_shingles = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        return F.transform(F.slice(words, 1, num_shingles), hash_shingle)

    return bind(
        F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0), hash_shingles
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(["row_key"]).append_column(
            "node", _majority_bits(batch["hashes"])
        )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of hashes, return the bits that are set in more than half of them."""
    sizes = list_sizes(hashes)
    result = np.zeros((len(hashes), len(_BYTE_POSITIONS)), np.uint8)
    for rows in bounded_ranges(sizes + 256, _VOTE_BATCH_SIZE):
        hash_bytes = _to_byte_matrix(hashes[rows].flatten().to_numpy())
        bin_offsets = 256 * list_parent_indices(sizes[rows])
        for position in _BYTE_POSITIONS:
            byte_counts = np.bincount(
                bin_offsets + hash_bytes[:, position], minlength=256 * len(sizes[rows])
            )
            is_majority = (
                2 * (byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE) > sizes[rows, None]
            )
            result[rows, position] = np.packbits(
                is_majority, axis=1, bitorder="little"
            )[:, 0]
    return pa.array(result.view("<i8")[:, 0])


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct fingerprints in `node`.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    prepare_workers(fingerprints.sparkSession)
    return (
        _assign_buckets(fingerprints.select("node"), max_distance)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(
            partial(_search_buckets, max_distance=max_distance), "a BIGINT, b BIGINT"
        )
    )


def _initial_masks(max_distance: int) -> list[int]:
    """Build byte-aligned masks such that any `max_distance` positions are excluded by one mask."""
    free_sets = list(
        combinations(_BYTE_POSITIONS, min(max_distance + 2, len(_BYTE_POSITIONS)))
    )
    uncovered, masks = set(combinations(_BYTE_POSITIONS, max_distance)), []
    while uncovered:
        free_positions = max(
            free_sets,
            key=lambda positions: len(
                uncovered & {*combinations(positions, max_distance)}
            ),
        )
        uncovered -= set(combinations(free_positions, max_distance))
        masks.append(
            _to_signed_int64(
                sum(
                    0xFF << 8 * pos
                    for pos in _BYTE_POSITIONS
                    if pos not in free_positions
                )
            )
        )
    return masks


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into `max_distance + 1` parts and extend `mask` with each.

    A pair within `max_distance` must match on at least one of the parts.
    """
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    num_parts = max_distance + 1
    return [
        mask | _to_signed_int64(sum(free_bits[part::num_parts]))
        for part in range(num_parts)
    ]


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _assign_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `node` and bucket. A bucket's nodes share their `bits` under a `mask`."""

    def explode_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("node", F.explode(masks).alias("mask"))
        return exploded.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))

    masks = _initial_masks(max_distance)
    buckets = explode_buckets(fingerprints, F.lit(masks).cast("array<bigint>"))
    small_buckets = []
    # An unsplittable bucket has at most `max_distance` unmasked bits, so it fits this limit.
    max_bucket_size = max(CELL_ROWS, 2**max_distance)
    while True:
        oversized = LookupTable.of(
            buckets.groupBy(_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        if not oversized.measured["count"]:
            return reduce(DataFrame.unionByName, small_buckets, buckets)
        small_buckets.append(oversized.join_to(buckets, _BUCKET_KEYS, "anti"))
        refined_masks = {mask: _refine_mask(mask, max_distance) for mask in masks}
        mask_lookup = F.from_json(
            F.lit(json.dumps(refined_masks)), "MAP<STRING, ARRAY<BIGINT>>"
        )
        members = oversized.join_to(buckets, _BUCKET_KEYS, "semi")
        buckets = materialize(
            explode_buckets(
                members, mask_lookup[F.col("mask").cast("string")]
            ).distinct()
        )
        masks = sorted(
            {mask for child_masks in refined_masks.values() for mask in child_masks}
        )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find edges in a partition's sorted buckets, a few thousand fingerprints at a time."""
    for nodes, masks, sizes in _iter_complete_buckets(batches):
        offsets = sizes_to_offsets(sizes)
        for buckets in bounded_ranges(sizes, _INDEX_ROWS):
            rows = slice(offsets[buckets.start], offsets[buckets.stop])
            members = nodes[rows]
            roots = np.arange(len(members))
            union_sets(
                roots,
                *_find_close_pairs(
                    members,
                    masks[rows],
                    list_parent_indices(sizes[buckets]),
                    max_distance,
                ),
            )
            is_non_root = members[roots] != members
            yield pa.record_batch(
                {"a": members[roots][is_non_root], "b": members[is_non_root]}
            )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the nodes, masks and sizes of complete buckets.

    The last bucket of each batch is buffered, since it may continue in the next batch.
    """
    nodes = masks = np.empty(0, np.int64)
    for batch in batches:
        nodes = np.concatenate([nodes, batch["node"].to_numpy()])
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        bucket_ends = np.flatnonzero(np.diff(masks) | np.diff(nodes & masks)) + 1
        if len(bucket_ends):
            yield nodes, masks, np.diff(bucket_ends, prepend=0)
            nodes = nodes[bucket_ends[-1] :]
            masks = masks[bucket_ends[-1] :]
    if len(nodes):
        yield nodes, masks, np.array([len(nodes)])


def _find_close_pairs(
    nodes: np.ndarray, masks: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs within `max_distance` in each bucket.

    Builds an inverted index, filters pairs by matching byte count and verifies Hamming distance.
    """
    # Leave at least one required match to the posting lists, so every close pair appears in one.
    min_matches = len(_BYTE_POSITIONS) - max_distance
    is_masked = _to_byte_matrix(masks) == 0xFF
    shared_by_bucket = is_masked & (is_masked.cumsum(axis=1) < min_matches)
    row, position = np.nonzero(~shared_by_bucket)
    posting_keys = (
        bucket_ids[row] * len(_BYTE_POSITIONS) + position
    ) * 256 + _to_byte_matrix(nodes)[row, position]
    order = np.argsort(posting_keys, kind="stable")
    row = row[order]
    posting_keys = posting_keys[order]

    num_following = (
        np.searchsorted(posting_keys, posting_keys, "right")
        - np.arange(len(posting_keys))
        - 1
    )
    left_entry = list_parent_indices(num_following)
    right_entry = (
        left_entry
        + 1
        + np.arange(len(left_entry))
        - sizes_to_offsets(num_following)[left_entry]
    )
    pairs, match_counts = np.unique(
        row[left_entry] * len(nodes) + row[right_entry], return_counts=True
    )
    left, right = np.divmod(pairs, len(nodes))

    is_candidate = match_counts + shared_by_bucket.sum(axis=1)[left] >= min_matches
    left = left[is_candidate]
    right = right[is_candidate]
    is_close = (
        np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64)) <= max_distance
    )
    return left[is_close], right[is_close]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return (
        values.astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, len(_BYTE_POSITIONS))
    )
