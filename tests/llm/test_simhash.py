"""Test SimHash near-duplicate clusters against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from postpulse.llm import simhash
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    row_multiset,
    equivalence_classes,
    make_documents,
    random_text,
    with_clashing_columns,
)


def to_signed_int64(bits):
    return bits - 2**64 if bits >= 2**63 else bits


def reference_simhash(text, shingle_size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = (" ".join(words[i : i + shingle_size]).encode() for i in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_fingerprints_and_clusters_match_brute_force(spark, small_batches):
    rng = random.Random(2)
    originals = [random_text(rng, 600) for _ in range(12)]
    texts = [
        f"{text} {random_text(rng, rng.randrange(4))}"
        for text in originals
        for _ in range(6)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = pairs_within_distance(set(fingerprints), 2)
    assert len(edges) > 20
    clusters = equivalence_classes(fingerprints, edges)

    def get_component_id(fp):
        ids = (
            doc_id
            for (doc_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in clusters[fp]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = Counter(
        (doc_id, fp, get_component_id(fp))
        for (doc_id, _), fp in zip(rows, fingerprints)
    )
    result_df = simhash.find_near_duplicates(make_documents(spark, rows))
    assert row_multiset(result_df, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_splitting_oversized_buckets_preserves_clusters(
    spark, small_batches, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "CELL_ROWS", 24)
    rng, fingerprints = random.Random(distance), {0, 1, -1, -(2**63)}
    centre = rng.getrandbits(64)
    for _ in range(250):
        fingerprints.add(
            to_signed_int64(
                centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 5))
            )
        )
    for _ in range(60):
        random_fp = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints |= {
            to_signed_int64(random_fp),
            to_signed_int64(random_fp ^ sum(1 << bit for bit in flipped_bits)),
        }
    nodes_df = spark.createDataFrame([(node,) for node in fingerprints], "node BIGINT")
    edges = simhash.find_near_duplicate_edges(nodes_df, distance).collect()
    assert equivalence_classes(fingerprints, edges) == equivalence_classes(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("distance", range(8))
def test_pairs_within_distance_share_an_initial_bucket(distance):
    masks = simhash._initial_masks(distance)
    for positions in combinations(range(8), distance):
        assert any(not mask & sum(1 << 8 * i for i in positions) for mask in masks)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(3), 3000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, ""),
        (9, None),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (None, "alone without an id")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "kept") == Counter(
        [(3, "mine"), (8, "mine"), (None, "mine")]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).count() == 0
