"""Test near-duplicate vector detection against an all-pairs comparison in double precision."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from postpulse.llm.embedding_dedup import find_near_duplicate_vectors, quantise
from tests.llm.samples import row_multiset, equivalence_classes, with_clashing_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def unit_vector(vector):
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    scaled = np.array(vector) / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)


def brute_force_dedup(rows, threshold):
    unit_vectors = [unit_vector(vector) for _, vector in rows]
    edges = [
        (a, b)
        for (a, u), (b, v) in combinations(enumerate(unit_vectors), 2)
        if u is not None and v is not None and len(u) == len(v) and u @ v >= threshold
    ]
    degrees = Counter(np.ravel(edges))
    components = equivalence_classes(range(len(rows)), edges)
    result = Counter()
    for i, (vec_id, _) in enumerate(rows):
        min_id = min({rows[j][0] for j in components[i]} - {None}, default=None)
        result[vec_id, degrees[i], min_id, vec_id == min_id] += 1
    return result


def vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_degrees_and_components_match_brute_force(spark, many_partitions):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(60, 16)))
    vectors += [
        vector_at_cosine(rng, vector, 0.9 + rng.choice([-1e-9, 1e-9]))
        for vector in vectors
    ]
    vectors += [vectors[0] + rng.normal(size=16) * 0.25 for _ in range(80)] + [
        vectors[1]
    ] * 40
    for _ in range(30):
        vectors.append(vector_at_cosine(rng, vectors[-1], 0.91))
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [
        *[
            (900, None),
            (901, []),
            (902, [0.0, -0.0]),
            (903, [0.0, -0.0]),
            (904, [1.0, None]),
        ],
        *[
            (905, [1.0, math.nan]),
            (906, [1.0, -math.inf]),
            (907, [1.0, 2.0]),
            (907, [1.0, 2.0]),
        ],
        *[(908, [1e300, 2e300]), (909, [1e-300, 2e-300]), (910, [1.0, 2.0, 0.0])],
        *[(None, [1.0, 2.1]), (None, [-1.0]), (None, None)],
    ]
    actual = find_near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert row_multiset(actual) == brute_force_dedup(rows, 0.9)


def test_large_near_duplicate_groups_match_brute_force(spark):
    rng = np.random.default_rng(16)
    vectors = rng.normal(size=(6000, 12))
    vectors[:2000] = vectors[0] + rng.normal(size=(2000, 12)) * 0.01
    vectors[2000:3000] = vectors[2000] + rng.normal(size=(1000, 12)) * 0.3
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = [np.flatnonzero(unit_vectors @ unit >= 0.9) for unit in unit_vectors]
    labels, prev_labels = np.arange(len(unit_vectors)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.array([labels[neighbours].min() for neighbours in adjacency]),
            labels,
        )

    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    assert row_multiset(
        find_near_duplicate_vectors(spark.createDataFrame(table))
    ) == Counter(
        (i, len(neighbours) - 1, labels[i], labels[i] == i)
        for i, neighbours in enumerate(adjacency)
    )


VECTORS = st.lists(st.floats(-1e6, 1e6), min_size=5, max_size=5).filter(any)


@given(VECTORS, VECTORS)
def test_quantisation_error_is_within_bound(u, v):
    a, b = quantise(pa.array([u, v])).to_pylist()
    estimate = a["scale"] * b["scale"] * np.dot(a["codes"], b["codes"])
    bound = a["error"] + b["error"] + a["error"] * b["error"]
    assert abs(estimate - unit_vector(u) @ unit_vector(v)) <= bound + 1e-12
    assert bound < 0.02


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
