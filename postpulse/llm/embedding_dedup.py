"""Find near-duplicate vectors by cosine similarity, using an int8 prefilter with no false negatives.

A unit vector u is quantised as s q + r, with int8 codes q, a scale s and the error e = |r|. By the
Cauchy-Schwarz inequality, the cosine of two vectors is at most s s' (q . q') + e + e' + e e'.

Distinct vectors are hash-partitioned into blocks, and each pair of blocks forms a tile processed
by one task. The first pass shuffles only the quantised vectors. A second pass fetches the full
vectors whose upper bound meets the threshold and verifies those pairs in double precision. Tasks
never emit the full list of pairs, only each vector's link count and one edge that preserves
connectivity.

The result is exact, but the cost of the prefilter is quadratic in the number of distinct vectors.
That cost is spread evenly across tiles regardless of the data distribution.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import as_lists, list_sizes, sizes_to_offsets, sum_lists
from postpulse.llm.components import propagate_component_min, union_sets
from postpulse.llm.workers import prepare_workers
from postpulse.operators.joins import LookupTable
from postpulse.sources.scratch import materialize, materialize_with_metrics

BLOCK_COMPONENTS = 2**21

_TILE_KEYS = ["dimensions", "low", "high"]
_QUANTISED_TYPE = "STRUCT<codes: ARRAY<TINYINT>, scale: DOUBLE, error: DOUBLE>"
# Process each tile in patches small enough for their dot products to fit in the CPU cache.
_PATCH_ROWS, _PATCH_COLUMNS = 256, 1024
# Sums of this many int8 products stay below 2**24, so they are exact in float32.
_MAX_EXACT_FLOAT32_DIMENSIONS = 2**24 // 127**2
# Allows for float32 rounding error when computing the upper bound from a dot product.
_ROUNDING_TOLERANCE = 1e-5


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Link rows whose `embedding` values have a cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest id in the connected component), and `kept` (true for that id).

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked, nor are vectors of different dimensions. Duplicate rows link to each other. A null id
    represents its component only if the component has no other id. Other columns are ignored,
    and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must lie between -1 and 1")
    prepare_workers(vectors.sparkSession)
    digest = F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    hashed_df = vectors.select(
        "vec_id", "embedding", F.when(_is_valid_embedding(), digest).alias("digest")
    )
    distinct_df, metrics = materialize_with_metrics(
        hashed_df.filter(_is_valid_embedding())
        .groupBy("digest")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("quantised", F.arrow_udf(quantise, _QUANTISED_TYPE)("embedding"))
        .withColumns(
            {"dimensions": F.size("embedding"), "node": F.monotonically_increasing_id()}
        ),
        components=F.sum("dimensions"),
    )
    matches_df = materialize(
        _search_tiles(distinct_df, metrics["components"] or 0, threshold)
    )

    edges_df = (
        matches_df.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = distinct_df.select("node", "digest", "first_id", "copies")
    components_df = propagate_component_min(nodes_df, edges_df, "first_id")
    lookup = LookupTable.of(
        components_df.join(degrees_df, "node", "left").fillna(0, ["links"]).drop("node")
    )
    component_id = F.coalesce("first_id", "vec_id")
    return lookup.join_to(hashed_df.drop("embedding"), ["digest"], "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists("embedding", lambda value: value != 0)


def quantise(vectors: pa.Array) -> pa.Array:
    """Return the int8 `codes`, `scale` and quantisation `error` of each L2-normalised vector."""
    sizes = list_sizes(vectors)
    values = vectors.flatten().to_numpy().astype(np.float64)
    max_abs = np.maximum.reduceat(np.abs(values), sizes_to_offsets(sizes)[:-1])
    scaled = values / np.repeat(max_abs, sizes) * 127
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(sum_lists(scaled**2, sizes))
    error = scale * np.sqrt(sum_lists((scaled - codes) ** 2, sizes))
    fields = [as_lists(codes.astype(np.int8), sizes), scale, error]
    return pa.StructArray.from_arrays(fields, ["codes", "scale", "error"])


def _search_tiles(
    distinct_df: DataFrame, num_elements: int, threshold: float
) -> DataFrame:
    """Return the match count (`links`) and union-find `root` of each linked `node`, per tile."""
    parallelism = distinct_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(num_elements / BLOCK_COMPONENTS),
        math.ceil(2 * math.sqrt(parallelism)),
    )
    num_partitions = min(num_blocks * (num_blocks + 1) // 2, 64 * parallelism)

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_candidates(tile.sort_by("block"), threshold)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile.sort_by("block"), threshold)

    candidates_df = (
        distinct_df.withColumn(
            "block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks)).cast("int")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "node", "quantised")
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(
            filter_tile, "dimensions INT, low INT, high INT, block INT, node BIGINT"
        )
    )
    return (
        candidates_df.join(
            distinct_df.select("node", "copies", "embedding", "quantised"), "node"
        )
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(verify_tile, "node BIGINT, root BIGINT, links BIGINT")
    )


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes in a tile that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for rows, columns, _ in _candidate_pairs(tile, threshold):
        is_candidate[rows] = is_candidate[columns] = True
    return tile.select([*_TILE_KEYS, "block", "node"]).filter(is_candidate)


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Check a tile's candidate pairs against the threshold in double precision."""
    values = _to_matrix(tile["embedding"].combine_chunks()).astype(np.float64)
    # Scaling by a power of two is exact and keeps the squared norms within floating-point range.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    squared_norms = (values * values).sum(axis=1)
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns, candidate_mask in _candidate_pairs(tile, threshold):
        is_linked = np.zeros_like(candidate_mask)
        for group_rows, group_columns in _group_by_candidate_set(candidate_mask):
            left = rows[group_rows]
            right = columns[group_columns]
            norm_products = np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
            is_linked[np.ix_(group_rows, group_columns)] = (
                values[left] @ values[right].T / norm_products >= threshold
            )
        link_counts[rows] += is_linked @ copy_counts[columns]
        link_counts[columns] += copy_counts[rows] @ is_linked
        left, right = np.nonzero(is_linked & (roots[rows, None] != roots[columns]))
        union_sets(roots, rows[left], columns[right])
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _group_by_candidate_set(
    candidate_mask: np.ndarray,
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Group rows with identical candidates so that near-duplicates share one matrix product."""
    rows_by_mask = defaultdict(list)
    for row, mask in enumerate(candidate_mask):
        rows_by_mask[mask.tobytes()].append(row)
    return (
        (rows, np.flatnonzero(candidate_mask[rows[0]]))
        for rows in rows_by_mask.values()
    )


def _candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield low-block indices, later high-block indices and a candidate pair mask for each patch.

    Most rows are pruned early using their maximum dot product and the largest error in the patch.
    """
    quantised = tile["quantised"].combine_chunks()
    codes = _to_matrix(quantised.field("codes"))
    dtype = (
        np.float32 if codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMENSIONS else np.float64
    )
    codes = codes.astype(dtype)
    scale = quantised.field("scale").to_numpy().astype(dtype)
    error_factor = (1 + quantised.field("error").to_numpy()).astype(dtype)

    blocks = tile["block"].to_numpy()
    low_end = np.searchsorted(blocks, tile["low"][0].as_py(), "right")
    high_start = np.searchsorted(blocks, tile["high"][0].as_py())
    cutoff = 1 + threshold - _ROUNDING_TOLERANCE
    for row_start in range(0, low_end, _PATCH_ROWS):
        row_slice = slice(row_start, min(row_start + _PATCH_ROWS, low_end))
        for col_start in range(max(row_start, high_start), len(tile), _PATCH_COLUMNS):
            col_slice = slice(col_start, col_start + _PATCH_COLUMNS)
            products = codes[row_slice] @ codes[col_slice].T
            products *= scale[col_slice]
            row_bounds = (
                products.max(axis=1) * scale[row_slice]
                + error_factor[row_slice] * error_factor[col_slice].max()
            )
            if not len(candidate_rows := np.flatnonzero(row_bounds >= cutoff)):
                continue
            rows = row_start + candidate_rows
            columns = col_start + np.arange(products.shape[1])
            pair_bounds = products[candidate_rows] * scale[rows, None] + np.outer(
                error_factor[rows], error_factor[col_slice]
            )
            candidate_mask = (pair_bounds >= cutoff) & (rows[:, None] < columns)
            row_mask = candidate_mask.any(axis=1)
            col_mask = candidate_mask.any(axis=0)
            yield rows[row_mask], columns[col_mask], candidate_mask[row_mask].compress(
                col_mask, axis=1
            )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
