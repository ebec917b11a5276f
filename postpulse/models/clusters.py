"""K-means clustering of post locations in the city."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postpulse.functions import geo
from postpulse.functions.basic import clamp
from postpulse.functions.polarity import mean_of_decimals
from postpulse.settings import CITY_FENCE, Box
from postpulse.sources.scratch import materialize

Centre = tuple[float, float]
Number = TypeVar("Number", float, Column)

# Coordinates within this many degrees of each other are treated as equal.
_DISTANCE_EPSILON = 1e-9


def cluster_markers(
    markers: DataFrame,
    geofence: Box = CITY_FENCE,
    grid: tuple[int, int] = (4, 5),
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the markers in the geofence with their `cluster`, its centre and its mean polarity.

    Lloyd's algorithm is initialised from the cells of a (columns, rows) `grid` over the geofence,
    so the cell count caps the number of clusters. The result is deterministic, independent of
    partitioning and never worse than the grid. Iteration stops when moving every centre to its
    cluster's mean would reduce the sum of squared distances by a fraction of at most `tolerance`.
    """
    geofenced_markers = materialize(
        markers.filter(geo.contains(geofence, geo.Position.of())).select(
            "msg_id", "lon", "lat", "exact_polarity"
        )
    )
    # A degree of longitude is shorter than a degree of latitude by this factor.
    lon_scale = round(
        math.cos(math.radians(round((geofence.south + geofence.north) / 2, 1))), 4
    )
    max_clusters = math.prod(grid)
    grid_cells = _summarize_clusters(
        geofenced_markers.withColumns(
            {"cluster": _grid_cell_index(geofence, grid), "cost": F.lit(0.0)}
        )
    )
    centres = [(cell["lon"], cell["lat"]) for cell in grid_cells] or [
        (geofence.west, geofence.south)
    ]
    while True:
        assignments = _assign_nearest_centre(geofenced_markers, centres, lon_scale)
        clusters = _summarize_clusters(assignments)
        cost_reduction = sum(
            row["n"]
            * _squared_distance(
                centres[row["cluster"]], row["lon"], row["lat"], lon_scale
            )
            for row in clusters
        )
        converged = cost_reduction <= max(
            tolerance * sum(row["cost"] for row in clusters), _DISTANCE_EPSILON**2
        )
        # Reseed empty clusters from the farthest markers of the remaining clusters.
        farthest_markers = sorted(
            (row["worst"] for row in clusters if row["is_spread"]), reverse=True
        )
        reseeded_centres = [
            (marker["lon"], marker["lat"])
            for marker in farthest_markers[: max_clusters - len(clusters)]
        ]
        if converged and not reseeded_centres:
            break
        centres = [(row["lon"], row["lat"]) for row in clusters] + reseeded_centres

    def get_cluster_value(values: Iterable[float]) -> Column:
        return F.get(F.lit(list(values)), F.col("cluster").cast("int"))

    polarity_by_cluster = {row["cluster"]: row["polarity"] for row in clusters}
    return assignments.select(
        "msg_id",
        "lon",
        "lat",
        "cluster",
        get_cluster_value(lon for lon, _ in centres).alias("centre_lon"),
        get_cluster_value(lat for _, lat in centres).alias("centre_lat"),
        get_cluster_value(
            polarity_by_cluster.get(i, 0.0) for i in range(len(centres))
        ).alias("cluster_polarity"),
    )


def _squared_distance(
    centre: Centre, lon: Number, lat: Number, lon_scale: float
) -> Number:
    dx = (lon - centre[0]) * lon_scale
    dy = lat - centre[1]
    return dx * dx + dy * dy


def _grid_cell_index(geofence: Box, grid: tuple[int, int]) -> Column:
    def bucketize(col_name: str, low: float, high: float, num_buckets: int) -> Column:
        return clamp(
            F.floor((F.col(col_name) - low) / ((high - low) / num_buckets or 1.0)),
            0,
            num_buckets - 1,
        )

    num_columns, num_rows = grid
    column_index = bucketize("lon", geofence.west, geofence.east, num_columns)
    return column_index * num_rows + bucketize(
        "lat", geofence.south, geofence.north, num_rows
    )


def _assign_nearest_centre(
    markers: DataFrame, centres: list[Centre], lon_scale: float
) -> DataFrame:
    costs = F.array(
        *(
            _squared_distance(centre, *geo.Position.of(), lon_scale)
            for centre in centres
        )
    )
    min_cost = F.array_min("costs")
    assignment_cols = {
        "cost": min_cost,
        "cluster": F.array_position("costs", min_cost) - 1,
    }
    return markers.withColumn("costs", costs).withColumns(assignment_cols)


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect per-cluster statistics, averaging coordinates as decimals to be order-independent."""
    axes = ("lon", "lat")
    summary = assignments.groupBy("cluster").agg(
        F.count("*").alias("n"),
        *(
            F.avg(F.col(axis).cast("decimal(15,12)")).cast("double").alias(axis)
            for axis in axes
        ),
        F.sum("cost").alias("cost"),
        mean_of_decimals(F.sum("exact_polarity"), F.count("*")).alias("polarity"),
        F.max(F.struct("cost", *axes)).alias("worst"),
        (
            F.greatest(*(F.max(axis) - F.min(axis) for axis in axes))
            > _DISTANCE_EPSILON
        ).alias("is_spread"),
    )
    return sorted(summary.collect())
