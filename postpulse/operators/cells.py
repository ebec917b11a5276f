"""Post aggregations on a 0.01-degree grid, and accuracy metrics for place-based locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import geo
from postpulse.functions.basic import clamp
from postpulse.functions.polarity import (
    CLASS_COLUMNS,
    MILD_THRESHOLD,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    class_counts,
    to_hundredths,
    mean_of_hundredths,
)
from postpulse.functions.text import account_name
from postpulse.operators.graph import connected_components
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import top_per_group, with_preceding_aggregate
from postpulse.operators.posts import explode_tokens
from postpulse.operators.projection import with_columns_no_pushdown
from postpulse.operators.scoring import Scorer
from postpulse.settings import CITY_FENCE, HASHTAG, Box
from postpulse.sources.scratch import materialize, materialize_with_metrics

_POLARITY_EPSILON = 1e-12


def _cell_totals(points: DataFrame) -> DataFrame:
    return points.groupBy(*geo.grid_cell_columns(geo.Position.of())).agg(
        F.count("*").alias("n"), F.sum(to_hundredths()).alias("total"), *class_counts()
    )


def aggregate_cell_sentiment(points: DataFrame) -> DataFrame:
    """Aggregate scored `lon`/`lat` rows into a count, mean polarity and class counts per cell."""
    mean = mean_of_hundredths("total", "n").alias("mean_polarity")
    return _cell_totals(points).select("cell_x", "cell_y", "n", mean, *CLASS_COLUMNS)


def find_sentiment_regions(points: DataFrame) -> DataFrame:
    """Label each cell with its `mood` and its region of edge-adjacent cells with that sentiment."""
    mean = mean_of_hundredths("total", "n")
    sentiment = (
        F.when(mean > MILD_THRESHOLD, POSITIVE)
        .when(mean < -MILD_THRESHOLD, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    cells = materialize(
        _cell_totals(points).select(
            "cell_x", "cell_y", "n", "total", sentiment.alias("mood")
        )
    )

    def cell_key(east: int = 0, north: int = 0) -> Column:
        return F.struct(
            (F.col("cell_x") + east).alias("x"), (F.col("cell_y") + north).alias("y")
        )

    neighbours = F.explode(F.array(cell_key(east=1), cell_key(north=1)))
    edges = cells.select("mood", cell_key().alias("a"), neighbours.alias("b")).join(
        cells.select("mood", cell_key().alias("b")), ["mood", "b"], "left_semi"
    )
    members = materialize(
        cells.withColumn("node", cell_key())
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    regions = members.groupBy("component").agg(
        F.min("node")["x"].alias("region_x"),
        F.min("node")["y"].alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum("n").alias("region_posts"),
        mean_of_hundredths(F.sum("total"), F.sum("n")).alias("region_polarity"),
    )
    with_region = LookupTable.of(regions).join_to(members, ["component"])
    return with_region.select(
        "cell_x", "cell_y", "mood", *regions.drop("component").columns
    )


def weighted_cell_sentiment(
    posts: DataFrame, scorer: Scorer, fence: Box = CITY_FENCE
) -> DataFrame:
    """Compute the weighted sentiment of each cell in the geofence, including place-only posts.

    A place-only post splits its weight of 1 across all cells of its place; weight outside the
    geofence is dropped. Posts are aggregated per bounding box, and each box is clipped to the
    geofence before it is exploded, so a country-sized place costs no more than the geofence.
    """
    fence_cells = geo.cell_range(fence)
    extent = geo.Extent.of()
    with_text = posts.filter(F.col("text").isNotNull())
    with_extent = with_columns_no_pushdown(
        with_text, box=geo.post_extent(), exact=geo.has_point()
    )
    cell_bounds = geo.Extent(*map(geo.cell_index, geo.Extent.of("box")))
    located = with_columns_no_pushdown(with_extent, **cell_bounds._asdict())
    area = (extent.east - extent.west + 1).cast("double") * (
        extent.north - extent.south + 1
    )
    bbox_totals = (
        scorer.score(located.filter(geo.overlaps(fence_cells, extent)))
        .groupBy(*geo.BBOX_SIDES)
        .agg(
            F.count_if("exact").alias("n_exact"),
            (F.count("*") / area).alias("weight"),
            (F.sum(to_hundredths()) / area).alias("total"),
        )
    )

    def explode_clipped_range(
        first: Column, last: Column, low: int, high: int
    ) -> Column:
        return F.explode(F.sequence(clamp(first, low, high), clamp(last, low, high)))

    cell_weights = bbox_totals.withColumn(
        "cell_x",
        explode_clipped_range(
            extent.west, extent.east, fence_cells.west, fence_cells.east
        ),
    ).withColumn(
        "cell_y",
        explode_clipped_range(
            extent.south, extent.north, fence_cells.south, fence_cells.north
        ),
    )
    mean = mean_of_hundredths(F.sum("total"), F.sum("weight"))
    return cell_weights.groupBy("cell_x", "cell_y").agg(
        F.sum("n_exact").alias("n_exact"),
        F.sum("weight").alias("weight"),
        F.when(F.abs(mean) > _POLARITY_EPSILON, mean)
        .otherwise(0.0)
        .alias("mean_polarity"),
    )


def find_distinctive_hashtags(
    posts: DataFrame, top_n: int = 3, min_authors: int = 2
) -> DataFrame:
    """Return the most overrepresented hashtags per cell, using posts with exact coordinates.

    Each author counts once per cell and hashtag. `expected` is the count the cell would have
    under the global hashtag distribution. Hashtags are ranked by Pearson residual: how far
    `n_authors` exceeds `expected`, in standard deviations.
    """
    cell_keys = ["cell_x", "cell_y"]
    n_authors = F.col("n_authors")
    hashtags = explode_tokens(
        posts.filter(geo.has_point() & F.col("screen_name").isNotNull()),
        *geo.grid_cell_columns(geo.exact_point()),
        account_name("screen_name").alias("author"),
        kinds=(HASHTAG,),
    )
    counts, metrics = materialize_with_metrics(
        hashtags.groupBy(*cell_keys, "token").agg(
            F.count_distinct("author").alias("n_authors")
        ),
        n=F.sum(n_authors),
    )
    candidates = counts.filter(n_authors >= min_authors)
    for keys, name in ((cell_keys, "in_cell"), (["token"], "with_token")):
        candidates = LookupTable.of(
            counts.groupBy(keys).agg(F.sum(n_authors).alias(name))
        ).join_to(candidates, keys)
    expected = (
        F.col("in_cell").cast("double") * F.col("with_token") / F.lit(metrics["n"])
    )
    overrepresented = candidates.filter(n_authors > expected).withColumn(
        "expected", expected
    )
    ranked = top_per_group(
        overrepresented,
        cell_keys,
        [((n_authors - expected) / F.sqrt(expected)).desc(), "token"],
        top_n,
    )
    return ranked.select(*cell_keys, "rank", "token", "n_authors", "expected")


def compute_centroid_errors(posts: DataFrame) -> DataFrame:
    """Summarize the distance in metres from each place's centroid to its posts' exact coordinates.

    The median and 95th percentile are exact. They are derived from a cumulative count over the
    place's distinct distances, so no single task holds all rows for a place.
    """
    place_keys = ["place_name", "place_type"]
    point = geo.exact_point()
    centroid = geo.place_centre()
    with_distance = with_columns_no_pushdown(
        posts.filter(geo.has_point()),
        metres=F.floor(geo.distance_m(point, centroid) + 0.5),
        inside=geo.in_place(point),
    )
    histogram = materialize(
        with_distance.filter(F.col("inside").isNotNull())
        .groupBy(
            F.coalesce("place.full_name", F.lit("unknown")).alias("place_name"),
            F.coalesce("place.place_type", F.lit("unknown")).alias("place_type"),
            "metres",
        )
        .agg(F.count("*").alias("rows"), F.count_if(~F.col("inside")).alias("outside"))
    )
    place_counts = LookupTable.of(
        histogram.groupBy(place_keys).agg(F.sum("rows").alias("n"))
    )
    running_counts = with_preceding_aggregate(
        histogram, place_keys, ["metres"], F.sum, F.col("rows"), "nearer"
    )
    cumulative_count = F.coalesce("nearer", F.lit(0)) + F.col("rows")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * cumulative_count >= percent * F.col("n"), F.col("metres"))
        )

    return (
        place_counts.join_to(running_counts, place_keys)
        .groupBy(*place_keys, "n")
        .agg(
            F.sum("outside").alias("n_outside"),
            percentile(50).alias("median_m"),
            percentile(95).alias("p95_m"),
            F.max("metres").alias("max_m"),
        )
    )
