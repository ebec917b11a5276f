"""Monitored areas: named bounding boxes, each with its own language filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock, geo, text
from postpulse.functions.basic import clamp
from postpulse.functions.polarity import mean_polarity
from postpulse.operators.boards import top_tokens
from postpulse.operators.joins import LookupTable
from postpulse.operators.projection import with_columns_no_pushdown

# Cell widths in degrees of the spatial join grids. The coarsest covers the world with one cell.
_GRID_WIDTHS = (1 / 16, 1.0, 16.0, 512.0)
_GRID_KEYS = ["_width", "_x", "_y", "_post_is_home"]


def bounding_box_error() -> Column:
    """Return the validation error for an area's bounding box, or null if it is valid."""
    west, south, east, north = geo.Extent.of()
    return F.when((west + south + east + north).isNull(), "missing_side").when(
        (west > east) | (south > north), "swapped_sides"
    )


def find_invalid_areas(areas: DataFrame) -> DataFrame:
    """Return the areas with an invalid bounding box, with the reason in `fault`."""
    return areas.withColumn("fault", bounding_box_error()).filter(
        F.col("fault").isNotNull()
    )


def match_areas(posts: DataFrame, areas: DataFrame) -> DataFrame:
    """Join posts to every area they match by box and language, adding `area_id` and `area_name`.

    This is an equi-join on grid cells. A bounding box's home grid is the finest on which it spans
    at most two cells per axis, so a point and a whole country cost about the same. A post and an
    area are joined on the coarser of their two home grids. To avoid duplicates, a match is kept
    only in the cell that contains the south-west corner of their intersection.
    """
    post_extent = geo.Extent.of("_post")
    area_extent = geo.Extent.of("_area")
    valid_areas = areas.filter(bounding_box_error().isNull()).select(
        "area_id",
        "area_name",
        F.col("languages").alias("_wanted"),
        geo.Extent.of().packed().alias("_area"),
    )
    # On its home grid an area joins to all posts; on a coarser one, only to posts whose home it is.
    post_home_flags = F.when(F.col("_is_home"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    area_cells = (
        _explode_grid_cells(valid_areas, area_extent)
        .withColumn("_post_is_home", F.explode(post_home_flags))
        .drop("_is_home")
    )

    posts_with_extent = with_columns_no_pushdown(posts, _post=geo.post_extent())
    post_cells = _explode_grid_cells(posts_with_extent, post_extent).withColumnRenamed(
        "_is_home", "_post_is_home"
    )
    in_corner_cell = (
        F.col("_x") == _grid_cell(F.greatest(post_extent.west, area_extent.west))
    ) & (F.col("_y") == _grid_cell(F.greatest(post_extent.south, area_extent.south)))
    languages = F.col("_wanted")
    matches_language = (
        languages.isNull()
        | (F.size(languages) == 0)
        | F.array_contains(languages, F.col("lang"))
    )
    return (
        LookupTable.of(area_cells)
        .join_to(post_cells, _GRID_KEYS)
        .filter(
            geo.overlaps(area_extent, post_extent) & in_corner_cell & matches_language
        )
        .select("area_id", "area_name", *posts.columns)
    )


def _grid_cell(degrees: Column) -> Column:
    return F.floor((clamp(degrees, -180.0, 180.0) + 180) / F.col("_width"))


def _explode_grid_cells(df: DataFrame, extent: geo.Extent) -> DataFrame:
    """Emit one row per cell that a bounding box covers on its home grid and each coarser grid."""
    longest_side = F.greatest(extent.east - extent.west, extent.north - extent.south)
    candidate_widths = (
        F.when(longest_side <= width, width) for width in _GRID_WIDTHS[:-1]
    )
    home_width = F.coalesce(
        *candidate_widths, F.when(longest_side.isNotNull(), _GRID_WIDTHS[-1])
    )
    return (
        df.withColumn("_width", F.explode(F.lit(list(_GRID_WIDTHS))))
        .filter(F.col("_width") >= home_width)
        .withColumn("_is_home", F.col("_width") == home_width)
        .withColumn(
            "_x",
            F.explode(F.sequence(_grid_cell(extent.west), _grid_cell(extent.east))),
        )
        .withColumn(
            "_y",
            F.explode(F.sequence(_grid_cell(extent.south), _grid_cell(extent.north))),
        )
    )


def daily_hashtag_leaderboards(
    posts: DataFrame, areas: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top hashtags per area and day. A post counts in every area it matches."""
    tagged_posts = posts.filter(F.col("text").contains("#")).withColumns(
        {"utc_day": clock.utc_day("ts"), "tokens": text.hashtags("text")}
    )
    counts = (
        match_areas(tagged_posts, areas)
        .select("area_id", "utc_day", F.explode("tokens").alias("token"))
        .groupBy("area_id", "utc_day", "token")
        .agg(F.count("*").alias("n"))
    )
    leaderboards = top_tokens(counts, ["area_id", "utc_day"], size)
    return leaderboards.select("area_id", "utc_day", "rank", "token", "n")


def daily_sentiment_by_area(scored_posts: DataFrame, areas: DataFrame) -> DataFrame:
    """Return mean polarity per area and day, with the previous day's mean and the area's rank."""
    daily_stats = (
        match_areas(scored_posts, areas)
        .groupBy("area_id", clock.utc_day("ts").alias("utc_day"), "area_name")
        .agg(F.count("*").alias("n"), mean_polarity().alias("mean_polarity"))
    )
    previous_day_window = (
        Window.partitionBy("area_id")
        .orderBy(F.unix_date("utc_day"))
        .rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("utc_day").orderBy(
        F.desc("mean_polarity"), "area_id"
    )
    return daily_stats.select(
        "*",
        F.max("mean_polarity").over(previous_day_window).alias("previous_mean"),
        F.row_number().over(rank_window).cast("long").alias("rank"),
    )
