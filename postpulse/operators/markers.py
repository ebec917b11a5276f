"""Decoding sentiment topic messages into map markers, and aggregating or sampling them at scale."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import geo, wire
from postpulse.functions.basic import map_values
from postpulse.functions.polarity import (
    CLASS_COLUMNS,
    SENTIMENT_CLASSES,
    class_counts,
    mean_of_decimals,
)
from postpulse.operators.ordering import top_per_group
from postpulse.operators.projection import with_columns_no_pushdown
from postpulse.settings import CITY_FENCE, Box

# Marker style: outline and fill colour by sentiment class, fill opacity, and radius in metres.
COLORS = {
    "very positive": ("#50cc1b", "#8bde68"),
    "positive": ("#68dea3", "#c7fce2"),
    "neutral": ("#ede742", "#fcfab3"),
    "negative": ("#3810eb", "#8b73f5"),
    "very negative": ("#f01111", "#f54040"),
}
FILL_OPACITY = 0.5
RADIUS_M = 200

ZOOMS = range(11, 19)
NODES_PER_DEGREE = 1000


def decode_feed(messages: DataFrame, wire_format: str = "tuple") -> DataFrame:
    """Add `lon`, `lat`, `polarity` and `sentiment` from `msg_value`, null where parsing fails.

    `is_marker` is true if all four are valid. `polarity_text` holds the raw polarity string and,
    for valid markers, `exact_polarity` holds it as a decimal for exact summation.
    """
    fields = wire.split_feed(F.col("msg_value").cast("string"), wire_format)
    lon, lat, polarity, sentiment = (
        F.trim(F.get("_fields", index)) for index in range(4)
    )
    decoded = with_columns_no_pushdown(
        messages.withColumn("_fields", fields),
        lon=wire.parse_number(lon),
        lat=wire.parse_number(lat),
        polarity=wire.parse_number(polarity),
        sentiment=sentiment,
        polarity_text=polarity,
    )
    is_valid = (
        geo.contains(Box(-180, -90, 180, 90), geo.Position.of())
        & F.col("polarity").between(-1, 1)
        & F.col("sentiment").isin(*SENTIMENT_CLASSES)
    )
    return decoded.drop("_fields").withColumns(
        {
            "is_marker": F.coalesce(is_valid, F.lit(False)),
            "exact_polarity": F.col("polarity").try_cast("decimal(28,18)"),
        }
    )


def read_markers(messages: DataFrame, wire_format: str = "tuple") -> DataFrame:
    """Decode messages, keep the valid markers, and add their `cell_x` and `cell_y`."""
    markers = decode_feed(messages, wire_format).filter("is_marker").drop("is_marker")
    return markers.select("*", *geo.grid_cell_columns(geo.Position.of()))


def style_markers(markers: DataFrame) -> DataFrame:
    """Style markers for the map. The label is used as received, not derived from the polarity."""
    outlines, fills = (
        {name: colors[index] for name, colors in COLORS.items()} for index in (0, 1)
    )
    titles = {name: name.title() for name in SENTIMENT_CLASSES}
    return markers.select(
        "msg_id",
        *wire.FEED_FIELDS,
        map_values("sentiment", outlines).alias("color"),
        map_values("sentiment", fills).alias("fill_color"),
        F.lit(FILL_OPACITY).alias("fill_opacity"),
        F.lit(RADIUS_M).cast("long").alias("radius"),
        F.concat_ws(", ", map_values("sentiment", titles), "polarity_text").alias(
            "caption"
        ),
    )


def build_tile_pyramid(markers: DataFrame, zooms: range = ZOOMS) -> DataFrame:
    """Aggregate counts and sentiment per map tile and zoom, rolling up from the highest zoom."""
    max_zoom = max(zooms)
    tiles = markers.groupBy(*geo.tile_columns(geo.Position.of(), max_zoom)).agg(
        F.count("*").alias("n"), F.sum("exact_polarity").alias("total"), *class_counts()
    )

    def scale_to_zoom(name: str) -> Column:
        return F.call_function(
            "shiftright", F.col(name), max_zoom - F.col("zoom")
        ).alias(name)

    by_tile = tiles.withColumn("zoom", F.explode(F.lit(list(zooms)))).groupBy(
        F.col("zoom").cast("long").alias("zoom"),
        scale_to_zoom("tile_x"),
        scale_to_zoom("tile_y"),
    )
    return by_tile.agg(
        F.sum("n").alias("n"),
        mean_of_decimals(F.sum("total"), F.sum("n")).alias("mean_polarity"),
        *(F.sum(name).alias(name) for name in CLASS_COLUMNS),
    )


def aggregate_by_grid_node(
    markers: DataFrame, fence: Box = CITY_FENCE, radius_m: float = RADIUS_M
) -> DataFrame:
    """Compute the count and mean polarity of markers within `radius_m` of each fine-grid node.

    Each marker is checked only against the few nodes in its circle's bounding box. The geofence
    limits the number of nodes, so nearly all aggregation happens map-side, before the shuffle.
    """
    angular_radius = radius_m / geo.EARTH_RADIUS_M
    min_cos_lat = math.cos(math.radians(max(abs(fence.south), abs(fence.north))))
    if math.sin(angular_radius) >= min_cos_lat:
        raise ValueError("circles around the markers of this fence can reach a pole")
    lat_delta = math.degrees(angular_radius)
    lon_delta = math.degrees(math.asin(math.sin(angular_radius) / min_cos_lat))

    def explode_nearby_nodes(degrees: Column, delta: float) -> Column:
        first = F.ceil((degrees - delta) * NODES_PER_DEGREE)
        last = F.floor((degrees + delta) * NODES_PER_DEGREE)
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    marker = geo.Position.of()
    node = geo.Position(
        F.col("node_x") / NODES_PER_DEGREE, F.col("node_y") / NODES_PER_DEGREE
    )
    marker_node_pairs = (
        markers.filter(geo.contains(fence, marker))
        .withColumn("node_y", explode_nearby_nodes(marker.lat, lat_delta))
        .withColumn("node_x", explode_nearby_nodes(marker.lon, lon_delta))
        .filter(geo.distance_m(marker, node) <= radius_m)
    )
    return marker_node_pairs.groupBy("node_x", "node_y").agg(
        F.count("*").alias("n"),
        mean_of_decimals(F.sum("exact_polarity"), F.count("*")).alias("mean_polarity"),
    )


def sample_per_cell(
    markers: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` markers per cell; `weight` is how many each one represents.

    Sampling uses a hash of the message ID, so it is uniform within a cell and deterministic
    across reruns.
    """
    cell_keys = ["cell_x", "cell_y"]
    candidates = markers.select(*cell_keys, "msg_id", *wire.FEED_FIELDS)
    sampled = top_per_group(
        candidates,
        cell_keys,
        [F.xxhash64(F.lit(seed), "msg_id"), "msg_id"],
        sample_size,
        "slot",
    )
    counts = markers.groupBy(cell_keys).agg(F.count("*").alias("n"))
    weight = (F.col("n") / F.least("n", F.lit(sample_size))).alias("weight")
    return sampled.join(counts, cell_keys).select(
        *cell_keys, "slot", "n", weight, "msg_id", *wire.FEED_FIELDS
    )
