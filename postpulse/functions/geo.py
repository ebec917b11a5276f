"""Points, bounding boxes, distances and map grids. Coordinates are (lon, lat) in degrees."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.basic import ColumnOrName, bind, clamp, to_column
from postpulse.settings import Box

EARTH_RADIUS_M = 6_371_000
CELLS_PER_DEGREE = 100
BBOX_SIDES = ("west", "south", "east", "north")


class Position(NamedTuple):
    """A pair of longitude and latitude columns. Either both are null or neither is."""

    lon: Column
    lat: Column

    @classmethod
    def of(cls, prefix: str = "") -> Position:
        """Create a position from the columns `<prefix>lon` and `<prefix>lat`."""
        return cls(F.col(f"{prefix}lon"), F.col(f"{prefix}lat"))

    def named(self, prefix: str = "") -> list[Column]:
        """Return the columns aliased as `<prefix>lon` and `<prefix>lat`, for use in `select`."""
        return [self.lon.alias(f"{prefix}lon"), self.lat.alias(f"{prefix}lat")]


class Extent(NamedTuple):
    """A per-row bounding box. Either all four columns are null or none is."""

    west: Column
    south: Column
    east: Column
    north: Column

    @classmethod
    def of(cls, struct: ColumnOrName | None = None) -> Extent:
        """Create an extent from the fields of `struct`, or by default the `BBOX_SIDES` columns."""
        return cls(
            *(
                F.col(side) if struct is None else to_column(struct)[side]
                for side in BBOX_SIDES
            )
        )

    def packed(self) -> Column:
        """Pack the four bounds into a struct."""
        return F.struct(*(value.alias(side) for side, value in zip(BBOX_SIDES, self)))


def has_point(coordinates: ColumnOrName = "coordinates") -> Column:
    """Check whether a post has an exact point: its first two coordinates are non-null."""
    lon_lat = to_column(coordinates)["coordinates"]
    return F.get(lon_lat, 0).isNotNull() & F.get(lon_lat, 1).isNotNull()


def exact_point(coordinates: ColumnOrName = "coordinates") -> Position:
    """Return a post's exact point without range validation, or null if `has_point` is false."""
    lon_lat = to_column(coordinates)["coordinates"]
    is_complete = has_point(coordinates)
    return Position(
        F.when(is_complete, F.get(lon_lat, 0)), F.when(is_complete, F.get(lon_lat, 1))
    )


def _from_corners(place: ColumnOrName, func: Callable[..., Column]) -> Column:
    """Apply `func(lons, lats)` to a place's first four corners; null if any value is missing."""

    def apply_if_complete(coords: Column) -> Column:
        values = [coords[index] for index in range(8)]
        is_complete = reduce(operator.and_, (value.isNotNull() for value in values))
        return F.when(is_complete, func(values[:4], values[4:]))

    ring = F.get(to_column(place)["bounding_box"]["coordinates"], 0)
    corners = [F.get(ring, index) for index in range(4)]
    return bind(
        F.array(*(F.get(corner, axis) for axis in (0, 1) for corner in corners)),
        apply_if_complete,
    )


def _bounding_box(lons: list[Column], lats: list[Column]) -> Extent:
    return Extent(F.least(*lons), F.least(*lats), F.greatest(*lons), F.greatest(*lats))


def place_centre(place: ColumnOrName = "place") -> Position:
    """Return the mean of a place's first four corners, ignoring any closing fifth vertex."""
    means = _from_corners(
        place, lambda lons, lats: F.array(sum(lons) / 4, sum(lats) / 4)
    )
    return Position(means[0], means[1])


def in_place(position: Position, place: ColumnOrName = "place") -> Column:
    """Check whether the position is in a place's bounding box, regardless of corner order."""
    return _from_corners(place, lambda *axes: contains(_bounding_box(*axes), position))


def post_extent(
    coordinates: ColumnOrName = "coordinates", place: ColumnOrName = "place"
) -> Column:
    """Return a post's `Extent` as a struct, using its exact point or falling back to its place."""
    lon, lat = exact_point(coordinates)
    place_bbox = _from_corners(place, lambda *axes: _bounding_box(*axes).packed())
    return F.when(
        has_point(coordinates), Extent(lon, lat, lon, lat).packed()
    ).otherwise(place_bbox)


def contains(bbox: Box | Extent, position: Position) -> Column:
    """Check whether the bounding box contains the position, boundary included."""
    return position.lon.between(bbox.west, bbox.east) & position.lat.between(
        bbox.south, bbox.north
    )


def overlaps(bbox: Box | Extent, extent: Extent) -> Column:
    """Check whether two bounding boxes intersect, boundaries included."""
    return (
        (extent.west <= bbox.east)
        & (extent.east >= bbox.west)
        & (extent.south <= bbox.north)
        & (extent.north >= bbox.south)
    )


def in_geofence(geofence: Box) -> Column:
    """Check whether a post is in the geofence, by its exact point if present, else by its place."""
    place_overlaps = _from_corners(
        "place", lambda *axes: overlaps(geofence, _bounding_box(*axes))
    )
    return F.coalesce(contains(geofence, exact_point()), place_overlaps, F.lit(False))


def distance_m(a: Position, b: Position) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(b.lat - a.lat) / 2)
    sin_half_dlon = F.sin(F.radians(b.lon - a.lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(a.lat))
        * F.cos(F.radians(b.lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))


def cell_index(degrees: ColumnOrName) -> Column:
    """Return the 0.01-degree grid cell index of a longitude or latitude.

    The value is first rounded to six decimal places, so a boundary such as 51.51 falls in the
    cell to its east or north regardless of floating-point representation.
    """
    return F.floor(
        to_column(degrees).try_cast("decimal(22,6)") * CELLS_PER_DEGREE
    ).cast("long")


def grid_cell_columns(position: Position) -> list[Column]:
    """Return the `cell_x` and `cell_y` columns for a position."""
    return [
        cell_index(position.lon).alias("cell_x"),
        cell_index(position.lat).alias("cell_y"),
    ]


def cell_range(bbox: Box) -> Box:
    """Return the `cell_index` of each side of a constant bounding box."""
    bounds = (Decimal(str(getattr(bbox, side))) for side in BBOX_SIDES)
    rounded_bounds = (
        side.quantize(Decimal("0.000001"), ROUND_HALF_UP) for side in bounds
    )
    return Box(*(math.floor(side * CELLS_PER_DEGREE) for side in rounded_bounds))


def tile_columns(position: Position, zoom: int) -> list[Column]:
    """Return the Web Mercator `tile_x` and `tile_y` of a position at the given zoom level."""
    tiles_per_axis = 2**zoom
    # asinh loses precision for large negative inputs, so mirror the southern hemisphere.
    mercator_y = F.signum(position.lat) * F.asinh(F.tan(F.radians(F.abs(position.lat))))
    x = tiles_per_axis * (position.lon + 180) / 360
    y = tiles_per_axis * (1 - mercator_y / math.pi) / 2
    return [
        F.floor(clamp(x, 0.0, tiles_per_axis - 1.0)).alias("tile_x"),
        F.floor(clamp(y, 0.0, tiles_per_axis - 1.0)).alias("tile_y"),
    ]
