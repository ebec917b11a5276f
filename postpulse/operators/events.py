"""Gathering detection: spatiotemporal clusters with unusually many distinct authors."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock, geo
from postpulse.functions.polarity import mean_polarity
from postpulse.functions.text import account_name
from postpulse.operators.graph import connected_components
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import top_per_group
from postpulse.operators.posts import explode_tokens
from postpulse.operators.scoring import Scorer
from postpulse.settings import HASHTAG, HOUR
from postpulse.sources.scratch import materialize, materialize_with_metrics

_SLOT_KEYS = ["hour", "cell_x", "cell_y"]


def detect_gatherings(
    posts: DataFrame, scorer: Scorer, min_authors: int = 5, min_lift: int = 3
) -> DataFrame:
    """Detect gatherings among posts that have an author, text and exact coordinates.

    A slot is one grid cell in one hour. It is busy if its distinct author count is at least
    `min_authors` and at least `min_lift` times the count expected from its cell and hour totals.
    A gathering is a connected component of busy slots adjacent in time or space, including
    diagonally. It is identified by its first slot and reported with its extent, size, mean
    polarity and top hashtag by distinct authors. Only posts in a gathering are scored.
    """
    geotagged = (
        posts.dropna(subset=["text", "screen_name"])
        .filter(geo.has_point())
        .select(
            clock.period_index("ts", HOUR).alias("hour"),
            *geo.grid_cell_columns(geo.exact_point()),
            account_name("screen_name").alias("author"),
            "text",
        )
    )
    slots = LookupTable.of(
        _with_event_id(_find_busy_slots(geotagged, min_authors, min_lift))
    )
    event_posts = materialize(
        slots.join_to(geotagged, _SLOT_KEYS).select("event", "author", "text")
    )

    extents = slots.rows.groupBy("event").agg(
        F.min(_offset_slot()).alias("first"),
        F.max("hour").alias("last"),
        F.count("*").alias("n_slots"),
    )
    event_stats = (
        scorer.score(event_posts)
        .groupBy("event")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("author").alias("n_authors"),
            mean_polarity().alias("mean_polarity"),
        )
    )
    by_hashtag = explode_tokens(
        event_posts, "event", "author", kinds=(HASHTAG,)
    ).groupBy("event", "token")
    author_counts = by_hashtag.agg(F.count_distinct("author").alias("reach"))
    top_hashtags = top_per_group(
        author_counts, ["event"], [F.desc("reach"), "token"], 1
    )
    return (
        extents.join(event_stats, "event")
        .join(top_hashtags, "event", "left")
        .select(
            clock.period_index_to_timestamp("first.hour", HOUR).alias(
                "first_hour_start"
            ),
            "first.cell_x",
            "first.cell_y",
            clock.period_index_to_timestamp("last", HOUR).alias("last_hour_start"),
            "n_slots",
            "n",
            "n_authors",
            "mean_polarity",
            F.col("token").alias("top_hashtag"),
        )
    )


def _find_busy_slots(
    geotagged: DataFrame, min_authors: int, min_lift: int
) -> DataFrame:
    author_counts, metrics = materialize_with_metrics(
        geotagged.groupBy(_SLOT_KEYS).agg(F.count_distinct("author").alias("crowd")),
        all=F.sum("crowd"),
    )
    candidates = author_counts.filter(F.col("crowd") >= min_authors)
    for keys, name in ((["cell_x", "cell_y"], "in_cell"), (["hour"], "in_hour")):
        candidates = LookupTable.of(
            author_counts.groupBy(keys).agg(F.sum("crowd").alias(name))
        ).join_to(candidates, keys)
    scaled_count = F.col("crowd").cast("decimal(38,0)") * F.lit(metrics["all"])
    scaled_threshold = (
        F.col("in_cell").cast("decimal(38,0)") * F.col("in_hour") * min_lift
    )
    return materialize(
        candidates.filter(scaled_count >= scaled_threshold).select(_SLOT_KEYS)
    )


def _with_event_id(busy_slots: DataFrame) -> DataFrame:
    """Add an `event` ID shared by adjacent slots. Each checks only neighbours sorting after it."""
    forward_neighbours = [
        _offset_slot(offsets)
        for offsets in product((-1, 0, 1), repeat=3)
        if offsets > (0, 0, 0)
    ]
    edges = busy_slots.select(
        _offset_slot().alias("a"), F.explode(F.array(*forward_neighbours)).alias("b")
    ).join(busy_slots.select(_offset_slot().alias("b")), "b", "semi")
    joined = busy_slots.withColumn("node", _offset_slot()).join(
        connected_components(edges), "node", "left"
    )
    return joined.select(*_SLOT_KEYS, F.coalesce("component", "node").alias("event"))


def _offset_slot(offsets: tuple[int, ...] = (0, 0, 0)) -> Column:
    return F.struct(
        *(
            (F.col(name) + offset).alias(name)
            for name, offset in zip(_SLOT_KEYS, offsets)
        )
    )
