"""Row-level post transformations: filtering, geolocation, enrichment and tokenization.

All operators are stateless, so they accept both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import geo, text
from postpulse.functions.basic import ColumnOrName
from postpulse.operators.scoring import Scorer
from postpulse.settings import CITY_FENCE, KINDS, LANGUAGES, Box


def in_languages(languages: Sequence[str] = LANGUAGES) -> Column:
    """Check whether `lang` exactly matches one of `languages`. No language detection is done."""
    return F.col("lang").isin(list(languages))


def matches_post_filter(
    geofence: Box = CITY_FENCE, languages: Sequence[str] = LANGUAGES
) -> Column:
    """Check whether a post is in one of `languages` and located in the geofence."""
    return in_languages(languages) & geo.in_geofence(geofence)


def untruncated_text() -> Column:
    """Return `full_text` for posts truncated on delivery, otherwise `text`."""
    return F.coalesce("full_text", "text")


def geofence_match_type() -> Column:
    """Return which geometry is tested against the geofence: the `point` or the place's `box`."""
    return F.when(geo.has_point(), "point").otherwise("box").alias("matched_by")


def with_best_position(posts: DataFrame) -> DataFrame:
    """Add the place's centre, `lon` and `lat` (exact point, else the centre) and `located_by`."""
    centre = geo.Position.of("centre_")
    best_position = geo.Position(*map(F.coalesce, geo.exact_point(), centre))
    source = (
        F.when(geo.has_point(), "point")
        .when(centre.lon.isNull(), "none")
        .otherwise("place")
    )
    with_centre = posts.select("*", *geo.place_centre().named("centre_"))
    return with_centre.select("*", *best_position.named(), source.alias("located_by"))


def enrich_place_posts(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Enrich posts with cleaned text, sentiment and the place's centre, where available."""
    return _enrich_posts(posts, geo.place_centre(), scorer)


def point_posts(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return posts that have an exact point, with its coordinates, cleaned text and sentiment."""
    return _enrich_posts(posts.filter(geo.has_point()), geo.exact_point(), scorer)


def _enrich_posts(
    posts: DataFrame, position: geo.Position, scorer: Scorer
) -> DataFrame:
    scored = scorer.score(posts.filter(F.col("text").isNotNull()))
    return scored.withColumns(
        {**position._asdict(), "text": text.strip_non_ascii("text")}
    )


def explode_words(posts: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Return one row per space-separated `word` in the cleaned text, with its 0-based `pos`."""
    words = posts.select(
        *keep_cols, F.posexplode(text.split_on_spaces("text")).alias("pos", "word")
    )
    return words.withColumn("pos", F.col("pos").cast("long"))


def explode_tokens_with_position(
    posts: DataFrame, *keep_cols: ColumnOrName
) -> DataFrame:
    """Like `explode_tokens`, but add `pos`, the token's position among all words in the text."""
    words = explode_words(posts, *keep_cols).filter(text.is_token("word"))
    return words.withColumns(
        {"kind": text.token_kind("word"), "token": F.col("word")}
    ).drop("word")


def explode_tokens(
    posts: DataFrame, *keep_cols: ColumnOrName, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Return one row per hashtag or mention occurrence, with `keep_cols`, `token` and `kind`."""
    tokens = posts.select(
        *keep_cols, F.explode(text.tokens("text", kinds)).alias("token")
    )
    return tokens.withColumn("kind", text.token_kind("token"))
