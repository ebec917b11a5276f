"""Application settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(seconds=2)

HASHTAG = "hashtag"
MENTION = "mention"
KINDS = (HASHTAG, MENTION)

# Dashboard panel and update endpoint for each kind of leaderboard.
PANELS = {HASHTAG: "trending", MENTION: "influencers"}
ENDPOINTS = {HASHTAG: "update_trending", MENTION: "update_influencers"}

WIRE_FORMATS = ("tuple", "json")
STARTING_POSITIONS = ("earliest", "latest")
SCORED_TEXTS = ("delivered", "whole")


def require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise `ValueError` unless `value` is one of `choices`."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")


@dataclass(frozen=True)
class Box:
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        if self.west > self.east or self.south > self.north:
            raise ValueError(f"the sides of {self} are swapped")


CITY_FENCE = Box(west=-0.2287, south=51.4110, east=-0.0294, north=51.5755)
LANGUAGES = ("en",)


@dataclass(frozen=True)
class BoardSpec:
    """Leaderboard config: the top `size` tokens over a window of `length`, sliding by `slide`."""

    length: timedelta = DAY
    slide: timedelta = TICK
    size: int = 10

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a board needs at least one place")
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "the window length must be a positive multiple of its slide"
            )


LIVE_LEADERBOARD = BoardSpec()
HOURLY_LEADERBOARD = BoardSpec(slide=HOUR)


@dataclass(frozen=True)
class TopicNames:
    """Names of the three topics that connect the ingestion, analysis and serving stages."""

    all_posts: str = "posts_all"
    point_posts: str = "posts_geo"
    sentiment: str = "sentiment"


@dataclass(frozen=True)
class Settings:
    """All settings that affect the output of the streaming application.

    `starting` is the starting offset for the analysis queries when no checkpoint exists.
    `wire_format` is the serialization format of the sentiment topic. `scored_text` selects the
    input for sentiment scoring: the text as delivered, which may be truncated, or the full text.
    """

    fence: Box = CITY_FENCE
    languages: tuple[str, ...] = LANGUAGES
    topics: TopicNames = TopicNames()
    board: BoardSpec = LIVE_LEADERBOARD
    starting: str = "earliest"
    wire_format: str = "tuple"
    scored_text: str = "delivered"

    def __post_init__(self) -> None:
        require_choice("starting", self.starting, STARTING_POSITIONS)
        require_choice("wire_format", self.wire_format, WIRE_FORMATS)
        require_choice("scored_text", self.scored_text, SCORED_TEXTS)
