"""Batch and streaming trend, influence and sentiment analysis of short geotagged posts on Spark."""

from postpulse.settings import CITY_FENCE, BoardSpec, Box, Settings, TopicNames

__all__ = ["CITY_FENCE", "BoardSpec", "Box", "Settings", "TopicNames"]
__version__ = "0.2.0"
