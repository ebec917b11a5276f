"""Mention graph analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import network
from postpulse.plans import inputs


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention graph's edges with their counts and whether they are reciprocated."""
    return network.count_mention_pairs(inputs.all_posts(spark, data_dir))


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts with weighted PageRank, reflecting both who mentions them and how often."""
    return network.influence_scores(inputs.all_posts(spark, data_dir))


def mention_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components of the mutual-mention graph."""
    return network.mutual_mention_components(inputs.all_posts(spark, data_dir))


def influencer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mention hops from each account to the nearest top-ten influencer."""
    return network.hops_to_influencers(inputs.all_posts(spark, data_dir))


def hashtag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace hashtag cascades across accounts and identify the root account of each."""
    return network.trace_hashtag_cascades(inputs.all_posts(spark, data_dir))
