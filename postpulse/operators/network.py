"""Mention graph analysis: influence, connected components and hashtag cascades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text
from postpulse.operators import graph
from postpulse.operators.joins import LookupTable, get_shuffle_partitions
from postpulse.operators.tokens import PAIR_BLOCK_SIZE, split_into_blocks
from postpulse.sources.scratch import materialize


def extract_mentions(posts: DataFrame) -> DataFrame:
    """Return `source`, `target` and `ts` per mention, excluding self-mentions and null authors."""
    return (
        posts.withColumn("source", text.account_name("screen_name"))
        .select(
            "source", F.explode(text.mentioned_accounts("text")).alias("target"), "ts"
        )
        .filter(F.col("source") != F.col("target"))
    )


def count_mention_pairs(posts: DataFrame) -> DataFrame:
    """Return the count `n`, time range and reverse count `n_back` per `source` and `target`.

    Both directions of a pair are aggregated in one group to avoid a self-join.
    """
    source, target = F.col("source"), F.col("target")

    def aggregate_direction(
        source_col: str, target_col: str, is_forward: Column
    ) -> Column:
        return F.struct(
            F.col(source_col).alias("source"),
            F.col(target_col).alias("target"),
            F.count_if(is_forward).alias("n"),
            F.min(F.when(is_forward, F.col("ts"))).alias("first_ts"),
            F.max(F.when(is_forward, F.col("ts"))).alias("last_ts"),
            F.count_if(~is_forward).alias("n_back"),
        )

    directions = F.array(
        aggregate_direction("a", "b", source < target),
        aggregate_direction("b", "a", source > target),
    )
    pairs = (
        extract_mentions(posts)
        .withColumns({"a": F.least(source, target), "b": F.greatest(source, target)})
        .groupBy("a", "b")
        .agg(directions.alias("both"))
    )
    return pairs.select(F.inline("both")).filter(F.col("n") > 0)


def _materialize_edges(posts: DataFrame) -> DataFrame:
    return materialize(
        extract_mentions(posts).groupBy("source", "target").agg(F.count("*").alias("n"))
    )


def _account_mention_counts(edges: DataFrame) -> DataFrame:
    """Return every source or target `account` with its incoming mention count, `n_mentioned`."""
    endpoints = F.array(
        F.struct(F.col("source").alias("account"), F.lit(0).cast("long").alias("n")),
        F.struct(F.col("target").alias("account"), F.col("n")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("account")
        .agg(F.sum("n").alias("n_mentioned"))
    )


def influence_scores(posts: DataFrame) -> DataFrame:
    """Run PageRank on the mention graph, so mentions by influential accounts carry more weight."""
    edges = _materialize_edges(posts)
    scores = graph.page_rank(edges).withColumnRenamed("node", "account")
    return scores.join(_account_mention_counts(edges), "account")


def mutual_mention_components(posts: DataFrame) -> DataFrame:
    """Find connected components of mutual mentions, each labelled by its minimum account name."""
    is_mutual = (F.col("n_back") > 0) & (F.col("source") < F.col("target"))
    pairs = count_mention_pairs(posts).filter(is_mutual)
    edges = materialize(pairs.select("source", "target").toDF("a", "b"))
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = endpoints.groupBy("node").agg(F.count("*").alias("n_links"))
    members = materialize(graph.connected_components(edges).join(degrees, "node"))
    components = members.groupBy("component").agg(
        F.min("node").alias("circle"), F.count("*").alias("circle_size")
    )
    labelled = LookupTable.of(components).join_to(members, ["component"])
    return labelled.select(
        F.col("node").alias("account"), "circle", "circle_size", "n_links"
    )


def hops_to_influencers(posts: DataFrame, num_influencers: int = 10) -> DataFrame:
    """Return the hop count from each account to the nearest of the most mentioned accounts."""
    edges = _materialize_edges(posts)
    accounts = _account_mention_counts(edges).withColumnRenamed("account", "node")
    mentioned = accounts.filter(F.col("n_mentioned") > 0)
    influencers = mentioned.orderBy(F.desc("n_mentioned"), "node").limit(
        num_influencers
    )
    return accounts.join(
        graph.find_nearest_goals(edges, influencers), "node", "left"
    ).select(F.col("node").alias("account"), "hops", F.col("goal").alias("influencer"))


def trace_hashtag_cascades(posts: DataFrame) -> DataFrame:
    """Return the cascade parent and origin for each hashtag and account that used it.

    The `parent` is the author of the latest post that contained the hashtag and mentioned the
    account before the account's own first use.
    """
    hashtag_posts = materialize(
        posts.filter(
            F.col("screen_name").isNotNull() & F.col("text").contains("#")
        ).select(
            text.account_name("screen_name").alias("author"),
            "ts",
            F.array_distinct(text.hashtags("text")).alias("tokens"),
            F.array_distinct(text.mentioned_accounts("text")).alias("mentioned"),
        )
    )
    first_uses = LookupTable.of(
        hashtag_posts.select(
            F.explode("tokens").alias("token"), F.col("author").alias("account"), "ts"
        )
        .groupBy("token", "account")
        .agg(F.min("ts").alias("first_ts"))
    )

    # Only explode a post's hashtags for mentioned accounts that later adopt any new hashtag.
    adopters = LookupTable.of(
        first_uses.rows.groupBy("account").agg(F.max("first_ts").alias("until"))
    )
    mentions = _repartition_long_posts(hashtag_posts).select(
        "author", "ts", "tokens", F.explode("mentioned").alias("account")
    )
    exposures = (
        adopters.join_to(mentions, ["account"])
        .filter(F.col("ts") < F.col("until"))
        .select("account", "author", "ts", F.explode("tokens").alias("token"))
    )
    parents = (
        first_uses.join_to(exposures, ["token", "account"])
        .filter(F.col("ts") < F.col("first_ts"))
        .groupBy("token", "account")
        .agg(F.min(F.struct(-F.unix_micros("ts"), "author"))["author"].alias("parent"))
    )
    forest = first_uses.rows.join(parents, ["token", "account"], "left")
    return graph.with_roots(forest, ["token"], "account", "parent").select(
        "token", "account", "first_ts", "parent", F.col("root").alias("origin"), "depth"
    )


def _repartition_long_posts(hashtag_posts: DataFrame) -> DataFrame:
    """Split posts with many `tokens` x `mentioned` pairs into blocks and repartition only those."""
    is_long = F.size("tokens").cast("long") * F.size("mentioned") > PAIR_BLOCK_SIZE**2
    blocks = (
        hashtag_posts.filter(is_long)
        .withColumn("tokens", F.explode(split_into_blocks("tokens")))
        .withColumn("mentioned", F.explode(split_into_blocks("mentioned")))
        .repartition(get_shuffle_partitions(hashtag_posts), *hashtag_posts.columns)
    )
    return hashtag_posts.filter(~is_long).unionByName(blocks)
