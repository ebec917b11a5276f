"""Hashtag and mention statistics: spelling variants, author reach and co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text
from postpulse.functions.basic import ColumnOrName
from postpulse.operators.joins import LookupTable, get_shuffle_partitions
from postpulse.operators.posts import explode_tokens
from postpulse.sources.scratch import materialize_with_metrics

PAIR_BLOCK_SIZE = 64


def count_normalized_hashtags(posts: DataFrame) -> DataFrame:
    """Count hashtags by their lower-case `tag`, using the full text of truncated posts."""
    spellings = text.hashtag_spellings(F.coalesce("full_text", "text"))
    counts = (
        posts.select(F.explode(spellings).alias("spelling")).groupBy("spelling").count()
    )
    return counts.groupBy(text.unicode_lower("spelling").alias("tag")).agg(
        F.sum("count").alias("n"),
        F.count("*").alias("n_spellings"),
        F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias("top_spelling"),
    )


def compute_token_reach(posts: DataFrame) -> DataFrame:
    """Return each token's distinct post and author counts, and its top author's share.

    A single scan counts by (token, author) and by (token, post). Both grouping keys spread a
    frequent token across many tasks before the final aggregation, which limits skew.
    """
    occurrences = explode_tokens(
        posts, "post_id", text.account_name("screen_name").alias("author")
    )
    counts = occurrences.groupingSets(
        [("kind", "token", "author"), ("kind", "token", "post_id")],
        *("kind", "token", "author", "post_id"),
    ).agg(F.count("*").alias("uses"), (F.grouping("author") == 0).alias("by_author"))

    has_author = F.col("author").isNotNull()
    top_author = F.min(
        F.when(has_author, F.struct((-F.col("uses")).alias("minus_uses"), "author"))
    )
    total = F.sum(F.when(F.col("by_author"), F.col("uses")))
    return counts.groupBy("kind", "token").agg(
        total.alias("n"),
        F.count("post_id").alias("n_posts"),
        F.count("author").alias("n_authors"),
        top_author["author"].alias("top_author"),
        (-top_author["minus_uses"] / total).alias("top_share"),
    )


def split_into_blocks(items: str) -> Column:
    """Split a non-empty array into blocks of at most `PAIR_BLOCK_SIZE` items."""
    starts = F.sequence(F.lit(1), F.size(items), F.lit(PAIR_BLOCK_SIZE))
    return F.transform(starts, lambda start: F.slice(items, start, PAIR_BLOCK_SIZE))


def frequent_pairs(
    df: DataFrame, items: ColumnOrName, min_support: int = 2
) -> DataFrame:
    """Find pairs of distinct `items` (a string array) that co-occur in at least `min_support` rows.

    Returns `token_a` < `token_b`, the co-occurrence count `n`, the per-item row counts `n_a` and
    `n_b`, and `lift`: the ratio of observed co-occurrences to those expected under independence.

    Identical itemsets are processed once, and items below the minimum support are pruned first.
    Large itemsets are then split into blocks and the block pairs are repartitioned, so no task
    expands more than `PAIR_BLOCK_SIZE` squared pairs from one row.
    """
    itemsets, metrics = materialize_with_metrics(
        df.groupBy(F.sort_array(F.array_distinct(items)).alias("tokens"))
        .agg(F.count("*").alias("weight"))
        .filter(F.size("tokens") > 0)
        .withColumn("set_id", F.unhex(F.sha2(F.to_json("tokens"), 256))),
        rows=F.sum("weight"),
    )
    members = itemsets.select(
        "*", F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    )
    support = members.groupBy("token").agg(F.sum("weight").alias("n"))
    frequent_items = LookupTable.of(support.filter(F.col("n") >= min_support))
    pruned_itemsets = (
        frequent_items.join_to(
            members.filter(F.col("size") > 1).drop("tokens"), ["token"]
        )
        .groupBy("set_id", "weight")
        .agg(F.sort_array(F.collect_list(F.struct("token", "n"))).alias("items"))
        .filter(F.size("items") > 1)
    )

    block_pairs = (
        pruned_itemsets.select("weight", split_into_blocks("items").alias("blocks"))
        .select("*", F.posexplode("blocks").alias("index", "left"))
        .withColumn(
            "right", F.explode(F.slice("blocks", F.col("index") + 1, F.size("blocks")))
        )
        .groupBy("left", "right")
        .agg(F.sum("weight").alias("weight"))
        .repartition(get_shuffle_partitions(df), F.xxhash64("left", "right"))
    )
    pairs = (
        block_pairs.select("weight", "right", F.inline("left").alias("token_a", "n_a"))
        .select("weight", "token_a", "n_a", F.inline("right").alias("token_b", "n_b"))
        .filter(F.col("token_a") < F.col("token_b"))
        .groupBy("token_a", "token_b", "n_a", "n_b")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") >= min_support)
    )
    lift = (
        F.col("n")
        * float(metrics["rows"] or 0)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select("token_a", "token_b", "n", "n_a", "n_b", lift.alias("lift"))
