"""Grouping hashtags into stories by co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text
from postpulse.functions.basic import ColumnOrName
from postpulse.operators.graph import with_roots
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import with_row_number
from postpulse.operators.tokens import frequent_pairs
from postpulse.sources.scratch import materialize


def hashtag_stories(
    posts: DataFrame, min_lift: float = 2.0, min_z_score: float = 3.0
) -> DataFrame:
    """Return one row per hashtag with its `token`, occurrence count `n` and story.

    A `story` is named after its most frequent hashtag. `story_size` is its number of hashtags,
    `story_n` their total occurrences, and `story_rank` its rank by that total.

    Variants that differ in case or trailing punctuation are normalised to one tag. A tag's parent
    is the more frequent tag with which it has the most co-occurrences above the expected count,
    provided the pair meets `min_lift` and `min_z_score`. A story is a root tag and all its
    descendants. Each tag has at most one parent, so a generic tag that co-occurs with everything
    cannot merge unrelated stories.
    """
    post_hashtags = materialize(posts.select(text.hashtags("text").alias("tokens")))
    pairs = frequent_pairs(post_hashtags, F.transform("tokens", _normalise_hashtag))

    n = F.col("n")
    a_is_parent = F.col("n_a") >= F.col("n_b")
    expected_count = n / F.col("lift")
    z_score = (n - expected_count) / F.sqrt(expected_count)
    child = F.when(a_is_parent, F.col("token_b")).otherwise(F.col("token_a"))
    parent = F.when(a_is_parent, F.col("token_a")).otherwise(F.col("token_b"))
    parent_edges = (
        pairs.filter((F.col("lift") >= min_lift) & (z_score >= min_z_score))
        .groupBy(child.alias("tag"))
        .agg(
            F.min(F.struct(expected_count - n, parent.alias("leader")))["leader"].alias(
                "leader"
            )
        )
    )

    occurrences = post_hashtags.select(F.explode("tokens").alias("token"))
    counts = occurrences.groupBy("token").agg(F.count("*").alias("n"))
    variants = materialize(counts.withColumn("tag", _normalise_hashtag("token")))
    forest = variants.select("tag").distinct().join(parent_edges, "tag", "left")
    roots = LookupTable.of(
        with_roots(forest, [], "tag", "leader").select("tag", "root")
    )
    members = roots.join_to(variants, ["tag"])
    stories = members.groupBy("root").agg(
        F.min(F.struct(-n, "token"))["token"].alias("story"),
        F.count("*").alias("story_size"),
        F.sum(n).alias("story_n"),
    )
    ranked_stories = LookupTable.of(
        with_row_number(stories, [], [F.desc("story_n"), "story"], "story_rank")
    )
    return ranked_stories.join_to(members, ["root"]).select(
        "token", "n", "story", "story_size", "story_n", "story_rank"
    )


def _normalise_hashtag(token: ColumnOrName) -> Column:
    """Lowercase a hashtag and, if it starts with a word, drop everything after that word."""
    return F.regexp_extract(F.lower(token), r"(?s)#(?:\w+|.*)", 0)
