"""Topic modelling on the text of posts.

A short post has a single topic, so this clusters posts instead of modelling them as topic mixtures
as latent Dirichlet allocation would. The model is a table of words, and each iteration scans all
posts. The algorithm is deterministic, so a rerun finds the same topics.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.functions.text import extract_words
from postpulse.operators.graph import with_roots
from postpulse.operators.joins import LookupTable
from postpulse.operators.ordering import top_per_group
from postpulse.operators.projection import with_columns_no_pushdown
from postpulse.operators.word_table import WordLookup
from postpulse.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

_GROUP_SIZE_TYPE = "STRUCT<met: BIGINT, name: STRING>"
_NON_PROSE_PATTERN = r"https?://\S+|@\S+|&\w+;"
_MIN_LETTERS = 3
_TOP_WORDS_PER_TOPIC = 8

# Topics are seeded from groups of associated words. Co-occurrence is limited to a window, which
# keeps the work linear in post length. Two words are associated if their co-occurrence count meets
# the minimum lift and significance (z-score). A word joins a group only if its surplus over the
# expected count is at least _SEED_SURPLUS of all its co-occurrences, which excludes generic words.
_COOCCURRENCE_WINDOW = 8
_MIN_ASSOCIATION_LIFT = 1.75
_MIN_ASSOCIATION_SIGNIFICANCE = 4.0
_SEED_SURPLUS = 0.12

# A word is discriminative for a topic if it occurs in at least _MIN_POSTS of the topic's posts,
# at a rate of at least _MIN_RATIO times its rate elsewhere.
_MIN_POSTS = 3
_MIN_RATIO = 5.0


def daily_topics(
    posts: DataFrame, max_topics: int = 20, tolerance: float = 0.01
) -> DataFrame:
    """Learn topics from all posts and rank them for each day.

    Returns one row per `utc_day` and `topic` with its top `words`, `n_posts`, their `share` of the
    day's posts with non-null text, and its `rank` by post count. Posts with no discriminative
    words get no topic, so the shares can sum to less than 1.

    Each iteration assigns every post its highest-scoring topic, then reselects the discriminative
    words from those assignments. Iteration stops when reassigned words account for at most
    `tolerance` of the model's word occurrences, or when that fraction stops decreasing.
    """
    documents = materialize(
        posts.filter(F.col("text").isNotNull()).select(
            clock.utc_day("ts").alias("utc_day"),
            _extract_content_words("text").alias("content"),
        )
    )
    model = materialize(_seed_topics(documents, max_topics))
    prev_change_rate = math.inf
    while True:
        new_model = materialize(
            _select_discriminative_words(_with_topic(documents, model), max_topics)
        )
        change_rate = _reassigned_fraction(model, new_model)
        release_materialized(model)
        model = new_model
        if change_rate <= tolerance or change_rate >= prev_change_rate:
            break
        prev_change_rate = change_rate

    labelled = _with_topic(documents, model)
    counts = labelled.groupBy("utc_day", "topic").agg(F.count("*").alias("n_posts"))
    day_window = Window.partitionBy("utc_day")
    shares = counts.withColumn(
        "share", F.col("n_posts") / F.sum("n_posts").over(day_window)
    )
    return shares.join(_label_topics(model), "topic").select(
        "utc_day",
        F.row_number()
        .over(day_window.orderBy(F.desc("n_posts"), "topic"))
        .cast("long")
        .alias("rank"),
        F.col("topic").cast("long"),
        "words",
        "n_posts",
        "share",
    )


def _extract_content_words(text_col: str) -> Column:
    """Join a text's distinct words with spaces, dropping links, mentions, markup and stop words."""
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words = sorted(
        {*default_stop_words, *(word.replace("'", "") for word in default_stop_words)}
    )
    words = F.filter(
        extract_words(F.regexp_replace(text_col, _NON_PROSE_PATTERN, " ")),
        lambda word: (F.length(word) >= _MIN_LETTERS) & ~word.isin(stop_words),
    )
    return F.array_join(F.array_distinct(words), " ")


def _words() -> Column:
    return F.array_remove(F.split("content", " "), "")


def _seed_topics(documents: DataFrame, max_topics: int) -> DataFrame:
    """Build the initial model from the `max_topics` largest word groups in the full vocabulary.

    Each word merges with the most strongly associated word that is more frequent than itself. The
    resulting groups merge the same way until none are associated, which avoids splitting a topic.
    """
    cooccurrences, totals = materialize_with_metrics(
        _count_cooccurrences(documents), all=F.sum("n")
    )
    words = cooccurrences.groupBy("a").agg(F.sum("n").alias("met"))
    words = materialize(
        words.select(F.col("a").alias("word"), F.col("a").alias("group"), "met")
    )
    associations = materialize(
        _find_associated_groups(cooccurrences, words, totals["all"])
    )
    seed_words = associations.groupBy("a").agg(
        (F.sum("surplus") / F.max("met_a")).alias("devotion")
    )
    seed_words = seed_words.filter(F.col("devotion") >= _SEED_SURPLUS).select(
        F.col("a").alias("word")
    )
    words = materialize(words.join(seed_words, "word", "semi"))
    group_roots = words.select("group", F.col("group").alias("root"))
    while True:
        cooccurrences = materialize(
            _regroup_cooccurrences(cooccurrences, LookupTable.of(group_roots))
        )
        b_is_larger = F.struct("met_b", "b").cast(_GROUP_SIZE_TYPE) > F.struct(
            "met_a", "a"
        ).cast(_GROUP_SIZE_TYPE)
        parents = LookupTable.of(
            _find_associated_groups(cooccurrences, words, totals["all"])
            .filter(b_is_larger)
            .groupBy(F.col("a").alias("group"))
            .agg(F.max(F.struct("surplus", "b"))["b"].alias("parent"))
        )
        if not parents.measured["count"]:
            break
        forest = parents.join_to(words.select("group").distinct(), ["group"], "left")
        group_roots = with_roots(forest, [], "group", "parent").select("group", "root")
        words_with_roots = LookupTable.of(group_roots).join_to(words, ["group"])
        words = materialize(
            words_with_roots.select("word", F.col("root").alias("group"), "met")
        )

    groups = words.groupBy("group").agg(
        F.sum("met").alias("met"), F.count("*").alias("words")
    )
    top_groups = top_per_group(
        groups.filter(F.col("words") > 1), [], [F.desc("met"), "group"], max_topics
    )
    return words.join(F.broadcast(top_groups), "group").select(
        "word",
        (F.col("rank") - 1).cast("int").alias("topic"),
        F.lit(1.0).alias("weight"),
    )


def _count_cooccurrences(documents: DataFrame) -> DataFrame:
    """Count the posts (`n`) in which words `a` and `b` co-occur, emitting both pair orders."""
    word_positions = with_columns_no_pushdown(documents, words=_words()).select(
        "words", F.posexplode("words").alias("place", "first")
    )
    context_word = F.explode(F.slice("words", F.col("place") + 2, _COOCCURRENCE_WINDOW))
    pairs = word_positions.select("first", context_word.alias("second"))
    a = F.least("first", "second").alias("a")
    b = F.greatest("first", "second").alias("b")
    counts = pairs.groupBy(a, b).agg(F.count("*").alias("n"))
    return counts.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"), "n")


def _find_associated_groups(
    cooccurrences: DataFrame, words: DataFrame, total_count: int | None
) -> DataFrame:
    """Return associated groups `a` and `b` with `surplus`, their observed minus expected count."""
    group_totals = LookupTable.of(words.groupBy("group").agg(F.sum("met").alias("met")))
    pairs = cooccurrences.filter(F.col("n") > _MIN_ASSOCIATION_SIGNIFICANCE)
    for side in "ab":
        side_totals = group_totals.select(
            F.col("group").alias(side), F.col("met").alias(f"met_{side}")
        )
        pairs = side_totals.join_to(pairs, [side])
    expected_count = F.col("met_a").cast("double") * F.col("met_b") / F.lit(total_count)
    significance_threshold = expected_count + _MIN_ASSOCIATION_SIGNIFICANCE * F.sqrt(
        expected_count + 1
    )
    associations = pairs.filter(
        F.col("n")
        >= F.greatest(_MIN_ASSOCIATION_LIFT * expected_count, significance_threshold)
    )
    return associations.withColumn("surplus", F.col("n") - expected_count)


def _regroup_cooccurrences(
    cooccurrences: DataFrame, group_roots: LookupTable
) -> DataFrame:
    """Map each `group` to its `root` and re-aggregate co-occurrences between distinct groups."""
    for side in "ab":
        joined = group_roots.select(F.col("group").alias(side), "root").join_to(
            cooccurrences, [side]
        )
        cooccurrences = joined.withColumn(side, F.col("root")).drop("root")
    return (
        cooccurrences.filter(F.col("a") != F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )


def _reassigned_fraction(old_model: DataFrame, new_model: DataFrame) -> float:
    """Return the fraction of model words that are new or changed topic, weighted by occurrences."""
    joined = new_model.join(
        old_model.select("word", F.col("topic").alias("was")), "word", "left"
    )
    reassigned_count = F.sum(
        F.when(F.col("was") == F.col("topic"), 0).otherwise(F.col("n"))
    )
    return joined.agg(F.try_divide(reassigned_count, F.sum("n"))).first()[0] or 0.0


def _with_topic(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `topic` with the highest total word weight for each post, or null if none match."""
    lookup = WordLookup(model.withColumn("entry", F.struct("topic", "weight")))
    votes = F.filter("votes", lambda vote: vote.isNotNull())
    documents_with_votes = lookup.with_entries(
        documents, "content", "votes"
    ).withColumn("votes", votes)

    def score_topic(topic: Column) -> Column:
        weights = F.filter("votes", lambda vote: vote["topic"] == topic)["weight"]
        return F.struct(
            F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x),
            topic.alias("topic"),
        )

    best_match = F.array_max(F.transform(F.array_distinct("votes.topic"), score_topic))
    return with_columns_no_pushdown(
        documents_with_votes, topic=best_match["topic"]
    ).drop("votes")


def _select_discriminative_words(labelled: DataFrame, num_topics: int) -> DataFrame:
    """Return each discriminative `word` with its `topic`, `weight` and in-topic post count `n`."""
    topic, n = F.col("topic"), F.col("n")
    occurrences = labelled.select(topic, F.explode(_words()).alias("word"))
    counts, totals = materialize_with_metrics(
        occurrences.groupBy("word", "topic").agg(F.count("*").alias("n")),
        all=F.sum(n),
        each=F.array(
            *(
                F.sum(F.when(topic == index, n).otherwise(0))
                for index in range(num_topics)
            )
        ),
    )
    topic_total = F.get(F.lit(totals["each"]), topic)
    out_of_topic_count = F.sum(n).over(Window.partitionBy("word")) - n
    rate_ratio = (n / topic_total) / (
        (out_of_topic_count + 1) / (totals["all"] - topic_total + 1)
    )
    discriminative_words = counts.withColumn("weight", F.log(rate_ratio)).filter(
        (n >= _MIN_POSTS) & (F.col("weight") >= math.log(_MIN_RATIO))
    )
    return top_per_group(discriminative_words, ["word"], [n.desc(), topic], 1).drop(
        "rank"
    )


def _label_topics(model: DataFrame) -> DataFrame:
    top_words = top_per_group(
        model, ["topic"], [F.desc("n"), "word"], _TOP_WORDS_PER_TOPIC
    )
    words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(F.array_join(words, " ").alias("words"))
