"""Scorer evaluation: cross-validation on labelled reviews, and smileys as weak labels for posts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import extract_words
from postpulse.models.bayes import class_sizes, training_reviews
from postpulse.operators.joins import LookupTable
from postpulse.operators.scoring import LexiconScorer, Scorer
from postpulse.sources.scratch import materialize_with_metrics

HAPPY_SMILEYS = (":)", "\N{GRINNING FACE}")
SAD_SMILEYS = (":(", "\N{DISAPPOINTED FACE}")


def compare_with_smileys(
    posts: DataFrame,
    scorers: Mapping[str, Scorer],
    happy_smileys: Sequence[str] = HAPPY_SMILEYS,
    sad_smileys: Sequence[str] = SAD_SMILEYS,
) -> DataFrame:
    """Count posts per `scorer` and sentiment: in total, and with only happy or only sad smileys.

    `auc` is the probability that the scorer rates a happy post above a sad one, counting ties as
    half. Polarity has only 201 possible values, so AUC is computed exactly from per-value counts.
    """

    def contains_any(smileys: Sequence[str]) -> Column:
        smiley_array = F.lit(list(smileys)).cast("array<string>")
        return F.exists(smiley_array, lambda smiley: F.contains("text", smiley))

    df = posts.select("text").dropna()
    score_structs = []
    for index, (name, scorer) in enumerate(scorers.items()):
        df = scorer.score(df, prefix=f"s{index}_")
        fields = (
            F.col(f"s{index}_{field}").alias(field)
            for field in ("polarity", "sentiment")
        )
        score_structs.append(F.struct(F.lit(name).alias("scorer"), *fields))
    smiley_label = (
        contains_any(happy_smileys).cast("int") - contains_any(sad_smileys).cast("int")
    ).alias("lean")
    counts = (
        df.select(smiley_label, F.inline(F.array(*score_structs)))
        .groupBy("scorer", "polarity", "sentiment")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("lean") > 0).alias("happy"),
            F.count_if(F.col("lean") < 0).alias("sad"),
        )
    )
    scorer_window = Window.partitionBy("scorer")
    num_sad_below = (
        F.sum("sad").over(scorer_window.orderBy("polarity")) - F.col("sad") / 2
    )
    num_pairs = F.sum("happy").over(scorer_window).cast("double") * F.sum("sad").over(
        scorer_window
    )
    return (
        counts.withColumn("wins", F.col("happy") * num_sad_below)
        .withColumn("auc", F.try_divide(F.sum("wins").over(scorer_window), num_pairs))
        .groupBy("scorer", "sentiment")
        .agg(
            F.sum("n").alias("n"),
            F.sum("happy").alias("n_happy"),
            F.sum("sad").alias("n_sad"),
            F.try_divide(F.sum("happy"), F.sum("happy") + F.sum("sad")).alias(
                "happy_share"
            ),
            F.max("auc").alias("auc"),
        )
    )


def compare_scorers(
    reviews: DataFrame, lexicon: LexiconScorer, num_folds: int = 5
) -> DataFrame:
    """Return the per-fold confusion matrix and accuracy of the naive Bayes and lexicon scorers."""
    labelled = training_reviews(reviews).withColumn(
        "fold", F.pmod("review_id", F.lit(num_folds))
    )
    lexicon_predictions = lexicon.score(labelled).select(
        "fold", "positive", (F.col("polarity") > 0).alias("predicted")
    )
    predictions = (
        held_out_predictions(labelled, num_folds)
        .withColumn("scorer", F.lit("bayes"))
        .unionByName(lexicon_predictions.withColumn("scorer", F.lit("lexicon")))
    )
    actual = F.col("positive")
    predicted = F.col("predicted")
    return predictions.groupBy("scorer", "fold").agg(
        F.count_if(predicted & actual).alias("true_pos"),
        F.count_if(predicted & ~actual).alias("false_pos"),
        F.count_if(~predicted & ~actual).alias("true_neg"),
        F.count_if(~predicted & actual).alias("false_neg"),
        (F.count_if(predicted == actual) / F.count("*")).alias("accuracy"),
    )


def held_out_predictions(labelled: DataFrame, num_folds: int) -> DataFrame:
    """Return `fold`, `positive` and the out-of-fold `predicted` label for each review.

    A naive Bayes model needs only counts, so one aggregation trains the models for all folds.
    """
    words = labelled.select(
        "review_id",
        "fold",
        "positive",
        F.explode_outer(extract_words("text")).alias("word"),
    )
    log_odds = LookupTable.of(_log_odds_by_fold(words.dropna(subset="word"), num_folds))
    class_counts = labelled.groupBy("fold").agg(*class_sizes()).collect()

    def compute_prior_log_odds(held_out_fold: int) -> float:
        train_counts = [row for row in class_counts if row["fold"] != held_out_fold]
        num_positive, num_negative = (
            1 + sum(row[name] for row in train_counts) for name in ("n_pos", "n_neg")
        )
        return math.log(num_positive / num_negative)

    fold = F.col("fold").cast("int")
    prior = F.get(
        F.lit([compute_prior_log_odds(index) for index in range(num_folds)]), fold
    )
    log_likelihood_ratio = F.coalesce(F.sum(F.get("log_odds", fold)), F.lit(0.0))
    return (
        log_odds.join_to(words, ["word"], "left")
        .groupBy("review_id", "fold", "positive")
        .agg((prior + log_likelihood_ratio > 0).alias("predicted"))
        .drop("review_id")
    )


def _log_odds_by_fold(words: DataFrame, num_folds: int) -> DataFrame:
    """Return each word's `log_odds` per held-out fold, with null where it is out of vocabulary."""

    def count_out_of_fold(in_class: Column) -> Column:
        return F.array(
            *(
                F.count_if(in_class & (F.col("fold") != fold))
                for fold in range(num_folds)
            )
        )

    def smooth_count(label: str, fold: int) -> Column:
        return F.when(
            F.col("pos")[fold] + F.col("neg")[fold] > 0, F.col(label)[fold] + 1
        )

    counts, totals = materialize_with_metrics(
        words.groupBy("word").agg(
            count_out_of_fold(F.col("positive")).alias("pos"),
            count_out_of_fold(~F.col("positive")).alias("neg"),
        ),
        **{
            f"{label}{i}": F.sum(smooth_count(label, i))
            for label in ("pos", "neg")
            for i in range(num_folds)
        },
    )

    def compute_likelihood(label: str, fold: int) -> Column:
        return smooth_count(label, fold) / F.lit(totals[f"{label}{fold}"])

    log_ratios = (
        F.log(compute_likelihood("pos", fold) / compute_likelihood("neg", fold))
        for fold in range(num_folds)
    )
    return counts.select("word", F.array(*log_ratios).alias("log_odds"))
