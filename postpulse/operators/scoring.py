"""Sentiment scoring with a lexicon or a user-defined function."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.basic import bind, clamp, round_div
from postpulse.functions.polarity import rounded_polarity, sentiment_class
from postpulse.functions.text import strip_non_ascii
from postpulse.operators.word_table import WordLookup
from postpulse.sources.lexicon import INTENSIFIER, NEGATOR, POLAR

# Fixed-point scale of word scores: hundredths (weight) x percent (intensifier) x halves (negation).
SCORE_UNITS = 100 * 100 * 2


class Scorer(ABC):
    """Base class for scoring text polarity in [-1, 1]. Scoring jobs accept any implementation."""

    def score(
        self, df: DataFrame, text_col: str = "text", prefix: str = ""
    ) -> DataFrame:
        """Add `polarity`, with two decimals, and its class `sentiment`. Null text yields nulls."""
        scored = self._with_polarity(df, text_col, prefix)
        return scored.withColumn(
            f"{prefix}sentiment", sentiment_class(f"{prefix}polarity")
        )

    @abstractmethod
    def _with_polarity(self, df: DataFrame, text_col: str, prefix: str) -> DataFrame:
        """Add the rounded `<prefix>polarity`, and any column that it is derived from."""


class LexiconScorer(Scorer):
    """Scores a text as the mean score of its polar words, or 0 if it has none.

    The lexicon has the columns `word`, `role` and `weight`. A polar word's score is its weight in
    hundredths. An immediately preceding intensifier scales the score by its own weight in percent,
    clamped to [-1, 1]. A negator immediately before the word or its intensifier multiplies the
    score by -0.5.
    """

    def __init__(self, lexicon: DataFrame) -> None:
        role = F.col("role")
        weight = F.col("weight").cast("long")
        entry = F.struct(
            "word",
            F.when(role == POLAR, weight).alias("weight"),
            F.when(role == INTENSIFIER, weight).alias("percent"),
            F.when(role == NEGATOR, True).alias("negates"),
        )
        self._words = WordLookup(lexicon.withColumn("entry", entry))

    def polar_words(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Return one row per polar word occurrence: `word`, `negated`, `score` in `SCORE_UNITS`."""
        with_entries = self._words.with_entries(df, text_col, "_entries")
        return with_entries.select(
            *df.columns, F.inline(_score_polar_words("_entries"))
        )

    def _with_polarity(self, df: DataFrame, text_col: str, prefix: str) -> DataFrame:
        def mean_in_hundredths(scored_words: Column) -> Column:
            total = F.aggregate(
                scored_words["score"], F.lit(0).cast("long"), lambda acc, x: acc + x
            )
            count = F.greatest(F.size(scored_words), F.lit(1)).cast("long")
            return bind(
                total, lambda units: round_div(units, count * (SCORE_UNITS // 100))
            )

        polarity = bind(_score_polar_words("_entries"), mean_in_hundredths) / 100
        with_entries = self._words.with_entries(df, text_col, "_entries")
        return with_entries.withColumn(f"{prefix}polarity", polarity).drop("_entries")


def _score_polar_words(entries_col: str) -> Column:
    """Return `word`, `negated` and `score` for each polar word in an array of lexicon entries."""

    def score_entries(entries: Column) -> Column:
        def score_entry(entry: Column, pos: Column) -> Column:
            percent = F.get(entries, pos - 1)["percent"]
            phrase_start = F.when(percent.isNull(), pos).otherwise(pos - 1)
            negated = F.get(entries, phrase_start - 1)["negates"].isNotNull()
            scaled = clamp(
                entry["weight"] * F.coalesce(percent, F.lit(100)), -10_000, 10_000
            )
            score = scaled * F.when(negated, -1).otherwise(2)
            fields = (
                entry["word"].alias("word"),
                negated.alias("negated"),
                score.alias("score"),
            )
            return F.when(entry["weight"].isNotNull(), F.struct(*fields))

        return F.filter(F.transform(entries, score_entry), lambda x: x.isNotNull())

    return bind(F.col(entries_col), score_entries)


class FunctionScorer(Scorer):
    """Scores with any Python function that maps a text to a number in [-1, 1].

    The function receives the ASCII-cleaned text, never null, and runs on the executors over Arrow
    batches. Its unrounded result is kept as `raw_score`.
    """

    def __init__(self, score_fn: Callable[[str], float]) -> None:
        self._function = score_fn

    def _with_polarity(self, df: DataFrame, text_col: str, prefix: str) -> DataFrame:
        score_fn = self._function

        @F.pandas_udf("double")
        def raw_score(texts: pd.Series) -> pd.Series:
            scores = texts.map(score_fn, na_action="ignore").astype("float64")
            invalid = scores[texts.notna() & ~scores.between(-1, 1)]
            if len(invalid):
                raise ValueError(
                    f"the scorer returned {invalid.iloc[0]}, which is not in [-1, 1]"
                )
            return scores

        scored = df.withColumn(
            f"{prefix}raw_score", raw_score(strip_non_ascii(text_col))
        )
        return scored.withColumn(
            f"{prefix}polarity", rounded_polarity(f"{prefix}raw_score")
        )


def make_emoticon_score_fn(
    smile: str = ":)", frown: str = ":("
) -> Callable[[str], float]:
    """Build a `FunctionScorer` function: normalized smiles minus frowns, damped by comma count."""

    def score_emoticons(text: str) -> float:
        smiles = text.count(smile)
        frowns = text.count(frown)
        return (smiles - frowns) / (smiles + frowns + text.count(",") + 1)

    return score_emoticons
