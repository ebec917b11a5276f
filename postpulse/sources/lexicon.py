"""A small built-in sentiment lexicon for teams that do not yet have their own lexicon table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources.tables import SCHEMAS

POLAR = "polar"
INTENSIFIER = "intensifier"
NEGATOR = "negator"

# Common words by role and weight. Polarity is in hundredths, intensifier strength in percent.
_STARTER_WORDS = (
    (POLAR, 100, "best brilliant excellent perfect superb wonderful"),
    (POLAR, 80, "amazing awesome beautiful delighted fantastic great happy love"),
    (POLAR, 60, "excited fun glad good lovely nice proud tasty"),
    (POLAR, 30, "better calm clean cool easy fresh friendly sunny"),
    (POLAR, 10, "fine okay"),
    (POLAR, -10, "busy dull"),
    (POLAR, -30, "cold crowded delayed expensive late noisy slow tired"),
    (POLAR, -60, "angry annoying bad boring broken dirty rude sad"),
    (POLAR, -80, "furious hate miserable stupid ugly useless"),
    (POLAR, -100, "awful disgusting dreadful horrible terrible worst"),
    (INTENSIFIER, 170, "absolutely extremely incredibly"),
    (INTENSIFIER, 130, "really so too very"),
    (INTENSIFIER, 60, "fairly slightly somewhat"),
    (NEGATOR, None, "aren't don't hardly isn't never no not wasn't"),
)


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in words as a DataFrame with the `lexicon` schema."""
    rows = [
        (word, role, weight)
        for role, weight, text in _STARTER_WORDS
        for word in text.split()
    ]
    return spark.createDataFrame(rows, SCHEMAS["lexicon"])
