"""Tests for the lexicon-based and function-based sentiment scorers."""

from itertools import product

import pytest
from pyspark.errors import PythonException

from postpulse.operators.scoring import FunctionScorer, LexiconScorer
from postpulse.sources.lexicon import starter_lexicon
from postpulse.sources.tables import read_table, stream_table
from tests.rows import LEXICON, create_df, make_post, values, write_tables

EXPECTED_SCORES = {
    "Wonderful morning": (1.0, "very positive"),
    "very wonderful": (1.0, "very positive"),
    "very good show": (0.78, "very positive"),
    "good coffee": (0.6, "positive"),
    "not utterly goéod": (0.6, "positive"),
    "not very bad": (0.39, "positive"),
    "plain good, unweighed": (0.3, "positive"),
    "okay fine": (0.11, "positive"),
    "okay day": (0.1, "neutral"),
    "good food, bad service": (0.0, "neutral"),
    "on the bus": (0.0, "neutral"),
    "": (0.0, "neutral"),
    "dull": (-0.1, "neutral"),
    "ISN'T #good at all": (-0.3, "negative"),
    "bad": (-0.6, "negative"),
    "the " * 5000 + "awful": (-1.0, "very negative"),
    None: (None, None),
}


def score_texts(spark, scorer, texts):
    posts_df = create_df(
        spark, "posts", [make_post(n, text) for n, text in enumerate(texts)]
    )
    return [
        row[1:]
        for row in values(scorer.score(posts_df), "post_id", "polarity", "sentiment")
    ]


def test_lexicon_scorer_returns_expected_scores(spark, scorer):
    assert score_texts(spark, scorer, EXPECTED_SCORES) == list(EXPECTED_SCORES.values())


def test_lexicon_too_large_to_inline_returns_same_scores(spark, nothing_is_small):
    scorer = LexiconScorer(create_df(spark, "lexicon", LEXICON))
    assert (
        score_texts(spark, scorer, [*EXPECTED_SCORES] * 2)
        == list(EXPECTED_SCORES.values()) * 2
    )


def test_large_lexicon_scores_stream_without_shuffle(spark, runner, tmp_path):
    filler_words = (
        "q" + "".join(letters) for letters in product("abcdefghij", repeat=5)
    )
    lexicon = [*LEXICON, *((word, "polar", 25) for word in filler_words)]
    scorer = LexiconScorer(create_df(spark, "lexicon", lexicon))
    expected = {**EXPECTED_SCORES, "qjjjjj": (0.25, "positive")}
    actual = []
    write_tables(
        tmp_path, posts=[make_post(n, text) for n, text in enumerate(expected)]
    )
    scored_stream = scorer.score(stream_table(spark, str(tmp_path), "posts"))
    output_stream = scored_stream.select("post_id", "polarity", "sentiment")
    runner.start(
        "scores", output_stream, lambda batch_df, _: actual.extend(values(batch_df))
    ).awaitTermination()
    assert [row[1:] for row in actual] == list(expected.values())
    scored_df = scorer.score(read_table(spark, str(tmp_path), "posts"))
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_long_word_is_scored_without_truncation(spark):
    word = "a" * 10_000
    scorer = LexiconScorer(create_df(spark, "lexicon", [(word, "polar", 50)]))
    assert score_texts(spark, scorer, [word, word[1:]]) == [
        (0.5, "positive"),
        (0.0, "neutral"),
    ]


def test_starter_lexicon_has_no_duplicate_words(spark):
    lexicon_df = starter_lexicon(spark)
    assert lexicon_df.select("word").distinct().count() == lexicon_df.count()
    assert score_texts(spark, LexiconScorer(lexicon_df), ["never late"]) == [
        (0.15, "positive")
    ]


def test_function_scorer_cleans_text_and_skips_nulls(spark):
    scorer = FunctionScorer(lambda text: len(text) / 8)
    assert score_texts(spark, scorer, ["a😀", None]) == [
        (0.13, "positive"),
        (None, None),
    ]


@pytest.mark.parametrize("score", [1.5, float("nan")])
def test_function_scorer_raises_on_out_of_range_score(spark, score):
    with pytest.raises(PythonException, match="not in"):
        FunctionScorer(lambda _: score).score(
            create_df(spark, "posts", [make_post(1, "a")])
        ).collect()
