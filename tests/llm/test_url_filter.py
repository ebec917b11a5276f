"""Test URL rules on hand-written cases, and the character models for correctness and accuracy."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm.jobs import URL_RULES
from postpulse.llm.markov import MarkovPair
from postpulse.llm.url_filter import Rule, UrlModel, apply_rules
from tests.llm.samples import row_multiset, with_clashing_columns

# All URLs in this file are synthetic.
URL_CASES = [
    (
        "https://WWW.Example.NET/en/1?q#f",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    (
        "http://a.b.c.example.com/de/",
        "a.b.c.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("x://org/fr/\n", "org", "/fr/\n", "org/fr/", "allow"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?to=http://a.org/fr/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("http://ÉXAMPLE.planet/", "Éxample.planet", "/", None, None),
    ("http://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
    ("example.net/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url STRING")


def generate_url(rng, is_spam):
    words = (
        ("win", "cash", "free", "bet4u")
        if is_spam
        else ("library", "news", "garden", "museum")
    )
    return f"https://{'-'.join(rng.sample(words, 2))}.test/{rng.randrange(10**6)}"


def test_longest_matching_rule_takes_precedence(spark):
    urls_df = with_clashing_columns(
        create_urls_df(spark, [case[0] for case in URL_CASES])
    )
    verdicts_df = apply_rules(urls_df, URL_RULES)
    assert row_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(URL_CASES)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/ab")]
    assert (
        apply_rules(create_urls_df(spark, ["http://a.test/abc"]), rules).first().verdict
        == "block"
    )


def test_markov_models_match_witten_bell_reference(spark):
    rng, max_order, min_count = random.Random(8), 3, 4
    rows = [(i % 2, generate_url(rng, i % 2)) for i in range(40)]

    def iter_transitions(text):
        padded = (*[256] * max_order, *text.encode(), 256)
        for i in range(max_order, len(padded)):
            yield [padded[i - length : i] for length in range(max_order + 1)], padded[i]

    transition_counts = defaultdict(Counter)
    for label, text in rows:
        for histories, character in iter_transitions(text):
            for history in histories:
                transition_counts[label, history][character] += 1

    def log_probability(label, histories, character):
        probability = 1 / 257
        for counts in (transition_counts[label, history] for history in histories):
            if counts.total() >= min_count:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    texts = [rows[0][1], generate_url(rng, True), "", "ftp://é😀"]
    expected = [
        [
            np.mean(
                [
                    log_probability(label, *transition)
                    for transition in iter_transitions(text)
                ]
            )
            for label in (0, 1)
        ]
        for text in texts
    ]
    models = MarkovPair.fit(
        spark.createDataFrame(rows, "label INT, text STRING"), max_order, min_count
    )
    assert models.log_likelihoods(pa.array(texts)) == pytest.approx(np.array(expected))


def test_model_classifies_unseen_urls_when_no_rule_matches(spark, reloaded):
    rng = random.Random(9)
    train_rows = [
        (generate_url(rng, i % 4 == 0), "allow" if i % 4 else "block")
        for i in range(400)
    ]
    train_rows += [(None, "allow"), ("http://unjudged.test/", None)]
    model = UrlModel.fit(
        spark.createDataFrame(train_rows, "url STRING, verdict STRING")
    )

    expected = {
        generate_url(rng, i % 2): "block" if i % 2 else "allow" for i in range(100)
    }
    expected["https://win-cash.test/ok"] = "allow"
    unseen_df = with_clashing_columns(
        create_urls_df(spark, [*expected, *(case[0] for case in URL_CASES)])
    )
    verdict_rows = model.judge(unseen_df, [Rule("allow", "test", "/ok")]).collect()
    assert {
        row.url: row.verdict for row in verdict_rows if row.url in expected
    } == expected
    assert all(0 <= row.block_probability <= 1 and row.verdict for row in verdict_rows)
    reloaded_verdicts_df = reloaded(model).judge(
        unseen_df, [Rule("allow", "test", "/ok")]
    )
    assert row_multiset(reloaded_verdicts_df) == Counter(map(tuple, verdict_rows))


def test_model_fit_on_empty_data_allows_all_urls(spark):
    model = UrlModel.fit(apply_rules(create_urls_df(spark, []), URL_RULES))
    assert (
        model.judge(create_urls_df(spark, ["http://a.test/"])).first().verdict
        == "allow"
    )
    assert model.judge(create_urls_df(spark, [])).count() == 0
