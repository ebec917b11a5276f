"""Test base spans against reference regexes, and model-added spans on hand-written texts.

All addresses and numbers in this file are synthetic.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from postpulse.llm.boosting import BoostedTrees
from postpulse.llm.personal_data import PersonalDataModel
from postpulse.llm.personal_data_examples import generate_synthetic_examples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents, with_clashing_columns

REDACTIONS = {
    "😀 ann.lee@mail.example.com, 10.0.0.1\ufeff!": "😀 [EMAIL], [IP]\ufeff!",
    "ring (212) 555-0147 or 646-555-0199 today": "ring [PHONE] or [PHONE] today",
    "my phone is 2125550147": "my phone is [PHONE]",
    "write to ann [at] example [dot] com soon": "write to [EMAIL] soon",
    "ask josé.luis@correo.example about it": "ask [EMAIL] about it",
    "seen from 2001:db8:85a3::8a2e:370:7334 twice": "seen from [IP] twice",
    "both 4111111111111111 5500005555555559 expired": "both [CARD] [CARD] expired",
    "at +1 (826) 555-4081 190.137.223.204 again": "at [PHONE] [IP] again",
    "card number 4111 1111 1111 1112 was refused": "card number [CARD] was refused",
}
NON_PII_TEXTS = [
    "order 2125550147 left on 2024-03-05 at 12:30:45",
    "ISBN 978-3-16-148410-0 costs 1 234 567 in version 2.0.13",
    'token = "04dbebab91ab8568733001239ac699e1188f962" and pi is 3.14159265358',
    "the years 1914-1918 are described at example.com, ask root@localhost",
    "the counter stood at 4111111111111112 yesterday",
]


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.sub("[^0-9]", "", value)]

    def is_card_number(value):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return sorted(
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return PersonalDataModel.fit(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(13)
    fragments = [
        *"..  --@+()_%é😀\n0",
        "a",
        "b.c",
        "a@b.c",
        "255",
        "256",
        "0001",
        "1.2.3",
        "+44 20",
    ]
    fragments += [
        "7946 0958",
        "4111111111111111",
        "4111-1111-1111-1111",
        "378282246310005",
        " x ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 60))) for _ in range(600)
    ]
    result_rows = model.find(make_documents(spark, list(enumerate(texts)))).collect()
    assert {span.kind for row in result_rows for span in row.spans if span.is_base} == {
        *("email", "ip", "card", "phone")
    }
    for row in result_rows:
        assert sorted(
            span[:3] for span in row.spans if span.is_base
        ) == reference_spans(row.text)


def test_redacts_extended_formats_and_preserves_non_pii(spark, model):
    expected = REDACTIONS | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))
    redacted_df = model.redact(make_documents(spark, list(enumerate(expected))))
    assert dict(redacted_df.select("text", "redacted").collect()) == expected


def test_high_precision_and_recall_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = list(enumerate(model.find(examples_df).collect()))
    true_spans = {(i, *span) for i, row in rows for span in row.truth}
    detected_spans = {(i, *span[:3]) for i, row in rows for span in row.spans}
    added_spans = {
        (i, *span[:3]) for i, row in rows for span in row.spans if not span.is_base
    }
    assert len(detected_spans & true_spans) >= 0.97 * len(true_spans)
    assert len(added_spans & true_spans) >= 0.97 * len(added_spans)


def test_fully_scans_long_and_edge_case_texts_without_python_udfs(spark, model):
    long_prefixes = [
        "1" * 200_000,
        "1 " * 20_000,
        "1." * 20_000,
        "a." * 100_000,
        "+1" + "(" * 100_000,
    ]
    rows = [(i, f"{prefix} a@b.example") for i, prefix in enumerate(long_prefixes)]
    rows += [(100, "to a@b.example " * 5000), *EDGE_CASE_DOCUMENTS]
    redacted_df = model.redact(with_clashing_columns(make_documents(spark, rows)))
    assert "Python" not in redacted_df._jdf.queryExecution().executedPlan().toString()
    for row in redacted_df.collect():
        if row.doc_id == 100:
            assert row.redacted == "to [EMAIL] " * 5000
        elif row.doc_id in range(len(long_prefixes)):
            assert row.redacted.endswith(" [EMAIL]")
        else:
            assert (row.spans, row.redacted) == ([], row.text or "")
    assert model.find(make_documents(spark, [])).count() == 0


def test_reloaded_model_has_same_trees_and_thresholds(model, reloaded):
    assert reloaded(model) == model


def test_model_fit_on_empty_data_finds_only_base_spans(spark):
    empty_model = PersonalDataModel.fit(generate_synthetic_examples(spark, 0))
    row = empty_model.redact(
        make_documents(spark, [(1, "a@b.example (212) 555-0147")])
    ).first()
    assert row.redacted == "[EMAIL] (212) 555-0147"


def test_boosting_learns_feature_interaction_and_label_noise_rate(spark):
    a = F.col("id") % 5
    b = F.floor(F.col("id") / 5) % 5
    is_flipped = F.floor(F.col("id") / 25) % 10 == 0
    train_df = spark.range(2500).select(
        F.array(a, b).cast("array<int>").alias("features"),
        (((a > 2) & (b < 2)) != is_flipped).alias("label"),
        F.when((a > 2) & (b < 2), 0.9).otherwise(0.1).alias("truth"),
    )
    probability = BoostedTrees.fit(train_df, trees=6, depth=2).probability(
        F.col("features")
    )
    assert train_df.agg(F.max(F.abs(probability - F.col("truth")))).first()[0] < 0.02
