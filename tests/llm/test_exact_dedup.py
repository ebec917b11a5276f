"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from postpulse.llm import jobs
from postpulse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from postpulse.session import overridden
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    row_multiset,
    make_documents,
    with_clashing_columns,
)


def expected_groups(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    result = Counter()
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        for i, doc_id in enumerate(ids):
            result[doc_id, keep_id, len(ids), i == ids.index(keep_id), digest] += 1
    return result


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_range_partitions(spark, small_batches, keep, choose):
    rng = random.Random(1)
    header = "A header that is longer than any splitter. " * 3
    texts = ["Hot copy", "hot COPY"] * 150 + [
        f"{header}{rng.randrange(90)}" for _ in range(300)
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, *[(77, "the same row")] * 120]
    with overridden(spark, {"spark.sql.shuffle.partitions": "17"}):
        actual = find_exact_duplicates(make_documents(spark, rows), keep)
        assert row_multiset(actual.drop("row_key")) == expected_groups(rows, choose)


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(
    spark, nothing_is_small
):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    rows = deduplicated.collect()
    assert sorted(ascii_lower(row.text) for row in rows) == sorted(
        {ascii_lower(text) for _, text in EDGE_CASE_DOCUMENTS}
    )
    assert {(row.doc_id, row.text) for row in rows} >= {(9001, None), (9004, "one")}
    assert {row.kept for row in rows} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_job_matches_equivalent_sql(spark, week_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{week_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.equivalent_sql("exact_copies"))
        actual = jobs.exact_copies(spark, week_dir)
        assert actual.columns == expected.columns
        assert row_multiset(actual) == Counter(expected.fetchall())
