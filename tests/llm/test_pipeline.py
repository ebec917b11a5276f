"""Test the pipeline on injected test cases, and every job on the stored tables."""

import hashlib
import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postpulse.llm import jobs
from postpulse.llm.corpus import read_corpus_table
from postpulse.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_DOCUMENTS, random_text, with_clashing_columns


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    clean_texts = {i: random_text(rng, 150) for i in range(200)}
    # "grobnik" is a made-up insult.
    toxic_texts = {
        300 + i: " grobnik ".join(random_text(rng, 30) for _ in range(5))
        for i in range(60)
    }
    long_text = random_text(rng, 5000)
    duplicate_texts = {
        400: clean_texts[0].upper(),
        401: long_text,
        402: f"{long_text} end",
    }
    rows = [
        *(clean_texts | toxic_texts | duplicate_texts).items(),
        *EDGE_CASE_DOCUMENTS,
    ]
    sources = [
        None if i >= 200 else "hot" if i < 150 else "small" for i in range(len(rows))
    ]
    ids, texts = zip(*rows)
    table = pa.table({"doc_id": ids, "text": texts, "source": sources})
    pq.write_table(table, tmp_path / "documents.parquet")
    labels = {
        "doc_id": [*clean_texts, *toxic_texts],
        "toxic": [0] * len(clean_texts) + [1] * len(toxic_texts),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    docs = with_clashing_columns(read_corpus_table(spark, str(tmp_path), "documents"))
    columns, removed_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.collect()
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        after = docs.collect()
        removed_ids[name] = Counter(row.doc_id for row in before) - Counter(
            row.doc_id for row in after
        )

    assert removed_ids["toxicity"] == Counter(list(toxic_texts))
    assert removed_ids["exact_dedup"] == Counter([0, 9001, 9004, 9009, None, None])
    assert removed_ids["simhash_dedup"] == Counter([402, 9003])
    # The sources have 149, 50 and 11 rows, so the largest has weight ceil(sqrt(149 * 70)) = 103.
    # It also gets the first two slots of the next period, before the others are found exhausted.
    assert (
        len(removed_ids["source_mixing"]) == 149 - 103 - 2
        and max(removed_ids["source_mixing"]) < 150
    )
    assert not removed_ids["byte_bpe"]
    digests = (hashlib.sha256((row.text or "").encode()).hexdigest() for row in before)
    assert sorted(row.decoded_sha256 for row in after) == sorted(digests)


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, week_dir):
    scores_df = jobs.toxicity_scores(spark, week_dir)
    rows = scores_df.join(
        read_corpus_table(spark, week_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.toxic for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    toxic_doc_predictions = [
        row.predicted for row in rows if row.held_out and row.toxic
    ]
    assert sum(toxic_doc_predictions) > len(toxic_doc_predictions) / 2


def test_stored_document_shards_are_balanced(spark, week_dir):
    loads = jobs.balanced_shards(spark, week_dir).groupBy("shard").sum("size").collect()
    assert sorted(shard for shard, _ in loads) == list(range(jobs.SHARDS))
    assert max(load for _, load in loads) <= 1.01 * min(load for _, load in loads)


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.embedding_classes, "embeddings"),
        (jobs.simhash_classes, "documents"),
        (jobs.personal_data_spans, "documents"),
        (jobs.source_mixture, "documents"),
        (jobs.token_round_trip, "documents"),
        (jobs.url_verdicts, "pages"),
        (jobs.language_model_scores, "documents"),
    ],
)
def test_job_returns_one_row_per_input_row(
    spark, week_dir, nothing_is_small, job, table
):
    ids = [row[0] for row in read_corpus_table(spark, week_dir, table).collect()]
    assert sorted(row[0] for row in job(spark, week_dir).collect()) == sorted(ids)
