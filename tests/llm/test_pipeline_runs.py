"""Test pipeline execution: row ordering, scratch storage cleanup and resuming."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm import mixing
from postpulse.llm.files import with_stored_position
from postpulse.sources import folders
from postpulse.sources.scratch import materialize
from tests.llm.samples import row_multiset, make_documents, with_clashing_columns


def write_part(data_dir, table, part_number, ids):
    (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": ids}),
        data_dir / f"{table}.parquet" / f"part-{part_number}.parquet",
    )


def add_one(spark, docs, sf_dir):
    return materialize(docs).withColumn("doc_id", F.col("doc_id") + 1)


def test_tokenisation_preserves_mixture_order(spark, many_partitions):
    rows = [
        (i, "w " * i, ["a", "b", None][i % 5] if i % 5 < 3 else "a") for i in range(300)
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs, ""))
    assert len(mixed_df.inputFiles()) > 1
    scheduled_df = mixing.schedule(docs, mixing.tempered_weights(docs)).filter(
        "selected"
    )
    encoded_df = corpus_pipeline.tokenise(spark, mixed_df, "")
    assert row_multiset(encoded_df, "doc_id", "position") == row_multiset(
        scheduled_df, "doc_id", "position"
    )


def test_stored_positions_follow_numeric_part_file_order(
    spark, nothing_is_small, tmp_path
):
    write_part(tmp_path, "documents", 99_999, [7, 7, None])
    write_part(tmp_path, "documents", 100_000, [1])
    docs = with_clashing_columns(
        spark.read.parquet(str(tmp_path / "documents.parquet"))
    )
    positioned_df = with_stored_position(docs.withColumn("position", F.lit("old")))
    assert positioned_df.columns == [*docs.columns, "position"]
    assert set(row_multiset(positioned_df, "position", "doc_id")) == {
        (0, 7),
        (1, 7),
        (2, None),
        (3, 1),
    }


def test_stored_position_is_null_without_source_files(spark):
    docs = make_documents(spark, [(1, "a")]).withColumn("_metadata", F.lit("mine"))
    assert with_stored_position(docs).first().position is None
    assert with_stored_position(materialize(docs)).collect() == [(1, "a", "mine", 0)]
    assert with_stored_position(materialize(docs.limit(0))).count() == 0


def test_run_cleans_up_intermediate_results(spark, tmp_path, monkeypatch):
    write_part(tmp_path, "documents", 0, [1])
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("add", add_one)] * 3)
    monkeypatch.setattr(folders, "_shared_root", lambda _: str(tmp_path / "scratch"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == [(4,)]
    assert len(list((tmp_path / "scratch").iterdir())) == 1
    assert pq.read_table(tmp_path / "documents.parquet").num_rows == 1


def test_rerun_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter(F.raise_error("crashed").isNull())

    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        path = corpus_pipeline.run_resumable(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return sorted(row.doc_id for row in spark.read.parquet(path).collect())

    write_part(tmp_path, "documents", 0, [1])
    write_part(tmp_path, "labels", 0, [1])
    with pytest.raises(Exception, match="crashed"):
        run_pipeline(add_one, failing_stage)
    assert run_pipeline(failing_stage, add_one) == [3]
    write_part(tmp_path, "documents", 1, [10])
    assert run_pipeline(add_one, add_one) == [3, 12]
