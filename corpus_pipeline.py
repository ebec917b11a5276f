"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory,
and processes the full output of the previous stage. All stages except the last preserve the input
columns, regardless of their names. Null texts are treated as empty, null ids and null sources are
allowed, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import exact_dedup, jobs, mixing, simhash
from postpulse.llm.corpus import read_corpus_table
from postpulse.llm.files import fingerprint_tables, with_stored_position
from postpulse.session import build_session
from postpulse.sources.folders import Folder, scratch_scope
from postpulse.sources.scratch import release_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the `labels` table and drop documents that score 0.5 or higher."""
    return jobs.fit_toxicity(docs, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash (Hamming distance <= 2) and keep the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the largest to their target proportions."""
    return mixing.mix(docs, mixing.tempered_weights(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token `ids`, then decode them to compute a round-trip digest.

    `position` preserves the stored row order, which is the order produced by source mixing.
    """
    return jobs.tokenise(with_stored_position(docs), carry=["position"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    When a stage completes, its intermediate tables and the previous stage's output are released,
    so scratch space never holds more than two copies of the corpus.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, workspace: str) -> str:
    """Like `run`, but checkpoint each stage's output in `workspace` and skip completed stages.

    Returns the final output path. Each output is committed to `<workspace>/<version>/<stage>` with
    a single rename. The version is a fingerprint of the input files, so stale outputs from other
    documents or labels are never reused. Nothing in `workspace` is deleted.
    """
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    version_dir = Folder(spark, workspace) / fingerprint_tables(docs, labels)
    for name, stage in STAGES:
        output_dir = version_dir / name
        if not output_dir.exists():
            staging_dir = version_dir / f"_staged-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.rename_to(output_dir)
        docs = spark.read.parquet(output_dir.path)
    return output_dir.path


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the path of the tokenised output."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--workspace", required=True, help="gets the result of each stage"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    print(run_resumable(build_session(args.local), args.data, args.workspace))


if __name__ == "__main__":
    main()
