"""Predefined jobs that apply each operator to a whole table and return per-row results.

Each job takes `(spark, data_dir)`. The data directory contains `documents` (doc_id, text,
source), `labels` (doc_id, toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url).
Large operator outputs are reported as digests so that runs can be compared.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import bpe, embedding_dedup, exact_dedup, mixing, sharding, simhash
from postpulse.llm.class_model import ClassBigramModel
from postpulse.llm.corpus import in_fold, read_corpus_table, sanitise_text
from postpulse.llm.personal_data import KINDS, PersonalDataModel
from postpulse.llm.personal_data_examples import generate_synthetic_examples
from postpulse.llm.toxicity import ToxicityModel
from postpulse.llm.url_filter import Rule, UrlModel, apply_rules

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# The fold held out from each model's training data, as (remainder, divisor) for `in_fold`.
TOXICITY_HELD_OUT = (0, 5)
LANGUAGE_MODEL_HELD_OUT = (2, 7)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding `held_out` labels from training."""
    docs = _read_documents(spark, data_dir)
    return (
        fit_toxicity(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            in_fold(*TOXICITY_HELD_OUT).alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
            "log_ratio",
        )
    )


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the stored labels for `docs`, holding out one of five folds."""
    labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.fit(docs, labels_df.filter(~in_fold(*TOXICITY_HELD_OUT)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with `URL_RULES`, falling back to models trained on rule-labelled URLs."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return (
        UrlModel.fit(apply_rules(pages_df, URL_RULES))
        .judge(pages_df, URL_RULES)
        .drop("url")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    detections_df = PersonalDataModel.fit(generate_synthetic_examples(spark)).find(
        _read_documents(spark, data_dir)
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return detections_df.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(base_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained without the `held_out` fold."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    model = ClassBigramModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and component at Hamming distance <= 2."""
    components_df = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return components_df.select("doc_id", fingerprint_hex, "component_id", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    groups_df = exact_dedup.find_exact_duplicates(
        _read_documents(spark, data_dir), keep="largest"
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that downweights the largest sources."""
    docs = _read_documents(spark, data_dir).select("doc_id", "source")
    return mixing.schedule(docs, mixing.tempered_weights(docs))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 byte-balanced shards, co-locating identical texts."""
    content = sanitise_text().cast("binary")
    records_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )
    return sharding.assign_shards(
        records_df, SHARDS, F.col("digest"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenise(_read_documents(spark, data_dir)).drop("ids")


def tokenise(
    docs: DataFrame, tokenizer_dir: str | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the `token_round_trip` columns, token `ids` and BIGINT passthrough columns `carry`.

    The vocabulary is read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR`
    environment variable.
    """
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    return bpe.round_trip(docs, ranks, keys=["doc_id", *carry]).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        *carry,
    )


def equivalent_sql(job_name: str) -> str:
    """Return the DuckDB query equivalent to a job. It expects views named after the input tables."""
    return (resources.files("postpulse.llm") / "sql" / f"{job_name}.sql").read_text(
        "utf-8"
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, ordered by kind, start and end."""
    sorted_spans = F.concat(
        *(F.sort_array(_filter_spans_by_kind(spans, kind)) for kind in KINDS)
    )
    entries = F.transform(
        sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
