"""Exact deduplication by sorting on the full text and comparing adjacent rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.corpus import (
    ROW_KEY_TYPE,
    ascii_lower,
    filter_kept_rows,
    row_key,
    sanitise_text,
)
from postpulse.llm.workers import prepare_workers
from postpulse.operators.joins import LookupTable
from postpulse.sources.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

_SPLITTER_BYTES = 64
_RUN_BITS = 36
_RUN_SCHEMA = f"row_key {ROW_KEY_TYPE}, digest BINARY, run BIGINT, keep_id BIGINT, nth BIGINT, content BINARY"


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Group documents whose normalised texts are identical.

    Returns one row per input row: `doc_id`, `keep_id` (the id retained for its group),
    `group_size`, `kept`, the SHA-256 `digest` of the normalised text, and `row_key`.

    The normalised bytes are range-partitioned on sampled boundaries, each partition is sorted
    (spilling as needed), and each text is compared in full with the previous one. The partition
    key uses only a text prefix, followed by the digest and id. This keeps the sample small and
    avoids skew from common headers or very large duplicate groups. Groups at partition boundaries
    are then merged, again by full text, so hash collisions cannot cause false matches.

    Null text is treated as empty. Exactly one row per group is kept, even if entire rows are
    duplicated. A null id is kept only if its group has no other id. Other columns are ignored,
    and empty input produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    prepare_workers(docs.sparkSession)
    id_order = (F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last)(
        "row_key.doc_id"
    )
    runs_df = materialize(
        docs.select(
            row_key().alias("row_key"),
            normalise(sanitise_text()).cast("binary").alias("content"),
        )
        .withColumns(
            {
                "digest": F.unhex(F.sha2("content", 256)),
                "origin": F.spark_partition_id(),
            }
        )
        .repartitionByRange(
            F.substring("content", 1, _SPLITTER_BYTES), "digest", id_order, "origin"
        )
        .sortWithinPartitions("content", id_order, "row_key")
        .mapInArrow(_assign_runs, _RUN_SCHEMA)
    )
    members_df = runs_df.filter(F.isnull("content")).drop("content")
    with_size_df = members_df.withColumn(
        "size", F.max("nth").over(Window.partitionBy("run"))
    )
    is_continuation = F.coalesce(F.col("group.run") != F.col("run"), F.lit(False))
    boundary_lookup = _merge_boundary_runs(runs_df.filter(F.isnotnull("content")))
    return boundary_lookup.join_to(with_size_df, ["run"], "left").select(
        F.col("row_key.doc_id").alias("doc_id"),
        F.when(is_continuation, F.col("group.keep_id"))
        .otherwise(F.col("keep_id"))
        .alias("keep_id"),
        F.coalesce("group.size", "size").alias("group_size"),
        ((F.col("nth") == 1) & ~is_continuation).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, keep))


@dataclass
class _Run:
    """Consecutive rows with identical text in one sorted partition."""

    number: int
    content: bytes
    digest: bytes
    keep_id: int | None
    size: int = 0

    def range_key(self) -> tuple[bytes, bytes]:
        return self.content[:_SPLITTER_BYTES], self.digest


def _assign_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each row a run id and position in the run, then emit boundary runs with `content`."""
    run_id = TaskContext.get().partitionId() << _RUN_BITS
    run = min_run = max_run = None
    for batch in batches:
        assignments = []
        doc_ids = batch["row_key"].field("doc_id").to_pylist()
        for doc_id, value, digest in zip(
            doc_ids, batch["content"], batch["digest"].to_pylist()
        ):
            content = value.as_py()
            if run is None or content != run.content:
                run_id += 1
                run = _Run(run_id, content, digest, doc_id)
                min_run = min(min_run or run, run, key=_Run.range_key)
                max_run = max(max_run or run, run, key=_Run.range_key)
            run.size += 1
            assignments.append((run.number, run.keep_id, run.size))
        output_batch = batch.select(["row_key", "digest"])
        for name, values in zip(("run", "keep_id", "nth"), zip(*assignments)):
            output_batch = output_batch.append_column(
                name, pa.array(values, pa.int64())
            )
        output_batch = output_batch.append_column(
            "content", pa.nulls(len(batch), batch["content"].type)
        )
        yield output_batch
    if run:
        boundary_rows = [
            {
                "run": boundary.number,
                "keep_id": boundary.keep_id,
                "nth": boundary.size,
                "content": boundary.content,
            }
            for boundary in ([min_run] if min_run is max_run else [min_run, max_run])
        ]
        yield pa.RecordBatch.from_pylist(boundary_rows, output_batch.schema)


def _merge_boundary_runs(boundary_runs_df: DataFrame) -> LookupTable:
    """Map each `run` that spans partitions to its merged `group`, keeping the earliest run's row."""
    group = F.struct(
        F.min("run").alias("run"),
        F.min_by("keep_id", "run").alias("keep_id"),
        F.sum("nth").alias("size"),
    )
    merged_df = boundary_runs_df.groupBy("content").agg(
        group.alias("group"), F.collect_list("run").alias("runs")
    )
    cross_partition_df = merged_df.filter(F.size("runs") > 1)
    return LookupTable.of(
        cross_partition_df.select(F.explode("runs").alias("run"), "group")
    )
