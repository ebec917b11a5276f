"""Replay stored rows through a streaming job in arrival order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.sources.folders import Folder
from postpulse.sources.tables import file_stream

Queries = StreamingQuery | Iterable[StreamingQuery] | None
StartJobs = Callable[[DataFrame], Queries]

_BATCH_ROWS_PER_CORE = 2_000_000


def process_new_files(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
) -> None:
    """Call `process_batch(df, batch_id)` on the stream's files not yet recorded in `checkpoint`."""
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    await_all(writer.start(checkpointLocation=checkpoint.path))


def write_partitions(
    df: DataFrame, slice_id: Column, folder: Folder
) -> dict[int, Folder]:
    """Write `df` to a new `folder` in one pass, partitioned by `slice_id`; return the partitions."""
    sliced_df = df.withColumn("slice", slice_id).hint("rebalance", "slice")
    sliced_df.write.partitionBy("slice").parquet(folder.path)
    return folder.numbered("slice")


def replay_in_order(
    stream_df: DataFrame, arrival_col: str, start_jobs: StartJobs, root: Folder
) -> None:
    """Replay unprocessed files through streaming jobs, ordered by `arrival_col`.

    `stream_df` is a file stream that delivers all new files in one batch. Its rows are split into
    at least two time slices of roughly equal size, based on row count and cluster parallelism.
    `start_jobs` is called for each slice and must start queries that stop once they have caught up.
    The checkpoint and the staged slices are stored under `root`.
    """

    def stage_batch(batch_df: DataFrame, load_id: int) -> None:
        if not (pending := root / "waiting" / f"load={load_id}").exists():
            staged = (root / "waiting").create() / f"_staged-{uuid.uuid4().hex}"
            write_partitions(
                batch_df, _time_bucket(batch_df, F.unix_micros(arrival_col)), staged
            )
            staged.rename_to(pending)

    process_new_files(stream_df, stage_batch, root / "checkpoint")
    replayed = (root / "played").create()
    reader = file_stream(root.spark, at_once=True).schema(stream_df.schema)
    replay_df = reader.option("recursiveFileLookup", True).parquet(replayed.path)
    if replayed.children():
        await_all(start_jobs(replay_df))
    for load_id, pending in (root / "waiting").numbered("load").items():
        for slice_id, slice_folder in pending.numbered("slice").items():
            slice_folder.rename_to(replayed / f"{load_id}-{slice_id}")
            await_all(start_jobs(replay_df))


def _time_bucket(df: DataFrame, time: Column) -> Column:
    rows_per_batch = (
        _BATCH_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    num_batches = max(2, math.ceil(df.count() / rows_per_batch))
    percentiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = F.lit(df.agg(F.percentile_approx(time, percentiles)).first()[0] or [])
    return F.size(
        F.filter(boundaries.cast("array<bigint>"), lambda boundary: time > boundary)
    )


def await_all(queries: Queries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        for query in (
            [queries] if isinstance(queries, StreamingQuery) else queries or ()
        ):
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
