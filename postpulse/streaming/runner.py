"""Shared support for streaming jobs: checkpoints, triggers, previews and rejected records."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import clock
from postpulse.operators.decoding import is_accepted
from postpulse.operators.joins import get_shuffle_partitions
from postpulse.session import is_local, overridden
from postpulse.settings import TICK
from postpulse.sources.folders import Folder, scratch_scope, workspace_folder
from postpulse.sources.stores import AppendLog, StateTable
from postpulse.sources.tables import empty_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
REJECTS_SCHEMA = "topic STRING, msg_id BIGINT, msg_value BINARY, msg_ts TIMESTAMP, reject_reason STRING"
OUT_OF_ORDER = "out_of_order"

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ProcessBatch = Callable[[DataFrame, int], None]
Preview = Callable[[str, int, DataFrame], None]


def log_preview(job: str, batch_id: int, rows: DataFrame) -> None:
    """Log preview rows at INFO level. No rows are collected if that level is disabled."""
    if log.isEnabledFor(logging.INFO):
        formatted_rows = "".join(
            f"\n  {row.asDict()}" for row in rows.take(PREVIEW_ROWS)
        )
        log.info("%s, batch %d:%s", job, batch_id, formatted_rows or " no rows")


@dataclass(frozen=True)
class Runner:
    """Starts named jobs and stores their checkpoints, state and rejects under `workspace`.

    With a `refresh` interval, jobs are live: they run until stopped and their windows advance
    with processing time. With None, they process all available input and then stop.
    """

    workspace: Folder
    refresh: timedelta | None = TICK
    preview: Preview = log_preview

    @classmethod
    def catching_up(cls, spark: SparkSession, workspace: str | None = None) -> Runner:
        """Create a backfill runner. Without a `workspace`, it uses a new scratch folder."""
        return cls(workspace_folder(spark, workspace), refresh=None)

    @property
    def inbox(self) -> Folder:
        """The staging folder for rows to be replayed to the jobs."""
        return self.workspace / "inbox"

    def checkpoint(self, job: str) -> Folder:
        """Return the job's Spark checkpoint location."""
        return self.workspace / "checkpoints" / job

    def state(self, job: str) -> Folder:
        """Return the folder where the job persists state between batches."""
        return self.workspace / "state" / job

    def rejects(self, job: str) -> AppendLog:
        """Return the job's dead-letter log of unmodified messages and their reject reasons."""
        return AppendLog(self.workspace / "rejects" / job, REJECTS_SCHEMA)

    def show(self, job: str, batch_id: int, rows: DataFrame) -> None:
        """Pass the first rows of a batch's output to the preview callback."""
        self.preview(job, batch_id, rows.limit(PREVIEW_ROWS))

    def with_heartbeat(self, stream: DataFrame, time_col: str) -> DataFrame:
        """Add a heartbeat row to each batch, containing only the processing time in `time_col`.

        Spark runs no batches while a source is idle, so nothing would expire without heartbeats.
        Outside a live run their timestamp is null; they are kept so both modes share a checkpoint.
        """
        source = stream.sparkSession.readStream.format("rate-micro-batch")
        heartbeats = source.load(rowsPerBatch=1, numPartitions=1)
        now = F.when(F.lit(self.refresh is not None), F.current_timestamp())
        return stream.unionByName(
            heartbeats.select(now.alias(time_col)), allowMissingColumns=True
        )

    def start(
        self, job: str, stream: DataFrame, process: ProcessBatch
    ) -> StreamingQuery:
        """Call `process(rows, batch_id)` for each batch, caching it so it is read only once."""

        def process_cached(rows: DataFrame, batch_id: int) -> None:
            rows.persist()
            try:
                with scratch_scope():
                    process(rows, batch_id)
            finally:
                rows.unpersist()

        writer = stream.writeStream.foreachBatch(process_cached)
        if self.refresh is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=clock.to_interval_string(self.refresh)
            )
        with overridden(stream.sparkSession, self._query_settings(stream)):
            return writer.start(checkpointLocation=self.checkpoint(job).path)

    def start_checked(
        self, job: str, stream: DataFrame, process: ProcessBatch
    ) -> StreamingQuery:
        """Start a job on a stream of messages with a `reject_reason` column.

        Rejected messages are stored and their counts logged. The rest are passed to `process`.
        """

        def process_accepted(rows: DataFrame, batch_id: int) -> None:
            rejected = rows.filter(~is_accepted())
            reason_counts = dict(rejected.groupBy("reject_reason").count().collect())
            if reason_counts:
                rejects_log = self.rejects(job)
                rejects_log.append(batch_id, rejected.select(rejects_log.columns))
                log.warning("%s, batch %d: set aside %s", job, batch_id, reason_counts)
            process(
                rows.filter(is_accepted()).drop("msg_value", "reject_reason"), batch_id
            )

        pruned = stream.withColumn(
            "msg_value", F.when(~is_accepted(), F.col("msg_value"))
        )
        return self.start(job, pruned, process_accepted)

    def start_ordered(
        self,
        job: str,
        stream: DataFrame,
        process: ProcessBatch,
        time_col: str,
        *tiebreakers: str,
    ) -> StreamingQuery:
        """Start a job that requires batches ordered by `time_col`, then by BIGINT `tiebreakers`.

        A row that sorts before one from an earlier batch would change already published output.
        Such rows are written in full to the rejects log as JSON, and their count is logged.
        """
        sort_key = F.array(F.unix_micros(time_col), *tiebreakers)
        rejects_log = self.rejects(job)
        progress = StateTable(self.state(f"{job}-order"), "id BIGINT")

        def process_in_order(rows: DataFrame, batch_id: int) -> None:
            if progress.has(batch_id):
                return
            high_watermark = F.lit(progress.note().get("reached", [])).cast(
                "array<bigint>"
            )
            is_late = F.coalesce(sort_key < high_watermark, F.lit(False))
            late_count, max_key = rows.agg(
                F.count_if(is_late), F.greatest(F.max(sort_key), high_watermark)
            ).first()
            if late_count:
                rejects_log.append(
                    batch_id, _to_rejects(rows.filter(is_late), job, time_col)
                )
                log.warning(
                    "%s, batch %d: set aside %s",
                    job,
                    batch_id,
                    {OUT_OF_ORDER: late_count},
                )
            process(rows.filter(~is_late), batch_id)
            empty_df = empty_table(rows.sparkSession, progress.schema)
            progress.overwrite(batch_id, empty_df, {"reached": max_key})

        return self.start(job, stream, process_in_order)

    def _query_settings(self, stream: DataFrame) -> dict[str, str]:
        """Return the session config overrides that a query should inherit at startup."""
        spark, overrides = stream.sparkSession, {}
        if self.refresh is None:
            # No-data batches only evict old state, which the next batch with data does anyway.
            overrides["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        cores = spark.sparkContext.defaultParallelism
        if is_local(spark) and get_shuffle_partitions(stream) > cores:
            # Each partition has its own state stores, and Spark never coalesces them.
            overrides["spark.sql.shuffle.partitions"] = str(cores)
        return overrides


def _to_rejects(rows: DataFrame, job: str, time_col: str) -> DataFrame:
    row_json = F.to_json(
        F.struct("*"), {"timestampFormat": _TIMESTAMP_FORMAT, "timeZone": "UTC"}
    )
    return rows.select(
        F.lit(job).alias("topic"),
        F.xxhash64(row_json).alias("msg_id"),
        row_json.cast("binary").alias("msg_value"),
        F.col(time_col).alias("msg_ts"),
        F.lit(OUT_OF_ORDER).alias("reject_reason"),
    )


def advance_window(
    rows: DataFrame, time_col: str, slide: timedelta, current_end: int | None
) -> int | None:
    """Return the window end after processing `rows`, in epoch microseconds. It never decreases."""
    candidate_end = F.unix_micros(clock.next_window_end(F.max(time_col), slide))
    return rows.agg(F.greatest(candidate_end, F.lit(current_end).cast("long"))).first()[
        0
    ]
