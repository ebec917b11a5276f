"""Replay rows through streaming jobs in test-defined batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from postpulse.sources.folders import Folder
from postpulse.sources.replay import StartJobs, await_all, write_partitions


def replay_batches(
    df: DataFrame, batch_number: Column, start_jobs: StartJobs, input_dir: Folder
) -> None:
    """Partition `df` by `batch_number` and restart the streaming jobs to process each batch."""
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", True
    )
    source_dir = (input_dir / "played").create()
    for batch_id, batch_dir in write_partitions(
        df, batch_number, input_dir / "waiting"
    ).items():
        batch_dir.rename_to(source_dir / str(batch_id))
        await_all(start_jobs(reader.parquet(source_dir.path)))
