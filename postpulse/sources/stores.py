"""Idempotent Parquet output and state stores for micro-batch jobs that may retry a batch.

Each batch is staged in a hidden folder, which is then renamed to `batch=<id>`. Readers never see
a partial batch, and a committed batch is not written again. Like Spark's own streaming
checkpoints, this requires a file system with atomic renames and a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, deque
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions import clock
from postpulse.functions.basic import floor_div
from postpulse.sources.folders import Folder, ManagedFolders
from postpulse.sources.tables import empty_table, file_stream

BatchMetadata = Mapping[str, Any]
MergeFunction = Callable[[DataFrame], DataFrame]

# Compaction intervals: every N batches, `StateTable.append` compacts the last N batches.
GATHER_SPANS = (4, 16, 64, 256)

_BATCH_METADATA_FILE = "_batch.json"
_QUERY_ID = "sql.streaming.queryId"


class _BatchStore:
    """Base class for stores of numbered batches, each with JSON metadata from the writing job."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()

    def batch_ids(self) -> list[int]:
        """Return the IDs of the stored batches, oldest first."""
        return list(self.folder.numbered("batch"))

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed.

        A stream that lost its checkpoint restarts at batch 0. Treating its batches as retries
        would silently drop them, so a batch written by a different query raises an error.
        """
        if not self._batch(batch_id).exists():
            return False
        if self._record(batch_id)["writer"] != self._writer():
            raise RuntimeError(
                f"{self.folder.path} was written under another checkpoint"
            )
        return True

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def _record(self, batch_id: int) -> dict[str, Any]:
        return json.loads(self._batch(batch_id).read_text(_BATCH_METADATA_FILE))

    def _writer(self) -> str | None:
        return self.folder.spark.sparkContext.getLocalProperty(_QUERY_ID)

    def _stage(self, rows: DataFrame, partition_by: Iterable[str] = ()) -> Folder:
        staged = self.folder / f"_staged-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(staged.path)
        return staged

    def _publish(self, staged: Folder, batch_id: int, **metadata: Any) -> None:
        staged.write_text(
            _BATCH_METADATA_FILE, json.dumps({"writer": self._writer(), **metadata})
        )
        staged.rename_to(self._batch(batch_id))

    def _read(self, folders: Collection[Folder]) -> DataFrame:
        if not folders:
            return empty_table(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).select(self.columns)


class AppendLog(_BatchStore):
    """An append-only store. The folder is a plain Parquet table that any tool can read."""

    def append(
        self, batch_id: int, rows: DataFrame, note: BatchMetadata | None = None
    ) -> None:
        """Append a batch unless it has already been committed."""
        if not self.has(batch_id):
            self._publish(self._stage(rows), batch_id, note=note or {})

    def note(self, batch_id: int) -> BatchMetadata:
        """Return a batch's job metadata, or an empty mapping if the batch does not exist."""
        return self._record(batch_id)["note"] if self._batch(batch_id).exists() else {}

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all rows, or only those of the given batch."""
        folder = self.folder if batch_id is None else self._batch(batch_id)
        return self._read([folder] if folder.exists() else [])

    def follow(self) -> DataFrame:
        """Read all rows as a stream, including the `batch` partition column."""
        reader = file_stream(self.folder.spark).schema(
            f"{self.schema.toDDL()}, batch BIGINT"
        )
        return reader.parquet(self.folder.create().path)


class _PartitionVersion(NamedTuple):
    """Identifies the data that one batch wrote for one partition key."""

    batch_id: int
    key: str


class StateTable(_BatchStore):
    """A mutable table, partitioned (e.g. by day) so a batch rewrites only the affected partitions.

    The partition key is the first column of `partition_by`; its values must be plain names, numbers
    or dates. Each batch records a manifest of the new and existing partition folders in the table.
    Folders written by this instance are deleted `grace` batches after being replaced, which gives
    readers time to finish. Data from previous runs, including crash leftovers, is never deleted.
    Once replaced, it is archived in `_replaced`, which Parquet readers ignore.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_by: tuple[str, ...] = (),
        grace: int = 3,
    ) -> None:
        super().__init__(folder, schema)
        self._partition_by = partition_by
        self._own = ManagedFolders()
        self._recently_needed: deque[set[str]] = deque(maxlen=grace + 1)
        self._last_written: int | None = None

    def next_batch_id(self) -> int:
        """Return the next batch ID, for jobs that do not have batch IDs of their own."""
        known_ids = (
            self.batch_ids() if self._last_written is None else [self._last_written]
        )
        return max(known_ids, default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether this batch was committed, even if its folder has since been removed."""
        latest_id = self.next_batch_id() - 1
        return batch_id <= latest_id and super().has(latest_id)

    def note(self) -> BatchMetadata:
        """Return the latest batch's job metadata."""
        return self._newest()["note"]

    def keys(self) -> set[str]:
        """Return the keys of the non-empty partitions as strings."""
        return {part.key for part in self._parts()}

    def newest_keys(self) -> set[str]:
        """Return the partition keys written by the latest batch."""
        latest_id = self.next_batch_id() - 1
        return {part.key for part in self._parts() if part.batch_id >= latest_id}

    def read(self, keys: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partition keys."""
        return self._read_parts(
            part for part in self._parts() if keys is None or part.key in keys
        )

    def overwrite(
        self, batch_id: int, rows: DataFrame, note: BatchMetadata | None = None
    ) -> None:
        """Overwrite the whole table."""
        self._commit(batch_id, rows, lambda written_keys: [], note)

    def overwrite_keys(
        self, batch_id: int, rows: DataFrame, also: Collection[str] = ()
    ) -> None:
        """Overwrite only the partitions present in `rows` or listed in `also`."""

        def get_retained_parts(
            written_keys: Collection[str],
        ) -> list[_PartitionVersion]:
            replaced_keys = {*written_keys, *also}
            return [part for part in self._parts() if part.key not in replaced_keys]

        self._commit(batch_id, rows, get_retained_parts)

    def append(
        self,
        batch_id: int,
        rows: DataFrame,
        drop: Collection[str] = (),
        merge: MergeFunction = lambda rows: rows,
        note: BatchMetadata | None = None,
    ) -> None:
        """Atomically drop the partitions listed in `drop` and append `merge(rows)`.

        To limit small files, recent batches are periodically compacted: their rows also go through
        `merge` and are rewritten. The last four batches are compacted often and longer spans less
        often. There is no full-table compaction.
        """
        retained = [part for part in self._parts() if part.key not in drop]
        span = max((span for span in GATHER_SPANS if batch_id % span == 0), default=0)
        recent_parts = [part for part in retained if part.batch_id > batch_id - span]
        parts_per_key = Counter(part.key for part in recent_parts)
        to_compact = {part for part in recent_parts if parts_per_key[part.key] > 1}
        merged_df = merge(
            rows.select(self.columns).unionByName(self._read_parts(to_compact))
        )
        self._commit(
            batch_id,
            merged_df,
            lambda written_keys: sorted({*retained} - to_compact),
            note,
        )

    def _commit(
        self,
        batch_id: int,
        rows: DataFrame,
        kept: Callable[[Collection[str]], list[_PartitionVersion]],
        note: BatchMetadata | None = None,
    ) -> None:
        """Commit a batch. `kept` maps the written keys to the partition versions to retain."""
        if self.has(batch_id):
            return
        if not self._recently_needed:
            self._inherit()
        staged = self._stage(rows, self._partition_by)
        written_keys = (
            staged.partition_values(self._partition_by[0])
            if self._partition_by
            else [""]
        )
        new_parts = [_PartitionVersion(batch_id, key) for key in written_keys]
        parts = kept(written_keys) + new_parts
        self._publish(staged, batch_id, parts=parts, note=note or {})
        self._last_written = batch_id

        for folder in self._folders_of(batch_id, new_parts):
            self._own.add(folder)
        self._recently_needed.append(
            {folder.path for folder in self._folders_of(batch_id, parts)}
        )
        self._own.remove_except(set().union(*self._recently_needed))

    def _inherit(self) -> None:
        """Register folders from previous runs for archiving, before this run's first commit."""
        current_folders = self._folders_of(self.next_batch_id() - 1, self._parts())
        names = (
            name
            for name in self.folder.children()
            if name.startswith(("batch=", "_staged-"))
        )
        for folder in (*current_folders, *(self.folder / name for name in names)):
            self._own.inherit(folder, self.folder / "_replaced")
        self._recently_needed.append({folder.path for folder in current_folders})

    def _newest(self) -> dict[str, Any]:
        latest_id = self.next_batch_id() - 1
        return self._record(latest_id) if latest_id >= 0 else {"parts": [], "note": {}}

    def _parts(self) -> list[_PartitionVersion]:
        return [_PartitionVersion(*part) for part in self._newest()["parts"]]

    def _read_parts(self, parts: Iterable[_PartitionVersion]) -> DataFrame:
        return self._read([self._folder_of(part) for part in parts])

    def _folder_of(self, part: _PartitionVersion) -> Folder:
        batch = self._batch(part.batch_id)
        return (
            batch / f"{self._partition_by[0]}={part.key}"
            if self._partition_by
            else batch
        )

    def _folders_of(
        self, batch_id: int, parts: list[_PartitionVersion]
    ) -> list[Folder]:
        """Return the folders of `parts`, their parent batch folders and the `batch_id` folder."""
        batch_ids = {batch_id} | {part.batch_id for part in parts}
        return [*map(self._batch, batch_ids), *map(self._folder_of, parts)]


class ExpiringTable:
    """A table with a TTL: rows expire `lifetime` after the timestamp in their `time` column.

    Writes are incremental. Rows are partitioned by time slot, and expired slots are dropped whole.
    """

    _SLOTS = 4

    def __init__(
        self, folder: Folder, schema: str, time: str, lifetime: timedelta
    ) -> None:
        self._table = StateTable(folder, f"{schema}, slot BIGINT", ("slot",))
        self._time = F.unix_micros(time)
        self._lifetime = clock.to_micros(lifetime)

    def now(self) -> int | None:
        """Return the latest batch's time in microseconds, or None before the first batch."""
        return self._table.note().get("now")

    def read(self) -> DataFrame:
        """Read the rows that have not expired as of `now`."""
        cutoff = (self.now() or 0) - self._lifetime
        return self._table.read().filter(self._time >= cutoff).drop("slot")

    def add(self, batch_id: int, rows: DataFrame, now: int) -> None:
        """Advance the table's time to `now`, drop expired slots and append the unexpired rows."""
        slot_width = max(1, self._lifetime // self._SLOTS)
        cutoff = now - self._lifetime
        expired_slots = {slot for slot in self._table.keys() if int(slot) <= cutoff}
        slot_end = (floor_div(self._time, slot_width) + 1) * slot_width
        unexpired_df = rows.filter(self._time >= cutoff).withColumn("slot", slot_end)
        self._table.append(
            batch_id,
            unexpired_df,
            expired_slots,
            lambda rows: rows.hint("rebalance", "slot"),
            {"now": now},
        )
