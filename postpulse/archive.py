"""Batch jobs that archive posts in tables partitioned by day or by monitored area."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.operators.areas import match_areas, find_invalid_areas
from postpulse.operators.decoding import decode_messages, null_if_rejected, is_accepted
from postpulse.operators.joins import LookupTable
from postpulse.operators.posts import geofence_match_type
from postpulse.settings import DAY
from postpulse.sources.feed import lines_to_messages
from postpulse.sources.folders import Folder, scratch_folder, scratch_scope
from postpulse.sources.replay import write_partitions, process_new_files
from postpulse.sources.stores import StateTable
from postpulse.sources.tables import PLACE_TYPE, POINT_TYPE, SCHEMAS

log = logging.getLogger(__name__)

ARCHIVE = "archive"
QUARANTINE = "quarantine"


class FeedArchive:
    """Archive of all feed lines: valid posts are decoded and rejected lines quarantined as is."""

    _POST = (
        "post_id",
        "ts",
        "screen_name",
        "lang",
        "text",
        "full_text",
        "coordinates",
        "place",
    )

    def __init__(self, folder: Folder) -> None:
        schema = (
            "line_id BIGINT, received_at TIMESTAMP, reject_reason STRING, payload STRING, "
            "post_id BIGINT, ts TIMESTAMP, screen_name STRING, lang STRING, text STRING, "
            f"full_text STRING, coordinates {POINT_TYPE}, place {PLACE_TYPE}, "
            "load STRING, destination STRING, utc_day DATE"
        )
        self._table = StateTable(
            folder, schema, ("load", "destination", "utc_day"), grace=0
        )

    def backfill(self, load_id: str, lines: DataFrame) -> None:
        """Write feed lines under `load_id`, overwriting any earlier load with that id.

        A single pass decodes the lines and writes both the archive and the quarantine. Posts are
        partitioned by event date, rejected lines by arrival date.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
            raise ValueError(
                f"name a load with letters, digits, '_', '.' and '-', not {load_id!r}"
            )
        partition_ts = F.when(is_accepted(), F.col("ts")).otherwise(F.col("msg_ts"))
        extra_fields = ("post_id", "ts", "lang", "full_text", "coordinates", "place")
        decoded_df = decode_messages(lines_to_messages(lines), *extra_fields).select(
            F.col("msg_id").alias("line_id"),
            F.col("msg_ts").alias("received_at"),
            "reject_reason",
            F.when(~is_accepted(), F.col("msg_value").cast("string")).alias("payload"),
            *null_if_rejected(*self._POST),
            F.lit(load_id).alias("load"),
            F.when(is_accepted(), ARCHIVE).otherwise(QUARANTINE).alias("destination"),
            clock.utc_day(partition_ts).alias("utc_day"),
        )
        rebalanced_df = decoded_df.hint("rebalance", "destination", "utc_day")
        self._table.overwrite_keys(
            self._table.next_batch_id(), rebalanced_df, also={load_id}
        )

    def lines(self) -> DataFrame:
        """Return all feed lines with their `destination`."""
        return self._table.read()

    def posts(self) -> DataFrame:
        """Return the archived posts, including duplicates."""
        archived_df = self.lines().filter(F.col("destination") == ARCHIVE)
        return archived_df.select("line_id", "received_at", *self._POST, "utc_day")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their `reject_reason`."""
        rejected_df = self.lines().filter(F.col("destination") == QUARANTINE)
        return rejected_df.select(
            "line_id", "received_at", "payload", "reject_reason", "utc_day"
        )


class PostArchive:
    """Deduplicated posts as first delivered, with first and last arrival times and delivery count.

    Upserts are merge-on-read. A load appends one row per post to that post's date partition
    without reading existing rows, so its cost is independent of the archive size. A row for an
    existing post acts as an update, which is applied during compaction and at read time.
    """

    _CONTENT = ("utc_day", "ts", "screen_name", "lang", "text")

    def __init__(self, folder: Folder) -> None:
        schema = (
            "post_id BIGINT, utc_day DATE, ts TIMESTAMP, screen_name STRING, lang STRING, "
            "text STRING, first_received TIMESTAMP, last_received TIMESTAMP, deliveries BIGINT"
        )
        self._table = StateTable(folder, schema, ("utc_day",), grace=1)

    def catch_up(self, file_stream: DataFrame) -> None:
        """Incrementally `merge` a stream's unprocessed files, one load per arrival date."""
        spark = self._table.folder.spark

        def merge_by_day(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                staging_dir = scratch_folder(spark, "loads") / "days"
                partitions = write_partitions(
                    batch_df, clock.period_index("received_at", DAY), staging_dir
                )
                for day, partition_dir in partitions.items():
                    deliveries = spark.read.schema(batch_df.schema).parquet(
                        partition_dir.path
                    )
                    self.merge(f"intake-{batch_id}-day-{day}", deliveries)

        projected_df = file_stream.select(
            "post_id", "ts", "received_at", "screen_name", "lang", "text"
        )
        process_new_files(projected_df, merge_by_day, self._table.folder / "_intake")

    def merge(self, load_id: str, deliveries: DataFrame) -> None:
        """Upsert a load of deliveries, skipping it if `load_id` has already been merged.

        The load id is committed together with the rows, so retrying an interrupted or completed
        load is idempotent.
        """
        merged_loads = self._table.note().get("loads", [])
        if load_id in merged_loads:
            return
        updates_df = deliveries.withColumns(
            {
                "utc_day": clock.utc_day("ts"),
                "first_received": F.col("received_at"),
                "last_received": F.col("received_at"),
                "deliveries": F.lit(1),
            }
        )
        metadata = {"loads": [*merged_loads, load_id]}
        self._table.append(
            self._table.next_batch_id(),
            updates_df,
            merge=self._one_per_post,
            note=metadata,
        )

    def _one_per_post(self, df: DataFrame) -> DataFrame:
        posts = df.groupBy("post_id").agg(
            F.min_by(F.struct(*self._CONTENT), "first_received").alias("first"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("deliveries").alias("deliveries"),
        )
        return posts.select("*", "first.*").select(self._table.columns)

    def read(self) -> DataFrame:
        """Return one row per post. Text is shuffled only for posts with pending updates."""
        df = self._table.read()
        counts_df = df.groupBy("post_id").count()
        updated_ids = LookupTable.of(
            counts_df.filter(F.col("count") > 1).select("post_id")
        )
        merged_df = self._one_per_post(updated_ids.join_to(df, ["post_id"], "semi"))
        return updated_ids.join_to(df, ["post_id"], "anti").unionByName(merged_df)


class AreaArchive:
    """Posts partitioned by monitored area, so each area can be read independently."""

    def __init__(self, folder: Folder) -> None:
        schema = (
            "post_id BIGINT, ts TIMESTAMP, screen_name STRING, text STRING, matched_by STRING, "
            "area_id BIGINT"
        )
        self._posts = StateTable(folder / "posts", schema, ("area_id",), grace=0)
        self._faults = StateTable(
            folder / "unusable", f"{SCHEMAS['areas']}, fault STRING", grace=0
        )

    def route(self, posts: DataFrame, areas: DataFrame) -> None:
        """Write posts to their matching areas, overwriting the last run; report invalid areas."""
        self._faults.overwrite(self._faults.next_batch_id(), find_invalid_areas(areas))
        if invalid_count := self.unusable().count():
            log.warning(
                "%d areas have an unusable box; see %s",
                invalid_count,
                self._faults.folder.path,
            )
        matched_df = (
            match_areas(posts, areas)
            .select("*", geofence_match_type())
            .select(self._posts.columns)
        )
        self._posts.overwrite(
            self._posts.next_batch_id(), matched_df.hint("rebalance", "area_id")
        )

    def read(self, area_id: int | None = None) -> DataFrame:
        """Return the posts for `area_id`, or for all areas if it is None."""
        return self._posts.read(None if area_id is None else {str(area_id)})

    def unusable(self) -> DataFrame:
        """Return the areas with an invalid bounding box, with the reason in `fault`."""
        return self._faults.read()
