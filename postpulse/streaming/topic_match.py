"""Reconcile geotagged posts across the two independently produced post topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import clock
from postpulse.functions.basic import floor_div
from postpulse.functions.geo import has_point
from postpulse.operators.decoding import decode_messages, is_accepted
from postpulse.operators.joins import LookupTable
from postpulse.settings import DAY
from postpulse.sources.folders import Folder
from postpulse.sources.stores import AppendLog, StateTable
from postpulse.streaming.runner import Runner

JOB = "topic-match"
MESSAGES_PER_SALT = 1000


class TopicIntervalJoin:
    """Joins messages from the two topics that share a post id and arrive within `tolerance`.

    The id and time of every geotagged message are stored, partitioned by day. Each batch is joined
    with itself and with the stored messages near its time range. There is no watermark, so late
    messages can always be matched and batches may arrive out of order.
    """

    def __init__(
        self, folder: Folder, tolerance: timedelta = timedelta(minutes=10)
    ) -> None:
        self._tolerance = tolerance
        self._pairs = AppendLog(
            folder / "pairs",
            "post_id BIGINT, all_msg_id BIGINT, geo_msg_id BIGINT, lag_us BIGINT",
        )
        schema = "post_id BIGINT, msg_id BIGINT, time BIGINT, side STRING, day BIGINT"
        self._messages = StateTable(folder / "messages", schema, ("day",))

    def start(
        self, runner: Runner, all_posts: DataFrame, geo_posts: DataFrame
    ) -> StreamingQuery:
        """Start a streaming query that consumes both topics."""
        messages = _decode_located_messages(all_posts, "all").unionByName(
            _decode_located_messages(geo_posts, "geo")
        )
        return runner.start(JOB, messages, self._add)

    def read(self) -> DataFrame:
        """Return matched pairs, with `status` "both", and all messages that are still unmatched."""
        result = self._pairs.read().withColumn("status", F.lit("both"))
        for side in ("all", "geo"):
            join_keys = ["post_id", f"{side}_msg_id"]
            unmatched = _select_join_side(self._messages.read(), side).join(
                self._pairs.read(), join_keys, "anti"
            )
            with_status = unmatched.select(
                *join_keys, F.lit(f"{side}_only").alias("status")
            )
            result = result.unionByName(with_status, allowMissingColumns=True)
        return result.select("post_id", "all_msg_id", "geo_msg_id", "status", "lag_us")

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        min_time, max_time = batch.agg(F.min("time"), F.max("time")).first()
        if min_time is None or self._messages.has(batch_id):
            return
        min_time = min_time - clock.to_micros(self._tolerance)
        max_time = max_time + clock.to_micros(self._tolerance)
        days = range(
            min_time // clock.to_micros(DAY), max_time // clock.to_micros(DAY) + 1
        )
        stored = self._messages.read(
            {day for day in self._messages.keys() if int(day) in days}
        )
        in_range = stored.filter(F.col("time").between(min_time, max_time)).withColumn(
            "is_new", F.lit(False)
        )
        candidates = in_range.unionByName(batch.withColumn("is_new", F.lit(True)))
        self._pairs.append(batch_id, self._new_pairs(candidates))
        self._messages.append(
            batch_id,
            batch,
            merge=lambda df: df.hint("rebalance", "day").sortWithinPartitions(
                "day", "time"
            ),
        )

    def _new_pairs(self, messages: DataFrame) -> DataFrame:
        """Find new pairs by joining on post id and time bucket, salting skewed keys."""
        tolerance_us = clock.to_micros(self._tolerance)
        bucket_width = max(1, 2 * tolerance_us)
        join_keys = ["post_id", "slot"]
        left = _select_join_side(messages, "all").withColumn(
            "slot", floor_div("all_time", bucket_width)
        )
        first_bucket = floor_div(F.col("geo_time") - tolerance_us, bucket_width)
        right = _select_join_side(messages, "geo").withColumn(
            "slot", F.explode(F.array(first_bucket, first_bucket + 1))
        )
        salt_counts = left.groupBy(join_keys).agg(
            F.ceil(F.count("*") / MESSAGES_PER_SALT).alias("salts")
        )
        skewed_keys = LookupTable.of(salt_counts.filter(F.col("salts") > 1))
        num_salts = F.coalesce("salts", F.lit(1))
        left = skewed_keys.join_to(left, join_keys, "left").select(
            *left.columns, F.pmod(F.xxhash64("all_msg_id"), num_salts).alias("salt")
        )
        right = skewed_keys.join_to(right, join_keys, "left").select(
            *right.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
        )
        lag = (F.col("geo_time") - F.col("all_time")).alias("lag_us")
        return (
            left.join(right, [*join_keys, "salt"])
            .filter(
                (F.abs(lag) <= tolerance_us)
                & (F.col("all_is_new") | F.col("geo_is_new"))
            )
            .select("post_id", "all_msg_id", "geo_msg_id", lag)
        )


def _decode_located_messages(messages: DataFrame, side: str) -> DataFrame:
    decoded = decode_messages(messages, "post_id", "coordinates")
    return decoded.filter(is_accepted() & has_point() & F.isnotnull("post_id")).select(
        "post_id",
        "msg_id",
        F.unix_micros("msg_ts").alias("time"),
        F.lit(side).alias("side"),
        clock.period_index("msg_ts", DAY).alias("day"),
    )


def _select_join_side(messages: DataFrame, side: str) -> DataFrame:
    """Filter messages to one side and prefix every column except `post_id` with its name."""
    renames = {name: f"{side}_{name}" for name in messages.columns if name != "post_id"}
    return messages.filter(F.col("side") == side).withColumnsRenamed(renames)
