"""Persisted token history: hourly counts and hashtag sessions.

Each batch stores only partial aggregates of its own posts, which are merged on read. The cost of
a batch is therefore independent of the history size, and batches may arrive in any order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import clock
from postpulse.operators.posts import explode_tokens
from postpulse.settings import DAY, HASHTAG, HOUR
from postpulse.sources.folders import Folder
from postpulse.sources.stores import StateTable
from postpulse.streaming.runner import Runner

COUNTS_JOB = "hourly-counts"
WAVES_JOB = "waves"


class HourlyCounts:
    """A table of occurrence counts per hour and token, partitioned by day."""

    _KEY = ("utc_day", "hour_start", "kind", "token")

    def __init__(self, folder: Folder) -> None:
        schema = (
            "hour_start TIMESTAMP, kind STRING, token STRING, n BIGINT, utc_day DATE"
        )
        self._table = StateTable(folder, schema, ("utc_day",))

    def start(self, runner: Runner, posts: DataFrame) -> StreamingQuery:
        """Start counting tokens by event-time hour, with no limit on lateness."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            hour_start = clock.period_start("ts", HOUR).alias("hour_start")
            tokens = explode_tokens(
                batch_df, clock.utc_day("ts").alias("utc_day"), hour_start
            )
            self._table.append(
                batch_id, tokens.withColumn("n", F.lit(1)), merge=self._summed
            )

        return runner.start(COUNTS_JOB, posts.select("ts", "text"), append_batch)

    def read(self) -> DataFrame:
        """Return the merged counts: `hour_start`, `kind`, `token` and `n`."""
        return self._summed(self._table.read()).drop("utc_day")

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._KEY).agg(F.sum("n").alias("n"))


class HashtagSessions:
    """Groups each hashtag's occurrences into sessions separated by more than `gap` of inactivity.

    A post counts if it arrives within `allowed_lateness` of its event time. A time bucket of
    length `gap` cannot contain a session boundary, so each bucket is stored as a partial session.
    This limits skew: even for the busiest hashtag, a task sorts only one row per bucket.
    """

    def __init__(
        self,
        folder: Folder,
        gap: timedelta = timedelta(minutes=30),
        allowed_lateness: timedelta = DAY,
    ) -> None:
        self._gap = gap
        self._patience = allowed_lateness
        schema = "token STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, n BIGINT, utc_day DATE"
        self._table = StateTable(folder, schema, ("utc_day",))

    def start(self, runner: Runner, posts: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of posts into partial sessions."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            bounds = (F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))
            hashtags = explode_tokens(
                batch_df,
                *bounds,
                clock.utc_day("ts").alias("utc_day"),
                kinds=(HASHTAG,),
            )
            self._table.append(
                batch_id, hashtags.withColumn("n", F.lit(1)), merge=self._pieces
            )

        on_time_posts = posts.filter(
            F.col("received_at") <= clock.shift_timestamp("ts", self._patience)
        )
        return runner.start(WAVES_JOB, on_time_posts.select("ts", "text"), append_batch)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones: `token`, `first_ts`, `last_ts` and `n`."""
        window = Window.partitionBy("token").orderBy("first_ts")
        is_new_session = F.col("first_ts") > clock.shift_timestamp(
            F.lag("last_ts").over(window), self._gap
        )
        flagged = self._pieces(self._table.read()).withColumn("starts", is_new_session)
        with_session_ids = flagged.withColumn("wave", F.count_if("starts").over(window))
        return self._fused(with_session_ids, F.col("wave"))

    def _pieces(self, occurrences: DataFrame) -> DataFrame:
        partial_sessions = self._fused(
            occurrences, clock.period_index("first_ts", self._gap)
        )
        return partial_sessions.withColumn("utc_day", clock.utc_day("first_ts"))

    @staticmethod
    def _fused(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
        merged = partial_sessions.groupBy("token", group_key.alias("group")).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n"),
        )
        return merged.drop("group")
