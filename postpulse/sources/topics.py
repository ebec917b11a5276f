"""Message topics backed by Kafka or Parquet folders.

With any transport, subscribers receive `topic`, `msg_id`, `msg_value` (bytes) and `msg_ts`, and
publishers provide `msg_value` and `msg_ts`. Messages have no keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.settings import STARTING_POSITIONS, require_choice
from postpulse.sources.folders import Folder
from postpulse.sources.stores import AppendLog

MAX_FETCH_BYTES = 15 * 2**20

_PUBLISHED_SCHEMA = "msg_value BINARY, msg_ts TIMESTAMP"
_OFFSET_BITS = 48


class TopicSource(Protocol):
    """Interface for subscribing to topics."""

    def subscribe(
        self, topic: str, starting: str = "earliest", group: str = "main"
    ) -> DataFrame:
        """Read the topic as a stream. A new consumer `group` begins at `starting`."""


class TopicSink(Protocol):
    """Interface for publishing to topics."""

    def publish(self, topic: str, batch_id: int, messages: DataFrame) -> None:
        """Publish a batch of messages to the topic."""


class TopicTransport(TopicSource, TopicSink, Protocol):
    """Interface for both reading from and publishing to topics."""

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in the topic."""


@dataclass(frozen=True)
class FileTopics:
    """Folder-backed topics. Publishing is idempotent per batch; each topic has one publisher."""

    root: Folder

    def publish(self, topic: str, batch_id: int, messages: DataFrame) -> None:
        """Publish a batch of messages to the topic."""
        records = messages.select(F.col("msg_value").cast("binary"), "msg_ts")
        self._log(topic).append(batch_id, records)

    def subscribe(
        self, topic: str, starting: str = "earliest", group: str = "main"
    ) -> DataFrame:
        """Read the topic as a stream. A new consumer `group` begins at `starting`."""
        require_choice("starting", starting, STARTING_POSITIONS)
        stream_df = self._log(topic).follow()
        if starting == "latest":
            stream_df = stream_df.filter(
                F.col("batch") > self._joined_after(topic, group)
            )
        return self._as_messages(topic, stream_df)

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in the topic."""
        path = (self.root / topic).create().path
        return self._as_messages(
            topic, self.root.spark.read.schema(_PUBLISHED_SCHEMA).parquet(path)
        )

    def _log(self, topic: str) -> AppendLog:
        return AppendLog(self.root / topic, _PUBLISHED_SCHEMA)

    def _joined_after(self, topic: str, group: str) -> int:
        """Return the latest batch ID as of the group's first subscription.

        The ID is persisted so that a restart does not skip batches published since then.
        """
        groups_folder = self.root / topic / "_groups"
        if not (groups_folder / group).exists():
            groups_folder.write_text(
                group, str(max(self._log(topic).batch_ids(), default=-1))
            )
        return int(groups_folder.read_text(group))

    @staticmethod
    def _as_messages(topic: str, records: DataFrame) -> DataFrame:
        msg_id = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        return records.select(
            F.lit(topic).alias("topic"), msg_id.alias("msg_id"), "msg_value", "msg_ts"
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics using Spark's Kafka connector. A retried batch is published again.

    `options` are passed to both the reader and the writer, for example to configure security.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, topic: str, batch_id: int, messages: DataFrame) -> None:
        """Publish a batch of messages to the topic. The broker assigns their timestamps."""
        records = messages.select(F.col("msg_value").cast("binary").alias("value"))
        records.write.format("kafka").options(**self.writer_options(topic)).save()

    def subscribe(
        self, topic: str, starting: str = "earliest", group: str = "main"
    ) -> DataFrame:
        """Read the topic as a stream. A new consumer `group` begins at `starting`."""
        options = self.reader_options(topic, starting, group)
        return self.as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in the topic."""
        options = self.reader_options(topic, "earliest", "read")
        return self.as_messages(
            self.spark.read.format("kafka").options(**options).load()
        )

    def reader_options(self, topic: str, starting: str, group: str) -> dict[str, str]:
        """Return the Kafka connector options for a subscription."""
        require_choice("starting", starting, STARTING_POSITIONS)
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.max.partition.fetch.bytes": str(MAX_FETCH_BYTES),
            "subscribe": topic,
            "startingOffsets": starting,
            "groupIdPrefix": f"postpulse-{group}",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def writer_options(self, topic: str) -> dict[str, str]:
        """Return the Kafka connector options for publishing."""
        return {"kafka.bootstrap.servers": self.servers, "topic": topic, **self.options}

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving `msg_id` from the partition and offset."""
        msg_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
            "offset"
        )
        return records.select(
            "topic",
            msg_id.alias("msg_id"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_ts"),
        )


@dataclass(frozen=True)
class RecordedTopics:
    """Topics replayed from a stream of recorded messages with a `topic` column."""

    recording: DataFrame

    def subscribe(
        self, topic: str, starting: str = "earliest", group: str = "main"
    ) -> DataFrame:
        """Stream the recorded messages of a topic. Replay always starts from the beginning."""
        require_choice("starting", starting, ("earliest",))
        return self.recording.filter(F.col("topic") == topic).select(
            "topic", "msg_id", F.col("msg_value").cast("binary"), "msg_ts"
        )
