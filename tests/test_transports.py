"""Tests for topics, feed files and the dashboard receiver. All hostnames are placeholders."""

import io
import urllib.parse
import urllib.request

import pytest
from pyspark.sql import functions as F

from postpulse.operators.decoding import MALFORMED, decode_messages
from postpulse.session import overridden
from postpulse.sources.feed import read_feed_files, stream_feed_files
from postpulse.sources.receivers import http_receiver, push_board
from postpulse.sources.replay import await_all
from postpulse.sources.topics import FileTopics, KafkaTopics
from postpulse.streaming.serving import create_frame_log, start_relay
from tests.rows import START, create_df, to_json_payload, make_post, values


def create_message_df(spark, text):
    return spark.range(1).select(
        F.lit(text).alias("msg_value"), F.lit(START).alias("msg_ts")
    )


def test_file_topic_delivers_retried_batch_exactly_once(spark, folder, runner):
    topics = FileTopics(folder / "topics")
    frame_log = create_frame_log(folder / "frames")
    await_all(start_relay(runner, topics, "news", frame_log))
    for batch_id in (0, 0, 1):
        topics.publish("news", batch_id, create_message_df(spark, "é\r\n"))
        await_all(start_relay(runner, topics, "news", frame_log))
    assert (
        values(frame_log.read(), "topic", "frame") == [("news", "data:é\r\n\n\n")] * 2
    )
    ids = values(frame_log.read(), "msg_id")
    assert ids == values(topics.read("news"), "msg_id") and len(set(ids)) == 2


def test_latest_starting_offset_skips_only_messages_before_first_start(
    spark, folder, runner
):
    topics = FileTopics(folder / "topics")
    consumed = []
    for batch_id, text in enumerate(["before", "while stopped", "while stopped again"]):
        topics.publish("news", batch_id, create_message_df(spark, text))
        stream = topics.subscribe("news", "latest").select(
            F.col("msg_value").cast("string")
        )
        await_all(
            runner.start(
                "reader", stream, lambda batch_df, _: consumed.extend(values(batch_df))
            )
        )
    assert consumed == [("while stopped",), ("while stopped again",)]


def test_kafka_options_and_record_conversion(spark):
    topics = KafkaTopics(
        spark, "broker.example:9092", {"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topics.writer_options("sentiment") == {
        "topic": "sentiment",
        **common_options,
    }
    assert topics.reader_options("posts_all", "latest", "boards") == {
        "subscribe": "posts_all",
        "startingOffsets": "latest",
        "groupIdPrefix": "postpulse-boards",
        "kafka.max.partition.fetch.bytes": "15728640",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **common_options,
    }
    records_df = spark.createDataFrame(
        [("t", 0, 7, b"a", START), ("t", 1, 7, None, START)],
        "topic STRING, partition INT, offset BIGINT, value BINARY, timestamp TIMESTAMP",
    )
    assert values(topics.as_messages(records_df)) == [
        ("t", 7, b"a", 0),
        ("t", 2**48 + 7, None, 0),
    ]


def test_read_feed_files_preserves_blank_and_duplicate_lines(spark, tmp_path):
    (tmp_path / "feed.txt").write_bytes('{"text":"é"}\r\n\r\n{"text":"é"}\n'.encode())
    lines_df = read_feed_files(spark, str(tmp_path))
    assert values(lines_df, "payload") == [("",), ('{"text":"é"}',), ('{"text":"é"}',)]


def test_duplicate_lines_get_unique_ids_in_batch_and_streaming_reads(
    spark, runner, tmp_path
):
    feed_dir, streamed_ids = tmp_path / "feed", []
    feed_dir.mkdir()
    for filename in "ab":
        (feed_dir / filename).write_text("same\n\n" * 50)
    conf = {"spark.sql.files.maxPartitionBytes": "128"}
    with overridden(
        spark, conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        ids = values(read_feed_files(spark, str(feed_dir)), "line_id")
        stream = stream_feed_files(spark, str(feed_dir)).select("line_id")
        await_all(
            runner.start(
                "ids", stream, lambda batch_df, _: streamed_ids.extend(values(batch_df))
            )
        )
    assert len(set(ids)) == 200 and sorted(streamed_ids) == ids


def test_payload_with_injected_end_sentinel_is_rejected(spark):
    # The trailing strings are synthetic test data.
    suffixes = [
        "",
        ',{"_end":true}] junk',
        ',{"_end":0}] junk',
        ',{"_last":true}] junk',
    ]
    payloads = [
        (to_json_payload(make_post(1, "a")) + suffix).encode() for suffix in suffixes
    ]
    messages = [
        (n, "posts_all", None, payload, START) for n, payload in enumerate(payloads)
    ]
    decoded_df = decode_messages(create_df(spark, "topic_messages", messages))
    reasons = [reason for _, reason in values(decoded_df, "msg_id", "reject_reason")]
    assert reasons == [None, MALFORMED, MALFORMED, MALFORMED]


def test_leaderboard_is_posted_as_single_form_encoded_request(monkeypatch):
    sent_requests = []

    def record_request(url, body, timeout):
        sent_requests.append((url, dict(urllib.parse.parse_qsl(body.decode()))))
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", record_request)
    push_board(
        http_receiver("http://dashboard.example/"), "hashtag", ["#a&b", "#c"], [3, 1]
    )
    expected_fields = {"label": '["#a&b", "#c"]', "count": "[3, 1]"}
    assert sent_requests == [
        ("http://dashboard.example/update_trending", expected_fields)
    ]


@pytest.mark.parametrize("error", [ConnectionRefusedError, TimeoutError])
def test_unreachable_dashboard_does_not_fail_job(monkeypatch, caplog, error):
    def raise_error(*_):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    push_board(http_receiver("http://dashboard.example"), "mention", ["@a"], [1])
    assert "could not push" in caplog.text
