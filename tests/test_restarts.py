"""Tests that streaming jobs match their SQL regardless of batch boundaries, restarts and retries.

Every batch resumes from the checkpoint, and two batches run twice: the job crashes after all
its writes complete but before Spark commits the batch.
"""

from dataclasses import dataclass, field
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.operators.boards import explode_leaderboards
from postpulse.operators.markers import read_markers
from postpulse.plans import catalog
from postpulse.sources import stores
from postpulse.sources.replay import await_all
from postpulse.sources.stores import AppendLog, StateTable
from postpulse.sources.tables import read_table
from postpulse.sources.topics import FileTopics, RecordedTopics
from postpulse.streaming import (
    boards,
    cell_mood,
    deliveries,
    enrichment,
    serving,
    token_history,
    topic_match,
)
from postpulse.streaming.application import Application
from postpulse.streaming.runner import Runner
from tests.comparison import assert_matches_sql
from tests.streams import replay_batches

NUM_BATCHES = 4
CRASHING_BATCH_IDS = (0, 2)
CRASH_MESSAGE = "made-up crash"


@dataclass(frozen=True)
class CrashingRunner(Runner):
    crashed: set = field(default_factory=set)

    def start(self, job, stream, process):
        def process_then_crash(batch_df, batch_id):
            process(batch_df, batch_id)
            if batch_id in CRASHING_BATCH_IDS and (job, batch_id) not in self.crashed:
                self.crashed.add((job, batch_id))
                raise RuntimeError(CRASH_MESSAGE)

        return super().start(job, stream, process_then_crash)


@pytest.fixture
def runner(folder, monkeypatch):
    monkeypatch.setattr(stores, "GATHER_SPANS", (2,))
    return CrashingRunner(folder / "workspace", refresh=None)


@pytest.fixture
def play(spark, odd_dir, runner):
    """Replay a table through a job, sorted or shuffled. Equal timestamps may span batches."""

    def replay_table(table_name, start_job, order_by=None):
        def run_with_restarts(stream):
            while True:
                try:
                    return await_all(start_job(stream))
                except StreamingQueryException as error:
                    if CRASH_MESSAGE not in str(error):
                        raise

        df = read_table(spark, odd_dir, table_name)
        order_by = order_by or [F.xxhash64(df.columns[0])]
        replay_batches(
            df,
            F.ntile(NUM_BATCHES).over(Window.orderBy(*order_by)),
            run_with_restarts,
            runner.inbox,
        )
        assert runner.crashed

    return replay_table


@pytest.fixture
def expect(odd_dir):
    return lambda job_name, result_df: assert_matches_sql(
        result_df, catalog.get_equivalent_sql(job_name), odd_dir
    )


def subscribe_to_topic(messages_df, topic="posts_all"):
    return RecordedTopics(messages_df).subscribe(topic)


def test_application_end_to_end(play, expect, runner, folder, scorer):
    def create_application():
        return Application(runner, FileTopics(folder / "topics"), scorer)

    play("feed_lines", lambda stream: create_application().run(stream))
    assert len(runner.crashed) == 7 * len(CRASHING_BATCH_IDS)
    expect("feed_to_live_map", create_application().map_layers.read())
    expect("feed_to_dashboard", create_application().dashboard())


def test_event_time_leaderboards(play, expect, runner, folder):
    store = boards.BoardStore(folder / "boards")
    play(
        "topic_messages",
        lambda stream: boards.start_leaderboards(
            runner, subscribe_to_topic(stream), store, time="event"
        ),
    )
    expect("stream_event_time_boards", explode_leaderboards(store.current()))


def test_enriched_posts(play, expect, runner, folder, scorer):
    enriched_log = enrichment.create_enriched_log(folder / "enriched")
    start_job = partial(
        enrichment.start_place_posts, runner, scorer=scorer, output=enriched_log
    )
    play("topic_messages", lambda stream: start_job(subscribe_to_topic(stream)))
    expect("place_posts_live", enriched_log.read())


def test_pushed_leaderboards(play, expect, runner, folder):
    store = boards.create_pushed_leaderboard_store(folder / "boards")
    play("board_pushes", partial(boards.start_push_intake, runner, store=store))
    stored_df = explode_leaderboards(store.read()).select(
        "kind", "rank", "token", "n", "push_id", "received_at"
    )
    expect("board_store_upsert", stored_df)
    rejects_pdf = runner.rejects(boards.PUSHES_JOB).read().toPandas()
    assert set(rejects_pdf["reject_reason"]) == {
        "unknown_endpoint",
        "missing_list",
        "unequal_lists",
    }
    assert rejects_pdf["msg_id"].is_unique


def test_hourly_counts(play, expect, runner, folder):
    counts = token_history.HourlyCounts(folder / "counts")
    play("posts", partial(counts.start, runner))
    expect("token_counts_upsert", counts.read())


def test_recent_feed(play, expect, runner, folder, scorer):
    feed = serving.RecentFeed(folder / "recent")
    emitted_counts = []

    def record_count(window_df, batch_id):
        emitted_counts.append(window_df.count())

    play("posts", lambda stream: feed.start(runner, stream, scorer, record_count))
    assert expect("recent_sentiment", feed.read()) == emitted_counts[-1] > 0


def test_hashtag_sessions(play, expect, runner, folder):
    sessions = token_history.HashtagSessions(folder / "waves")
    play("posts", partial(sessions.start, runner))
    expect("stream_hashtag_waves", sessions.read())


def test_redelivery_filter(play, expect, runner, folder):
    deduplicated_log = deliveries.create_deduplicated_log(folder / "passed")
    start_job = partial(
        deliveries.start_redelivery_filter, runner, output=deduplicated_log
    )
    play("posts", start_job, ["received_at"])
    expect("stream_drop_redeliveries", deduplicated_log.read())


def test_late_posts_report(play, expect, runner, folder):
    late_posts_log = deliveries.create_late_posts_log(folder / "late")
    play(
        "posts",
        partial(deliveries.start_late_report, runner, output=late_posts_log),
        ["received_at"],
    )
    expect("stream_late_posts", late_posts_log.read())


def test_cell_sentiment_windows(play, expect, runner, folder):
    windows = cell_mood.CellSentimentWindows(folder / "windows")
    play("map_messages", lambda stream: windows.start(runner, read_markers(stream)))
    expect("stream_area_mood", windows.read())


def test_sentiment_alerts(play, expect, runner, folder, monkeypatch, many_partitions):
    monkeypatch.setattr(cell_mood, "ROWS_PER_STRETCH", 7)
    alerts = cell_mood.SentimentAlerts(folder / "alerts")
    play(
        "map_messages",
        lambda stream: alerts.start(runner, read_markers(stream)),
        ["msg_ts", "msg_id"],
    )
    expect("stream_mood_alerts", alerts.read())


def test_topic_interval_join(play, expect, runner, folder, monkeypatch):
    monkeypatch.setattr(topic_match, "MESSAGES_PER_SALT", 1)
    interval_join = topic_match.TopicIntervalJoin(folder / "matches")
    play(
        "topic_messages",
        lambda stream: interval_join.start(
            runner, subscribe_to_topic(stream), subscribe_to_topic(stream, "posts_geo")
        ),
    )
    assert interval_join.read().select("status").distinct().count() == 3
    expect("stream_topic_match", interval_join.read())


@pytest.mark.parametrize("store_type", [AppendLog, partial(StateTable, grace=0)])
def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, folder, store_type):
    spark.range(2, numPartitions=2).write.parquet((folder / "input").path)
    reader = spark.readStream.schema("id BIGINT").option("maxFilesPerTrigger", 1)
    store = store_type(folder / "ids", "id BIGINT")
    runner = Runner(folder, refresh=None)
    write_batch = store.append if store_type is AppendLog else store.overwrite

    def run_job(job):
        stream = reader.parquet((folder / "input").path)
        await_all(
            runner.start(
                job, stream, lambda batch_df, batch_id: write_batch(batch_id, batch_df)
            )
        )

    run_job("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_job("second")
