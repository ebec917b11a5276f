"""Streaming hashtag and mention jobs: live leaderboards, hourly counts and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.boards import to_json_payloads, explode_leaderboards
from postpulse.plans import inputs
from postpulse.settings import HASHTAG, KINDS, MENTION
from postpulse.sources.receivers import Receiver, log_receiver
from postpulse.sources.replay import await_all
from postpulse.sources.tables import stream_table
from postpulse.streaming.boards import BoardStore, start_leaderboards
from postpulse.streaming.runner import Runner
from postpulse.streaming.token_history import HashtagSessions, HourlyCounts


def trending_hashtags_live(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    receiver: Receiver = log_receiver,
) -> DataFrame:
    """Update the 24-hour hashtag leaderboard from the all-posts topic and push to `receiver`."""
    store = _run_leaderboards(spark, data_dir, workspace, receiver, (HASHTAG,))
    return explode_leaderboards(store.current()).drop("kind")


def influencers_live(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    receiver: Receiver = log_receiver,
) -> DataFrame:
    """Update the 24-hour mention leaderboard from the all-posts topic and push to `receiver`."""
    store = _run_leaderboards(spark, data_dir, workspace, receiver, (MENTION,))
    return explode_leaderboards(store.current()).drop("kind")


def stream_event_time_boards(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    receiver: Receiver = log_receiver,
) -> DataFrame:
    """Update both live leaderboards by event time, so late posts count in the correct window."""
    return explode_leaderboards(
        _run_leaderboards(spark, data_dir, workspace, receiver, time="event").current()
    )


def leaderboard_read(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the JSON payloads that a dashboard reads from the live leaderboard store."""
    return to_json_payloads(_run_leaderboards(spark, data_dir, workspace, None).read())


def _run_leaderboards(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    receiver: Receiver | None,
    kinds: tuple[str, ...] = KINDS,
    time: str = "arrival",
) -> BoardStore:
    runner = Runner.catching_up(spark, workspace)
    store = BoardStore(runner.workspace / "boards")
    messages = inputs.recorded_post_topics(spark, data_dir).subscribe(
        inputs.TOPICS.all_posts
    )
    await_all(
        start_leaderboards(
            runner, messages, store, kinds=kinds, time=time, receiver=receiver
        )
    )
    return store


def token_counts_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert hourly token counts, so past leaderboards can be built without rescanning posts."""
    runner = Runner.catching_up(spark, workspace)
    counts = HourlyCounts(runner.workspace / "counts")
    await_all(counts.start(runner, stream_table(spark, data_dir, "posts")))
    return counts.read()


def stream_hashtag_waves(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sessionize each hashtag's usage to show when bursts of activity start and end."""
    runner = Runner.catching_up(spark, workspace)
    sessions = HashtagSessions(runner.workspace / "waves")
    await_all(sessions.start(runner, stream_table(spark, data_dir, "posts")))
    return sessions.read()
