"""Tests for streaming job outputs, both per micro-batch and with jobs running concurrently."""

import json
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from postpulse.operators.boards import to_json_payloads
from postpulse.session import overridden
from postpulse.settings import BoardSpec, Box, Settings, TopicNames
from postpulse.sources.feed import stream_feed_files
from postpulse.sources.topics import FileTopics
from postpulse.streaming import collector, token_window
from postpulse.streaming.application import Application
from postpulse.streaming.boards import LEADERBOARDS_JOB, BoardStore, start_leaderboards
from postpulse.streaming.enrichment import SENTIMENT_JOB
from postpulse.streaming.runner import Runner
from postpulse.streaming.serving import RECENT_JOB
from postpulse.streaming.token_window import TokenWindow
from tests.rows import (
    CITY_POINT,
    DAY,
    HOUR,
    at,
    create_df,
    to_feed_line,
    to_topic_message,
    to_json_payload,
    make_post,
    values,
)
from tests.streams import replay_batches


def test_leaderboards_update_expire_and_keep_last_result_on_empty_window(
    spark, folder, runner
):
    batches = [
        [(0, "#a #a"), (1, "#b")],
        [(2, "#b")],
        [(DAY - 1, "#c")],
        [(DAY, "#c")],
        [(1, "#a"), (500, "#d")],
        [(200_000, "no tags")],
    ]
    messages = [
        to_topic_message(make_post(batch_id, text, ts, received=300_000))
        for batch_id, batch in enumerate(batches)
        for ts, text in batch
    ]
    store, pushes = BoardStore(folder / "boards"), []

    def record_push(endpoint, fields):
        assert endpoint == "update_trending"
        pushes.append(
            list(zip(json.loads(fields["label"]), json.loads(fields["count"])))
        )

    replay_batches(
        create_df(spark, "topic_messages", messages),
        F.col("msg_id"),
        lambda stream: start_leaderboards(
            runner, stream, store, time="event", receiver=record_push
        ),
        runner.inbox,
    )
    assert pushes == [
        [("#a", 2), ("#b", 1)],
        [("#a", 2), ("#b", 2)],
        [("#a", 2), ("#b", 2), ("#c", 1)],
        [("#c", 2), ("#b", 1)],
        [("#c", 2), ("#b", 1), ("#d", 1)],
    ]
    assert values(store.current()) == []
    assert values(store.read(), "window_end") == [(DAY + 2,)]
    assert values(to_json_payloads(store.read())) == [
        ("hashtag", '{"Label":["#c","#b","#d"],"Count":[2,1,1]}'),
        ("mention", '{"Label":[],"Count":[]}'),
    ]


def overtaken(tick, random):
    """Generate hashtags where the top two expire and are replaced by two untracked ones."""
    tags = ["#a"] * 9 + ["#b"] * 7 if tick < 5 else ["#z"] * 6 + ["#y"] * 6
    return tags + [f"#{random.randrange(9)}" for _ in range(4)]


def level(tick, random):
    """Generate mostly unique hashtags, so ranking depends on the tie-break by name."""
    return [f"#{random.randrange(400)}" for _ in range(8)]


@pytest.mark.parametrize("tags_of", [overtaken, level])
def test_leaderboards_stay_exact_with_few_full_recounts(
    spark, folder, monkeypatch, tags_of
):
    monkeypatch.setattr(token_window, "LEADERS_PER_PLACE", 2)
    original_recount = TokenWindow._recounted
    recount_calls = []
    monkeypatch.setattr(
        TokenWindow,
        "_recounted",
        lambda *args: recount_calls.append(1) or original_recount(*args),
    )
    rng = Random(5)
    tags_by_tick = []
    spec = BoardSpec(timedelta(seconds=12), size=2)
    for tick in range(14):
        tags_by_tick.append(tags_of(tick, rng))
        window = TokenWindow(folder, spec)
        window.advance(
            tick,
            create_df(
                spark, "posts", [make_post(0, " ".join(tags_by_tick[-1]), 2 * tick)]
            ),
            "ts",
        )
        counts = Counter(tag for tags in tags_by_tick[-6:] for tag in tags)
        expected = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:2]
        assert window.boards() == {"hashtag": expected}
    assert len(recount_calls) <= 4


def test_feed_files_populate_all_live_map_outputs(
    spark, runner, folder, tmp_path, scorer
):
    (tmp_path / "feed").mkdir()
    last_hour_polarities = []
    application = Application(
        runner,
        FileTopics(folder / "topics"),
        scorer,
        Settings(scored_text="whole"),
        on_last_hour=lambda window_df, _: last_hour_polarities.append(
            values(window_df, "polarity")
        ),
    )
    for text_by_mtime in (
        {9 * DAY: "good", 9 * DAY - HOUR + 2: "bad"},
        {8 * DAY + 2: "okay", 0: ""},
    ):
        for seconds, full_text in text_by_mtime.items():
            file = tmp_path / "feed" / f"{seconds}.txt"
            file.write_text(
                to_json_payload(
                    make_post(1, "awful", point=CITY_POINT, full_text=full_text)
                )
            )
            os.utime(file, (at(seconds).timestamp(),) * 2)
        application.run(stream_feed_files(spark, str(tmp_path / "feed")))

    frames = values(application.frames.read(), "msg_ts", "frame")
    assert (
        len(frames) == 4
        and frames[-1][1] == "data:([-0.1276, 51.5072], (0.6, 'positive'))\n\n"
    )
    assert values(application.map_layers.read()) == [
        ("all", -13, 5150, 9 * DAY + 2, 4, 0.025, 0, 1, 2, 1, 0),
        ("day", -13, 5150, 9 * DAY + 2, 3, 0.1 / 3, 0, 1, 1, 1, 0),
        ("hour", -13, 5150, 9 * DAY + 2, 2, 0.0, 0, 1, 0, 1, 0),
    ]
    assert last_hour_polarities == [[(-0.6,), (0.6,)]] * 2


def test_all_stages_apply_settings_and_report_rejects_and_previews(
    spark, folder, scorer
):
    # The malformed line and the post without an author are synthetic test data.
    paris_fields = {"point": [2.35, 48.85], "lang": "fr"}
    ring = [[2.2, 48.8], [2.2, 48.9], [2.4, 48.9], [2.4, 48.8]]
    lines = [
        *(
            to_feed_line(make_post(n, "good #a #a #b", **paris_fields))
            for n in range(12)
        ),
        to_feed_line(make_post(20, "#city", point=CITY_POINT)),
        to_feed_line(make_post(21, "#nobody", author=None, **paris_fields)),
        to_feed_line(make_post(22, "#a", point=[], ring=ring, lang="fr")),
        (23, at(0), '{"id": 23, "te'),
        (24, at(0), " "),
    ]
    preview_counts = {}
    runner = Runner(
        folder, None, lambda job, _, df: preview_counts.update({job: df.count()})
    )
    topic_names = TopicNames("tous", "points", "humeur")
    settings = Settings(
        Box(2, 48, 3, 49), ("fr",), topic_names, BoardSpec(size=1), wire_format="json"
    )
    application = Application(runner, FileTopics(folder / "topics"), scorer, settings)
    replay_batches(
        create_df(spark, "feed_lines", lines), F.lit(0), application.run, runner.inbox
    )

    assert values(application.dashboard()) == [
        ("map", "positive", None, 12, "#68dea3"),
        ("trending", "#a", 1, 25, None),
    ]
    assert (
        json.loads(application.topics.read("humeur").first()["msg_value"])["polarity"]
        == 0.6
    )
    assert preview_counts == {LEADERBOARDS_JOB: 1, SENTIMENT_JOB: 10, RECENT_JOB: 10}
    collector_rejects_df = runner.rejects(collector.JOB).read()
    assert values(collector_rejects_df, "msg_value", "reject_reason") == [
        (b'{"id": 23, "te', "malformed")
    ]
    sentiment_rejects_df = runner.rejects(SENTIMENT_JOB).read()
    assert values(sentiment_rejects_df, "reject_reason") == [
        ("missing_field",),
        ("no_point",),
    ]


def test_live_leaderboard_expires_while_feed_is_idle(spark, folder, tmp_path, scorer):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    pushes = []
    second = timedelta(seconds=1)
    application = Application(
        Runner(folder / "workspace", second),
        FileTopics(folder / "topics"),
        scorer,
        Settings(board=BoardSpec(25 * second, second)),
        lambda endpoint, fields: pushes.append(fields),
    )

    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert not app_future.done() or app_future.result()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        app_future = pool.submit(
            application.run, stream_feed_files(spark, str(feed_dir))
        )
        try:
            wait_for(
                lambda: len(spark.streams.active) == 7
                and application.boards.batch_ids()
            )
            (tmp_path / "new.txt").write_text(
                to_json_payload(make_post(1, "good #a", point=CITY_POINT))
            )
            (tmp_path / "new.txt").rename(feed_dir / "new.txt")
            wait_for(lambda: len(pushes) > 1 and not application.boards.newest_keys())
        finally:
            for query in spark.streams.active:
                query.stop()
    assert all(fields == {"label": '["#a"]', "count": "[1]"} for fields in pushes)
    assert values(application.markers.read(), "caption") == [("Positive, 0.6",)]


def test_local_stream_uses_one_shuffle_partition_per_core_and_preserves_session_conf(
    spark, runner
):
    conf_key = "spark.sql.shuffle.partitions"
    partition_counts = []
    rate_stream = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)

    def record_shuffle_partitions(batch_df, batch_id):
        partition_counts.append(int(batch_df.sparkSession.conf.get(conf_key)))

    with overridden(spark, {conf_key: "200"}):
        original_conf = spark.conf.getAll
        runner.start("job", rate_stream, record_shuffle_partitions).awaitTermination()
        assert spark.conf.getAll == original_conf
    assert partition_counts == [spark.sparkContext.defaultParallelism]
