"""Tests for scratch space, batch stores and archives."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postpulse.archive import AreaArchive, FeedArchive, PostArchive
from postpulse.functions import clock
from postpulse.plans import catalog
from postpulse.sources import stores
from postpulse.sources.folders import CHECKPOINT_SETTING, scratch_folder, scratch_scope
from postpulse.sources.scratch import materialize
from postpulse.sources.stores import AppendLog, ExpiringTable, StateTable
from tests.rows import (
    CITY_POINT,
    DAY,
    create_arrow_table,
    at,
    create_df,
    to_feed_line,
    make_marker_message,
    make_post,
    values,
)

SCHEMA = "n BIGINT, key STRING"


def create_keyed_df(spark, n, *keys):
    return (
        spark.range(n, n + 1, 1, 1)
        .select("id", F.explode(F.lit(list(keys))))
        .toDF("n", "key")
    )


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_data(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    outer_df = materialize(session.range(3))
    with scratch_scope():
        materialize(session.range(3))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and outer_df.count() == 3


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_append_log_writes_are_idempotent_and_atomic(spark, folder):
    log = AppendLog(folder / "log", SCHEMA)
    assert values(log.read()) == []
    log.append(0, create_keyed_df(spark, 1, "a"), {"seen": 1})
    log.append(0, create_keyed_df(spark, 2, "a"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        log.append(1, spark.range(4).selectExpr("1 div (id - 3) AS n", "'b' AS key"))
    assert values(log.read()) == [(1, "a")] and log.note(0) == {"seen": 1}
    log.append(1, create_keyed_df(spark, 3, "b"))
    assert values(log.read(1)) == [(3, "b")]
    assert spark.read.parquet(log.folder.path).count() == 2


def test_state_table_overwrites_only_specified_keys(spark, folder):
    table = StateTable(folder, SCHEMA, ("key",))
    table.overwrite(0, create_keyed_df(spark, 0, "a", "b", "c"))
    table.append(1, create_keyed_df(spark, 1, "a", "d"), drop={"b"})
    table.overwrite_keys(2, create_keyed_df(spark, 2, "c"))
    table.overwrite_keys(2, create_keyed_df(spark, 9, "a"))
    reopened = StateTable(folder, SCHEMA, ("key",))
    assert values(reopened.read()) == [(0, "a"), (1, "a"), (1, "d"), (2, "c")]
    assert values(reopened.read({"d"})) == [(1, "d")]
    assert reopened.newest_keys() == {"c"}


def test_state_table_deletes_only_its_own_superseded_partitions(spark, folder):
    StateTable(folder, SCHEMA, ("key",)).overwrite(0, create_keyed_df(spark, 0, "a"))
    (folder / "_staged-before-a-crash").create()
    table = StateTable(folder, SCHEMA, ("key",), grace=1)
    table.overwrite_keys(1, create_keyed_df(spark, 1, "a", "kept"))
    assert table.batch_ids() == [0, 1]
    for batch_id in (2, 3, 4):
        table.overwrite_keys(batch_id, create_keyed_df(spark, batch_id, "a"))
    assert folder.children() == ["_replaced", "batch=1", "batch=3", "batch=4"]
    assert (folder / "batch=1").partition_values("key") == ["kept"]
    assert values(table.read()) == [(1, "kept"), (4, "a")]
    assert len(list(Path(folder.path).glob("_replaced/*/key=a/*.parquet"))) == 1


def test_append_compacts_small_batches_without_data_loss(spark, folder, monkeypatch):
    monkeypatch.setattr(stores, "GATHER_SPANS", (3, 9))
    table = StateTable(folder, SCHEMA, ("key",))
    file_counts = []
    for batch_id in range(11):
        table.append(
            batch_id,
            create_keyed_df(spark, batch_id, "a"),
            merge=lambda df: df.coalesce(1),
        )
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert values(table.read()) == [(n, "a") for n in range(11)]


@pytest.mark.parametrize(
    "name",
    [
        "token_counts_upsert",
        "stream_area_mood",
        "stream_hashtag_waves",
        "post_archive_merge",
    ],
)
def test_single_row_batch_writes_one_row_without_rewriting_files(spark, tmp_path, name):
    workspace = tmp_path / "workspace"
    file_snapshots = []
    for load_id, num_rows in enumerate((200, 1)):
        posts = [make_post(n, f"#tag{n}", n) for n in range(num_rows)]
        markers = [
            make_marker_message(n + 1000 * load_id, 0.5, n, [n / 100, 51.5])
            for n in range(num_rows)
        ]
        for table, rows in (("posts", posts), ("map_messages", markers)):
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(table, rows),
                tmp_path / f"{table}.parquet/{load_id}.parquet",
            )
        catalog.get_jobs()[name](spark, str(tmp_path), workspace=str(workspace))
        file_snapshots.append(set(workspace.rglob("*.parquet")))
    assert file_snapshots[0] < file_snapshots[1]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in file_snapshots[1] - file_snapshots[0]
        )
        == 1
    )


def test_expiring_table_evicts_old_rows_and_bounds_storage(spark, folder, monkeypatch):
    monkeypatch.setattr(stores, "GATHER_SPANS", (3, 9))
    table = ExpiringTable(folder, "time TIMESTAMP", "time", timedelta(seconds=16))
    seconds = [0, 1, 2, 3, 10, 17, 18, 100, 101, 102, 103]
    for batch_id, second in enumerate(seconds):
        batch_df = spark.range(1).select(F.lit(at(second)).alias("time"))
        table.add(batch_id, batch_df, clock.to_micros(at(second)))
        assert values(table.read()) == [
            (s,) for s in seconds if second - 16 <= s <= second
        ]
    assert len(list(Path(folder.path).iterdir())) == 4


def test_backfill_overwrites_only_its_own_load(spark, folder):
    # The malformed line is synthetic test data.
    lines = [
        to_feed_line(
            make_post(1, "é", ts=-1, received=5, point=CITY_POINT, full_text="été")
        )
    ]
    lines.append((2, at(5), '{"cut'))
    FeedArchive(folder).backfill(
        "2024-03", create_df(spark, "feed_lines", [*lines, (9, at(0), "")])
    )
    FeedArchive(folder).backfill(
        "late", create_df(spark, "feed_lines", [to_feed_line(make_post(3, "x", ts=-1))])
    )
    archive = FeedArchive(folder)
    archive.backfill("2024-03", create_df(spark, "feed_lines", lines))
    columns = ("post_id", "text", "full_text", "coordinates.coordinates", "utc_day")
    assert values(archive.posts(), *columns) == [
        (1, "é", "été", CITY_POINT, date(2024, 3, 8)),
        (3, "x", None, None, date(2024, 3, 8)),
    ]
    assert values(archive.quarantine()) == [
        (2, 5, '{"cut', "malformed", date(2024, 3, 9))
    ]
    assert values(spark.read.parquet(folder.path), "line_id") == [(1,), (2,), (3,)]
    with pytest.raises(ValueError):
        archive.backfill("../elsewhere", create_df(spark, "feed_lines", lines))


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_archive_merge_is_order_independent_and_idempotent(spark, folder, order):
    loads = {
        "a": [
            make_post(1, None, 0, 1),
            make_post(1, None, 0, 1),
            make_post(2, "stays", 5),
        ],
        "b": [make_post(1, "edited", DAY, DAY + 1), make_post(3, "late", 7, DAY + 2)],
        "c": [make_post(3, "late", 7, 2 * DAY)],
    }
    for load_id in order:
        PostArchive(folder).merge(load_id, create_df(spark, "posts", loads[load_id]))
    assert values(PostArchive(folder).read().drop("screen_name", "lang")) == [
        (1, date(2024, 3, 9), 0, None, 1, DAY + 1, 3),
        (2, date(2024, 3, 9), 5, "stays", 5, 5, 1),
        (3, date(2024, 3, 9), 7, "late", DAY + 2, 2 * DAY, 2),
    ]


def test_area_archive_prunes_partitions_and_reports_invalid_areas(
    spark, folder, caplog
):
    areas = [
        (1, "city", -1.0, 51.0, 1.0, 52.0, None),
        (-2, "world", -180.0, -90.0, 180.0, 90.0, ["en"]),
        (3, "swapped", 1.0, 51.0, -1.0, 52.0, None),
        (4, "open", -1.0, None, 1.0, 52.0, None),
    ]
    posts = [make_post(1, point=CITY_POINT), make_post(2, point=[9.0, 9.0])]
    archive = AreaArchive(folder)
    archive.route(create_df(spark, "posts", posts), create_df(spark, "areas", areas))
    assert values(archive.read(), "area_id", "post_id") == [(-2, 1), (-2, 2), (1, 1)]
    assert all("area_id=1/" in path for path in archive.read(1).inputFiles())
    invalid_areas = values(archive.unusable(), "area_id", "fault")
    assert invalid_areas == [(3, "swapped_sides"), (4, "missing_side")]
    assert "2 areas have an unusable box" in caplog.text
