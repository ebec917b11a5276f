"""Test that incremental runs sharing a workspace match a single run on the full input."""

import inspect
import json
import os
import time
from functools import partial

import pyarrow.parquet as pq
import pytest

from postpulse.plans import catalog
from postpulse.sources import tables
from tests import odd_tables
from tests.comparison import assert_matches_sql
from tests.rows import DAY, create_arrow_table, make_marker_message, make_post, values

ARRIVAL_TIME_COLUMNS = {
    "posts": "received_at",
    "feed_lines": "received_at",
    "board_pushes": "received_at",
    "topic_messages": "msg_ts",
    "map_messages": "msg_ts",
}
# Jobs that require input in arrival order, mapped to their input table.
ORDER_SENSITIVE_JOBS = {
    "stream_drop_redeliveries": "posts",
    "stream_late_posts": "posts",
    "stream_mood_alerts": "map_messages",
}
DEFAULT_JOBS = (
    "token_counts_upsert",
    "bayes_feed_live",
    "post_archive_backfill",
    *ORDER_SENSITIVE_JOBS,
)
JOB_PARAMS = [
    pytest.param(name, marks=() if name in DEFAULT_JOBS else pytest.mark.exhaustive)
    for name, job in catalog.get_jobs().items()
    if "workspace" in inspect.signature(job).parameters and catalog.has_sql(name)
]


def append_input_half(data_dir, is_second_half, in_order=True):
    """Append half of each event table's rows as a new Parquet file.

    The second half's file is backdated to look 8 days older than the first. With `in_order`, the
    split falls between rows with the same arrival time. Otherwise the halves interleave across the
    week, and the second also holds all of the first day. Other tables are written in full with the
    first half.
    """
    for name, generated_rows in odd_tables.generate_tables(seed=2, size=300).items():
        rows = create_arrow_table(name, generated_rows).to_pylist()
        halves = rows, []
        if name in ARRIVAL_TIME_COLUMNS:
            rows.sort(
                key=lambda row: (
                    row[ARRIVAL_TIME_COLUMNS[name]],
                    next(iter(row.values())),
                )
            )
            arrival_times = [row[ARRIVAL_TIME_COLUMNS[name]] for row in rows]
            tie_indices = [
                i
                for i in range(1, len(rows))
                if arrival_times[i - 1] == arrival_times[i]
            ]
            split_index = min(tie_indices, key=lambda i: abs(i - len(rows) / 2))
            rows_per_day = len(rows) // 7
            interleaved = (
                rows[rows_per_day::2],
                rows[:rows_per_day] + rows[rows_per_day + 1 :: 2],
            )
            halves = (
                (rows[:split_index], rows[split_index:]) if in_order else interleaved
            )
        path = data_dir / f"{name}.parquet" / f"part-{int(is_second_half)}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(name, halves[is_second_half]), path)
        os.utime(path, (time.time() - is_second_half * 8 * DAY,) * 2)


def run_job_incrementally(spark, tmp_path, name, in_order):
    for is_second_half in (False, True):
        append_input_half(tmp_path / "tables", is_second_half, in_order)
        job = partial(catalog.get_jobs()[name], workspace=str(tmp_path / "workspace"))
        result_df = job(spark, str(tmp_path / "tables"))
    return result_df


@pytest.mark.parametrize(
    "name",
    [
        "post_archive_merge",
        "run_all_outputs",
        "stream_area_mood",
        "stream_hashtag_waves",
        "stream_topic_match",
        "ingest_all_posts",
        "whole_text_live",
    ],
)
def test_incremental_run_includes_late_and_overlapping_rows(spark, tmp_path, name):
    result_df = run_job_incrementally(spark, tmp_path, name, in_order=False)
    assert (
        assert_matches_sql(
            result_df, catalog.get_equivalent_sql(name), str(tmp_path / "tables")
        )
        > 0
    )


@pytest.mark.parametrize("name", ORDER_SENSITIVE_JOBS)
def test_out_of_order_rows_are_stored_as_rejects(spark, tmp_path, name):
    workspace = tmp_path / "workspace"
    table = ORDER_SENSITIVE_JOBS[name]
    (tmp_path / f"{table}.parquet").mkdir()
    for batch_index, arrival_times in enumerate([{1: 10}, {2: 9.999999, 3: 10, 4: 11}]):
        rows = [
            (
                make_post(row_id, received=seconds)
                if table == "posts"
                else make_marker_message(row_id, 0.5, seconds)
            )
            for row_id, seconds in arrival_times.items()
        ]
        pq.write_table(
            create_arrow_table(table, rows),
            tmp_path / f"{table}.parquet/{batch_index}.parquet",
        )
        catalog.get_jobs()[name](spark, str(tmp_path), workspace=str(workspace))
    (rejects_dir,) = (workspace / "rejects").iterdir()
    rejected_rows = values(
        spark.read.parquet(str(rejects_dir)), "msg_ts", "reject_reason", "msg_value"
    )
    assert [row[:2] for row in rejected_rows] == [(9.999999, "out_of_order")]
    assert (
        json.loads(rejected_rows[0][2])["post_id" if table == "posts" else "msg_id"]
        == 2
    )


@pytest.mark.parametrize("name", JOB_PARAMS)
def test_incremental_run_processes_new_rows(spark, tmp_path, name):
    result_df = run_job_incrementally(spark, tmp_path, name, in_order=True)
    assert (
        assert_matches_sql(
            result_df, catalog.get_equivalent_sql(name), str(tmp_path / "tables")
        )
        > 0
    )


@pytest.mark.parametrize("name", ["stream_event_time_boards", "token_counts_upsert"])
def test_multi_file_table_is_processed_in_multiple_batches(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "batch_bytes", lambda spark: 1)
    data_dir = tmp_path / "tables"
    workspace = tmp_path / "workspace"
    for is_second_half in (True, False):
        append_input_half(data_dir, is_second_half)
    result_df = catalog.get_jobs()[name](spark, str(data_dir), workspace=str(workspace))
    assert (
        assert_matches_sql(result_df, catalog.get_equivalent_sql(name), str(data_dir))
        > 0
    )
    assert len(list(workspace.glob("checkpoints/*/commits/[0-9]"))) == 2
