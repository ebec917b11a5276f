"""Test catalog jobs against their SQL on a sample week and edge cases, and on empty tables."""

import pytest

from postpulse.plans import catalog
from tests.comparison import assert_matches_sql
from tests.rows import write_tables

JOBS = catalog.get_jobs()
JOBS_WITH_SQL = [name for name in JOBS if catalog.has_sql(name)]
DEFAULT_LARGE_INPUT_JOBS = (
    "area_trending",
    "bayes_polarity",
    "hashtag_pairs",
    "leaderboard_changes",
    "post_archive_merge",
    "stream_topic_match",
    "token_reach",
)


def assert_job_matches_sql(spark, name, data_dir):
    return assert_matches_sql(
        JOBS[name](spark, data_dir), catalog.get_equivalent_sql(name), data_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, many_partitions, name):
    assert assert_job_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.parametrize(
    "name", ["top_hashtags", "lexicon_polarity", "feed_to_dashboard"]
)
def test_main_jobs_match_sql_on_sample_week(spark, week_dir, name):
    assert assert_job_matches_sql(spark, name, week_dir) > 0


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_week(spark, week_dir, name):
    assert assert_job_matches_sql(spark, name, week_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(
            name,
            marks=() if name in DEFAULT_LARGE_INPUT_JOBS else pytest.mark.exhaustive,
        )
        for name in JOBS_WITH_SQL
    ],
)
def test_job_matches_sql_on_large_table_code_paths(
    spark, odd_dir, nothing_is_small, name
):
    assert assert_job_matches_sql(spark, name, odd_dir) > 0


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, tmp_path, name):
    expected_row_count = 2 if name == "leaderboard_read" else 0
    assert (
        len(JOBS[name](spark, write_tables(tmp_path)).collect()) == expected_row_count
    )
