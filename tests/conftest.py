"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from postpulse.operators import joins, word_table
from postpulse.operators.scoring import LexiconScorer
from postpulse.session import build_session, overridden
from postpulse.sources.folders import Folder
from postpulse.streaming.runner import Runner
from tests import odd_tables, rows

# Hypothesis examples compete with Spark for resources, so timing checks are unreliable.
hypothesis.settings.register_profile(
    "beside-spark",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a time zone with a half-hour offset and a DST change on 10 March 2024."""
    options = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
    }
    session = build_session(4, options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def week_dir() -> str:
    """Return the path to the one-week test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables that consist mostly of edge cases and return their directory."""
    return rows.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def runner(folder: Folder) -> Runner:
    return Runner(folder / "workspace", refresh=None)


@pytest.fixture(scope="session")
def scorer(spark: SparkSession) -> LexiconScorer:
    return LexiconScorer(rows.create_df(spark, "lexicon", rows.LEXICON))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles use all partitions, as large ones would."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch, many_partitions: None) -> None:
    """Force the code paths for tables that are too large to broadcast or inline."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    monkeypatch.setattr(word_table, "INLINE_WORDS", 0)
    monkeypatch.setattr(word_table, "BROADCAST_BYTES", 0)
