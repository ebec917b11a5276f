"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postpulse.llm import model_store
from postpulse.llm.model_store import Model
from postpulse.session import overridden


@pytest.fixture
def small_batches(spark: SparkSession, many_partitions: None) -> Iterator[None]:
    """Make groups of rows span partitions and Arrow batches, as they would in a large job."""
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture
def reloaded(spark: SparkSession, tmp_path: Path) -> Callable[[Model], Model]:
    """Return a function that saves a model and reloads it as a downstream job would."""

    def save_and_load(model: Model) -> Model:
        path = (tmp_path / "model").as_uri()
        model_store.save(spark, model, path)
        return model_store.load(spark, type(model), path)

    return save_and_load
