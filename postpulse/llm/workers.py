"""Setup of the executors' Python workers for processing whole documents."""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import SparkSession

from postpulse.sources.shipping import ship_package

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and lower the session's Arrow batch size unless already set.

    Long texts fill Spark's default 64 MiB batch. Several copies of each batch are held off-heap,
    in memory pools that never shrink, which can exceed a small executor's memory overhead.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Call `prepare_workers`, then broadcast `model`, which must be of bounded size."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)
