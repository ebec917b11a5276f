"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from postpulse.sources.folders import scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per application.

    Operators call this before running Python code in tasks. If the package was imported from an
    archive, it has already been distributed through `--py-files` and this is a no-op.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark, "code", lasting=True)
    archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    sc.addPyFile((folder / archive_name).path)
    _shipped_contexts.add(sc)
