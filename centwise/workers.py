"""Distribute the library to Python workers, so that executors do not need it installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from centwise.sources import storage
from centwise.sources.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's code to all current and future executors, once per application.

    Skipped if it was loaded from an archive, as with ``--py-files``, which Spark already distributes.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    folder = storage.TemporaryFolder(spark, get_shared_folder(spark), "code")
    zip_path = f"{folder.path}/{storage.unique_name(_PACKAGE_DIR.name)}.zip"
    storage.create_file(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)
