"""Plain Parquet output with overwrite protection. Existing data is never deleted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from centwise.sources import storage

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, folder: str, *, replace: bool = False) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back.

    Raises :class:`~centwise.errors.OutputExistsError` if the folder exists, unless ``replace`` is
    set. Replacement files are written to a staging folder and then swapped in, so a failed write
    leaves the existing data intact. The old files are backed up to ``<folder>.replaced-<id>``.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    if replace and storage.exists(spark, folder):
        staging_path = storage.unique_name(f"{folder}.draft")
        backup_path = storage.unique_name(f"{folder}.replaced")
        df.write.parquet(staging_path)
        storage.rename(spark, folder, backup_path)
        storage.rename(spark, staging_path, folder)
        log.info("replaced %s; its former content is kept in %s", folder, backup_path)
    else:
        storage.require_paths_absent(spark, folder)
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
