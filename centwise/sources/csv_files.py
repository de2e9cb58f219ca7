"""CSV I/O with a header row, lossless string encoding and no schema inference.

The dialect is RFC 4180: quotes are escaped by doubling, and quoted fields may span lines. Null is
written as an empty field and the empty string as ``""``. External files may be malformed and are
read with :mod:`~centwise.sources.deliveries` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from centwise.sources import storage

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_WRITE_OPTIONS = {**_DIALECT, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx"}


def write_csv(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write one file per partition to a new folder. Timestamps are UTC, truncated to seconds."""
    storage.require_paths_absent(df.sparkSession, folder)
    df.write.save(folder, format="csv", partitionBy=partition_by, **_WRITE_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    keep_empty_text: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read a well-formed CSV file or folder, failing on any row that does not match the schema.

    Args:
        schema: the columns in file order. Defaults to the header columns as strings.
        keep_empty_text: read ``""`` as an empty string instead of null.
        multiline: allow line breaks in quoted fields. Each file is then read by a single task.
    """
    options = read_options(keep_empty_text=keep_empty_text, multiline=multiline)
    return spark.read.options(**options).csv(path, schema=schema, mode="FAILFAST")


def read_options(
    *, keep_empty_text: bool, multiline: bool = False
) -> dict[str, object]:
    """Return the batch or streaming reader options for this dialect."""
    # Disable enforceSchema so a header that does not match the schema raises an error. Disable
    # columnPruning so extra fields are detected even when a query selects only some columns.
    options = {
        **_DIALECT,
        "enforceSchema": False,
        "columnPruning": False,
        "multiLine": multiline,
    }
    if keep_empty_text:
        # Spark reads an unquoted empty field as nullValue, so use a sentinel found in no file.
        options["nullValue"] = storage.unique_name("null")
    return options
