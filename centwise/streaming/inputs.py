"""Streaming sources. Text sources have a single ``value`` column with one line per row.

Input folders are scanned recursively. ``files_per_batch`` splits a large backlog into
micro-batches of that many files; by default a micro-batch includes all new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from centwise.sources.deliveries import get_delivery_columns, read_lines, with_row_no

# By default, Spark silently skips files that are a week older than the newest one it has seen.
# Backfill files keep their modification time when moved into a folder and must still be processed.
_ANY_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return (
        _create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(folder)
    )


def read_csv_delivery_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    *,
    numbered: bool = True,
) -> DataFrame:
    """Stream CSV files from a folder, parsed as in :mod:`~centwise.sources.deliveries`.

    Args:
        numbered: whether the files have a leading ``row_no`` column.
    """
    header = ",".join(get_delivery_columns(schema, numbered=numbered))
    df = read_lines(_create_file_stream_reader(spark, files_per_batch), folder, header)
    return with_row_no(df) if numbered else df


def text_file_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive in a folder."""
    return _create_file_stream_reader(spark, files_per_batch).text(folder)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP server. For testing only, as the source is not replayable."""
    return spark.readStream.load(format="socket", host=host, port=port)


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_ANY_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
