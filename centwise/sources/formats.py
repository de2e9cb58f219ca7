"""Round-trip a DataFrame through any supported storage format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from centwise.schemas import to_string_schema
from centwise.sources import lakehouse
from centwise.sources.csv_files import read_csv, write_csv
from centwise.sources.parquet_files import write_parquet

PARQUET, CSV = "parquet", "csv"


def round_trip(df: DataFrame, folder: str, storage_format: str) -> DataFrame:
    """Write ``df`` to a new folder, one file per partition, and read it back.

    CSV is untyped, so its columns are read back as strings and empty strings become null.

    Args:
        storage_format: ``parquet``, ``csv``, or one of the table formats in
            :mod:`~centwise.sources.lakehouse`.
    """
    spark = df.sparkSession
    if storage_format == PARQUET:
        return write_parquet(df, folder)
    if storage_format == CSV:
        write_csv(df, folder)
        return read_csv(spark, folder, to_string_schema(df.schema), multiline=True)
    lakehouse.create_table(df, folder, lakehouse.choose_format(spark, storage_format))
    return lakehouse.read_table(spark, folder, storage_format)
