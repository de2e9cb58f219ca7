"""Read external CSV deliveries as raw strings so that every line is accounted for.

Each file starts with a header, and each subsequent non-blank line is one row. This keeps large
files splittable and limits an unbalanced quote to corrupting its own line. Two columns are added.
``problem`` is ``quotes`` for invalid quoting, ``fields`` if the field count differs from the
header, and null otherwise. A malformed line keeps its text in ``raw_line`` and has null in every
field except ``row_no``, so the weight ``12,5`` is never parsed as 12.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from centwise.errors import SchemaMismatchError
from centwise.functions.csv_lines import split_fields, unquote_field
from centwise.operators.ordering import POSITION, add_row_numbers
from centwise.schemas import PROBLEM, RAW_LINE, ROW_NO
from centwise.sources import storage
from centwise.sources.csv_files import read_options, write_csv

# A Unicode noncharacter, so it should never appear in input text.
_NO_QUOTE = "\uffff"
# Spark's CSV reader skips lines containing only spaces and control characters up to U+0020.
_NOT_BLANK = r"[^\x00-\x20]"


def read_delivery(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    numbered: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read files with exactly the columns in ``schema``, giving each row a ``row_no``.

    Args:
        numbered: whether the files already have a leading ``row_no`` column.
        multiline: allow line breaks in quoted fields. Each file is then read by a single task, and
            an unbalanced quote consumes subsequent lines, so only use this for trusted files.
    """
    expected_columns = get_delivery_columns(schema, numbered=numbered)
    header = _read_header(spark, path, expected_columns)
    if _parse_header(header) != expected_columns:
        raise SchemaMismatchError(
            f"the CSV header does not conform to {expected_columns}: {header}"
        )
    return with_row_no(_read_files(spark, path, header, multiline))


def read_by_header(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read files whose header has the columns in ``schema``, in any order, allowing extras."""
    header = _read_header(spark, path, schema.names)
    if missing := [name for name in schema.names if name not in _parse_header(header)]:
        raise SchemaMismatchError(f"missing columns {missing}; the header is {header}")
    return _read_files(spark, path, header, multiline)


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, header: str
) -> DataFrame:
    """Parse files that share ``header`` line by line, using a batch or streaming reader."""
    # Use a delimiter and quote found in no file, so Spark only validates and skips the headers.
    options = read_options(keep_empty_text=False)
    options |= {
        "sep": storage.unique_name("\x1f"),
        "quote": _NO_QUOTE,
        "escape": _NO_QUOTE,
    }
    lines_df = (
        reader.options(**options)
        .csv(path, schema=_build_string_schema([header]))
        .toDF("line")
    )
    names = _parse_header(header)
    line = col("line")
    raw_fields = col("written")
    parse_error = when(raw_fields.isNull(), "quotes").when(
        size(raw_fields) != len(names), "fields"
    )
    fields = {
        name: unquote_field(get(raw_fields, index)) for index, name in enumerate(names)
    }
    return _with_parse_errors(
        lines_df.withColumn("written", split_fields(line)), fields, parse_error, line
    )


def count_data_lines(spark: SparkSession, path: str) -> int:
    """Count non-blank lines, excluding file headers, without using a CSV parser."""
    lines_df = spark.read.text(path).where(col("value").rlike(_NOT_BLANK))
    line_counts_df = lines_df.groupBy("_metadata.file_path").count()
    return line_counts_df.agg(zeroifnull(F.sum(col("count") - 1))).first()[0]


def write_delivery(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write one CSV line per row, replacing embedded line breaks with Unicode control pictures."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    escaped_columns = {
        name: replace(replace(name, lit("\n"), lit("␊")), lit("\r"), lit("␍"))
        for name in string_columns
    }
    write_csv(df.withColumns(escaped_columns), folder, partition_by)


def get_delivery_columns(schema: StructType, *, numbered: bool = True) -> list[str]:
    """Return the column names in ``schema``, preceded by ``row_no`` if ``numbered``."""
    return [ROW_NO.name, *schema.names] if numbered else schema.names


def with_row_no(df: DataFrame) -> DataFrame:
    """Cast ``row_no`` to long or, if it is absent, number rows from 1 by file path and line."""
    if ROW_NO.name in df.columns:
        return df.withColumn(ROW_NO.name, col(ROW_NO.name).try_cast(ROW_NO.dataType))
    sort_columns = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_line": monotonically_increasing_id(),
    }
    numbered_df = add_row_numbers(df.withColumns(sort_columns), list(sort_columns))
    return numbered_df.select(col(POSITION).alias(ROW_NO.name), *df.columns)


def _read_header(spark: SparkSession, path: str, default_columns: Sequence[str]) -> str:
    first_row = spark.read.text(path).where(col("value").rlike(_NOT_BLANK)).first()
    return first_row.value if first_row else ",".join(default_columns)


def _parse_header(header: str) -> list[str]:
    names = next(csv.reader([header]))
    if len({*names, PROBLEM, RAW_LINE}) < len(names) + 2:
        raise SchemaMismatchError(
            f"a column is named twice, or {PROBLEM} or {RAW_LINE}: {header}"
        )
    return names


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _read_files(
    spark: SparkSession, path: str, header: str, multiline: bool
) -> DataFrame:
    if not multiline:
        return read_lines(spark.read, path, header)
    names = _parse_header(header)
    options = read_options(keep_empty_text=True, multiline=True)
    schema = _build_string_schema([*names, RAW_LINE])
    raw_line = col(RAW_LINE)
    df = spark.read.options(**options).csv(
        path, schema, columnNameOfCorruptRecord=RAW_LINE
    )
    fields = {name: df[f"`{name}`"] for name in names}
    return _with_parse_errors(
        df, fields, when(raw_line.isNotNull(), "fields"), raw_line
    )


def _with_parse_errors(
    df: DataFrame, fields: dict[str, Column], parse_error: Column, line: Column
) -> DataFrame:
    is_well_formed = parse_error.isNull()
    columns = {name: when(is_well_formed, field) for name, field in fields.items()}
    if next(iter(fields)) == ROW_NO.name:
        leading_number = regexp_extract(line, r'\A"? *([+-]?[0-9]+) *"?(?:,|\z)', 1)
        columns[ROW_NO.name] = columns[ROW_NO.name].otherwise(leading_number)
    columns |= {PROBLEM: parse_error, RAW_LINE: when(~is_well_formed, line)}
    return df.select(*[column.alias(name) for name, column in columns.items()])
