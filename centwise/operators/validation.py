"""Schema and data quality checks that fail a job before bad input produces incorrect results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, raise_error
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    ShortType,
    StructField,
    StructType,
)

from centwise.errors import DataQualityError, SchemaMismatchError

_MAX_ERROR_EXAMPLES = 3


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise :class:`SchemaMismatchError` if ``df`` is missing any of ``columns``."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise SchemaMismatchError(f"missing columns {missing_cols}; found {df.columns}")


def require_columns_absent(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise :class:`SchemaMismatchError` if ``df`` has a column an operator would overwrite."""
    conflicting_cols = [
        name for name in df.columns if name.lower() in map(str.lower, columns)
    ]
    if conflicting_cols:
        raise SchemaMismatchError(
            f"rename or drop the columns {conflicting_cols}; these names are needed here"
        )


def require_lossless_cast(df: DataFrame, column: str, target_type: DecimalType) -> None:
    """Raise :class:`SchemaMismatchError` unless ``column`` casts losslessly to ``target_type``."""
    require_columns(df, [column])
    source_type = df.schema[column].dataType
    normalized_type = (
        DecimalType(10, 0)
        if isinstance(source_type, ByteType | ShortType | IntegerType)
        else source_type
    )
    if not (
        isinstance(normalized_type, DecimalType)
        and normalized_type.scale <= target_type.scale
        and normalized_type.precision - normalized_type.scale
        <= target_type.precision - target_type.scale
    ):
        raise SchemaMismatchError(
            f"{column} is {source_type.simpleString()}; cast it to {target_type.simpleString()}"
        )


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with a few example rows if ``violations_df`` is not empty."""
    if examples := [row.asDict() for row in violations_df.take(_MAX_ERROR_EXAMPLES)]:
        raise DataQualityError(f"{message}, for example {examples}")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DataQualityError` if ``df`` has duplicate ``keys``."""
    duplicates_df = (
        df.groupBy(*keys).agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    require_empty(duplicates_df, f"({', '.join(keys)}) is not unique")


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, enforcing its column order, types and nullability.

    A null in a non-nullable column fails the query that reads it, so the check needs no extra pass.
    """
    require_columns(df, schema.names)
    return df.select(*[_enforce_field(field).alias(field.name) for field in schema])


def _enforce_field(field: StructField) -> Column:
    cast_col = col(field.name).cast(field.dataType)
    if field.nullable:
        return cast_col
    null_error = raise_error(f"{field.name} is declared not null but holds a null")
    # The literal is unreachable, but it lets Spark mark the column as non-nullable.
    return coalesce(
        cast_col, null_error.cast(field.dataType), lit(0).cast(field.dataType)
    )
