"""Casting raw string fields to a schema and reporting parse failures.

The raw input (a *delivery*) is a table of string fields with a unique ``row_no``. Input read from
files also has the ``problem`` and ``raw_line`` of each malformed line.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from centwise.functions.parsing import has_excess_decimals, is_blank, parse
from centwise.operators.validation import require_columns, require_empty
from centwise.schemas import GROUP_TOTALS, PROBLEM, RAW_LINE
from centwise.sources.scratch import materialize


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types; unparseable values become null."""
    require_columns(raw_df, schema.names)
    return raw_df.withColumns({field.name: _parse_field(field) for field in schema})


def split_by_validity(
    raw_df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split ``raw_df`` into fully parsed, typed rows and rejected rows with their original text.

    The input is read and parsed once, into a scratch table that keeps raw text only for failed rows.
    Rejected rows are meant for manual review, so they are sorted by ``row_no`` if it is present.
    """
    parsed_fields = struct(*[_parse_field(field).alias(field.name) for field in schema])
    has_parse_failure = reduce(
        or_, [col("_typed")[name].isNull() for name in schema.names]
    )
    passthrough_cols = [name for name in raw_df.columns if name not in schema.names]
    parsed_df = raw_df.withColumn("_typed", parsed_fields).select(
        *passthrough_cols,
        "_typed",
        when(has_parse_failure, struct(*schema.names)).alias("_text"),
    )
    materialized_df = materialize(parsed_df, "judged-rows")
    valid_df = materialized_df.where("_text IS NULL").select(
        *passthrough_cols, "_typed.*"
    )
    rejected_df = materialized_df.where("_text IS NOT NULL").select(
        *passthrough_cols, "_text.*"
    )
    if "row_no" in passthrough_cols:
        rejected_df = rejected_df.orderBy("row_no")
    valid_df = valid_df.select(*raw_df.columns).drop(PROBLEM, RAW_LINE)
    return valid_df, rejected_df.select(*raw_df.columns)


def find_failed_fields(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per ``missing`` or ``invalid`` field, with ``raw_text`` for invalid ones.

    A malformed line yields a single row instead, with a null field, its problem and the raw line.
    """

    def validate_field(field: StructField) -> Column:
        text = col(field.name)
        problem = when(is_blank(text), "missing").when(
            _parse_field(field).isNull(), "invalid"
        )
        return struct(
            lit(field.name).alias("field"),
            problem.alias("problem"),
            when(~is_blank(text), text).alias("raw_text"),
        )

    validation_results = array(*[validate_field(field) for field in schema])
    if PROBLEM in raw_df.columns:
        null_field = lit(None).cast("string").alias("field")
        line_error = struct(null_field, PROBLEM, col(RAW_LINE).alias("raw_text"))
        validation_results = when(isnull(PROBLEM), validation_results).otherwise(
            array(line_error)
        )
    return raw_df.select("row_no", inline(validation_results)).where(
        "problem IS NOT NULL"
    )


def count_cast_losses(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Count the missing, invalid and rounded values of each field in a single pass."""

    def build_field_metrics(field: StructField) -> Column:
        text = col(field.name)
        parsed = _parse_field(field)
        is_rounded = has_excess_decimals(text, field.dataType) & parsed.isNotNull()
        return struct(
            lit(field.name).alias("field"),
            count("*").alias("n_rows"),
            count_if(is_blank(text)).alias("n_missing"),
            count_if(~is_blank(text) & parsed.isNull()).alias("n_invalid"),
            count_if(is_rounded).alias("n_rounded"),
        )

    field_metrics = array(*[build_field_metrics(field) for field in schema])
    return raw_df.agg(field_metrics.alias("fields")).select(inline("fields"))


def deduplicate_group_totals(raw_totals_df: DataFrame) -> DataFrame:
    """Return each group's parsed total from its lowest ``row_no``, even if that total is null."""
    first_row_aggs = min_by("total_value", "row_no").alias("total_value"), F.min(
        "row_no"
    ).alias("row_no")
    return _parse_group_totals(raw_totals_df).groupBy("group_no").agg(*first_row_aggs)


def find_duplicate_groups(
    raw_totals_df: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return the groups that appear more than once, with the range of their totals.

    With ``strict``, raises :class:`~centwise.errors.DataQualityError` if there are any.
    """
    group_stats_df = (
        _parse_group_totals(raw_totals_df)
        .groupBy("group_no")
        .agg(
            count("*").alias("n_rows"),
            F.min("row_no").alias("first_row_no"),
            count_distinct("total_value").alias("n_totals"),
            F.min("total_value").alias("min_total"),
            F.max("total_value").alias("max_total"),
        )
    )
    duplicates_df = group_stats_df.where("n_rows > 1")
    if strict:
        require_empty(duplicates_df, "groups are listed more than once")
    return duplicates_df


def _parse_group_totals(raw_totals_df: DataFrame) -> DataFrame:
    return cast_to_schema(raw_totals_df, GROUP_TOTALS).where("group_no IS NOT NULL")


def _parse_field(field: StructField) -> Column:
    return parse(col(field.name), field.dataType)
