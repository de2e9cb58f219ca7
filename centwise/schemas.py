"""Shared column types and table schemas."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(16, 2)
WEIGHT = DecimalType(16, 4)
PERCENT = DecimalType(4, 2)
# MONEY can overflow for sums and for allocations in groups whose weights sum to nearly zero.
WIDE_MONEY = DecimalType(38, 2)
WEIGHT_SUM = DecimalType(26, 4)

BATCH_NO = StructField("batch_no", IntegerType())
CHANGE_NO = StructField("change_no", LongType())
ROW_NO = StructField("row_no", LongType())
# Columns for a malformed line's parse error and raw text. Both are null for well-formed lines.
PROBLEM, RAW_LINE = "problem", "raw_line"

EVENTS = StructType(
    [
        StructField("id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("group_no", LongType()),
        StructField("weight", WEIGHT),
    ]
)
DELIVERED_EVENTS = StructType([*EVENTS, BATCH_NO])
ALLOCATION = StructType([*EVENTS, StructField("value", WIDE_MONEY)])
GROUP_TOTALS = StructType(
    [StructField("group_no", LongType()), StructField("total_value", MONEY)]
)
EVENT_CORRECTIONS = StructType([CHANGE_NO, *EVENTS])
GROUP_REVISIONS = StructType([CHANGE_NO, *GROUP_TOTALS])

EMPLOYEES = StructType(
    [
        StructField("employee_no", LongType()),
        StructField("name", StringType()),
        StructField("dept", StringType()),
        StructField("yearly_gross_pay", MONEY),
    ]
)
BONUS_RATES = StructType(
    [StructField("dept", StringType()), StructField("rate", PERCENT)]
)
BONUSES = StructType(
    [
        StructField("employee_no", LongType(), nullable=False),
        StructField("name", StringType(), nullable=False),
        StructField("bonus", MONEY, nullable=False),
    ]
)

LANGUAGES = StructType(
    [
        StructField("language", StringType(), nullable=False),
        StructField("num_users", LongType(), nullable=False),
    ]
)

TEXT_LINES = StructType(
    [
        StructField("line_no", LongType()),
        BATCH_NO,
        StructField("sent_at", TimestampType()),
        StructField("value", StringType()),
    ]
)


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every column as a nullable string, matching raw CSV data."""
    return StructType([StructField(name, StringType()) for name in schema.names])
