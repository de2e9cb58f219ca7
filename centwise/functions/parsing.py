"""Strict parsing of string fields: malformed values become null instead of raising errors.

A plain cast is too lenient for raw input (it accepts ``2025`` as a timestamp) and depends on the
session time zone, so each field is validated against a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, trim, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from centwise.errors import SchemaMismatchError

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?"
_LOCAL_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
)
_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is blank, malformed or out of range.

    Leading and trailing spaces are ignored. Excess decimals round half away from zero. Timestamps
    are ISO-8601 and default to UTC if they have no offset. String columns are returned unchanged.
    """
    if isinstance(data_type, StringType):
        return text
    trimmed = trim(text)
    if isinstance(data_type, IntegralType):
        validated = when(_matches(trimmed, _INTEGER_PATTERN), trimmed)
    elif isinstance(data_type, DecimalType):
        validated = when(_matches(trimmed, _DECIMAL_PATTERN), trimmed)
    elif isinstance(data_type, TimestampType):
        validated = when(
            _matches(trimmed, _LOCAL_TIME_PATTERN + _UTC_OFFSET_PATTERN), trimmed
        ).when(_matches(trimmed, _LOCAL_TIME_PATTERN), concat(trimmed, lit("Z")))
    else:
        raise SchemaMismatchError(f"text cannot be typed as {data_type.simpleString()}")
    return validated.try_cast(data_type)


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def has_excess_decimals(text: Column, data_type: DataType) -> Column:
    """Return true if ``text`` has a non-zero decimal digit beyond the scale of ``data_type``."""
    if not isinstance(data_type, DecimalType):
        return lit(False)
    return text.rlike(rf"\.[0-9]{{{data_type.scale}}}0*[1-9]")


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
