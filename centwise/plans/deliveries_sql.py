"""DuckDB SQL equivalents of the CSV delivery queries."""

from centwise.plans.allocation_sql import build_allocation_query


def _parse_integer(column: str) -> str:
    return f"TRY_CAST(regexp_extract({column}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"


def _parse_decimal(column: str, scale: int) -> str:
    number = rf"regexp_extract({column}, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1)"
    return f"TRY_CAST(TRY_CAST({number} AS DECIMAL(38,{scale})) AS DECIMAL(16,{scale}))"


def _parse_timestamp(column: str) -> str:
    local_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    offset_pattern = r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)"
    trimmed = f"trim({column}, ' ')"
    return f"""TRY_CAST(CASE
        WHEN regexp_full_match({trimmed}, '{local_pattern}{offset_pattern}') THEN {trimmed}
        WHEN regexp_full_match({trimmed}, '{local_pattern}') THEN {trimmed} || 'Z'
    END AS TIMESTAMPTZ)"""


def _is_blank(column: str) -> str:
    return f"(coalesce(trim({column}, ' '), '') = '')"


def _build_cast_loss_query(
    source: str, table: str, field: str, cast_expr: str, scale: int = 0
) -> str:
    exceeds_scale = (
        f"rtrim(substr(split_part({field}, '.', 2), {scale + 1}), '0 ') <> ''"
    )
    return f"""
    SELECT '{source}' AS source, '{field}' AS field, count(*) AS n_rows,
           count(*) FILTER ({_is_blank(field)}) AS n_missing,
           count(*) FILTER (NOT {_is_blank(field)} AND {cast_expr} IS NULL) AS n_invalid,
           count(*) FILTER ({cast_expr} IS NOT NULL AND {exceeds_scale if scale else "false"}) AS n_rounded
    FROM {table}
    """


_EVENT_FIELDS = {
    "id": _parse_integer("id"),
    "event_time": _parse_timestamp("event_time"),
    "group_no": _parse_integer("group_no"),
    "weight": _parse_decimal("weight", 4),
}
_PARSED_GROUP_TOTALS = f"""(
    SELECT row_no, {_parse_integer("group_no")} AS group_no, {_parse_decimal("total_value", 2)} AS total_value
    FROM group_csv_rows
)"""


def build_typed_events_query(relation: str) -> str:
    """Build a query that casts the four event fields of a table or subquery."""
    casts = ", ".join(
        f"{cast_expr} AS {field}" for field, cast_expr in _EVENT_FIELDS.items()
    )
    return f"SELECT * REPLACE ({casts}) FROM {relation}"


TYPED_EVENTS = build_typed_events_query("event_csv_rows")

ACCEPTED_EVENTS = f"SELECT * FROM ({TYPED_EVENTS}) WHERE COLUMNS(*) IS NOT NULL"

TYPED_GROUPS = f"""
SELECT group_no, total_value, row_no FROM {_PARSED_GROUP_TOTALS} WHERE group_no IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY group_no)
"""

DELIVERED_ALLOCATION = build_allocation_query(f"({TYPED_EVENTS})", f"({TYPED_GROUPS})")

FAILED_FIELDS = " UNION ALL ".join(f"""
    SELECT row_no, '{field}' AS field, if({_is_blank(field)}, 'missing', 'invalid') AS problem,
           if({_is_blank(field)}, NULL, {field}) AS raw_text
    FROM event_csv_rows WHERE {cast_expr} IS NULL
    """ for field, cast_expr in _EVENT_FIELDS.items())

CAST_LOSSES = " UNION ALL ".join(
    [
        _build_cast_loss_query("events", "event_csv_rows", "id", _EVENT_FIELDS["id"]),
        _build_cast_loss_query(
            "events", "event_csv_rows", "event_time", _EVENT_FIELDS["event_time"]
        ),
        _build_cast_loss_query(
            "events", "event_csv_rows", "group_no", _EVENT_FIELDS["group_no"]
        ),
        _build_cast_loss_query(
            "events", "event_csv_rows", "weight", _EVENT_FIELDS["weight"], 4
        ),
        _build_cast_loss_query(
            "groups", "group_csv_rows", "group_no", _parse_integer("group_no")
        ),
        _build_cast_loss_query(
            "groups",
            "group_csv_rows",
            "total_value",
            _parse_decimal("total_value", 2),
            2,
        ),
    ]
)

DUPLICATE_GROUPS = f"""
SELECT group_no, count(*) AS n_rows, min(row_no) AS first_row_no,
       count(DISTINCT total_value) AS n_totals,
       min(total_value) AS min_total, max(total_value) AS max_total
FROM {_PARSED_GROUP_TOTALS} WHERE group_no IS NOT NULL GROUP BY group_no HAVING count(*) > 1
"""

EVENTS_WITH_DELIVERY = f"""
SELECT id, event_time, group_no, weight, batch_no FROM weighted_events
UNION ALL
SELECT * EXCLUDE (row_no), (SELECT coalesce(max(batch_no), 0) + 1 FROM weighted_events)
FROM ({TYPED_EVENTS})
"""
