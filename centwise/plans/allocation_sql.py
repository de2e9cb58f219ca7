"""DuckDB reference SQL for the allocation queries.

DuckDB divides decimals as floats, so calculations use 128-bit integers: amounts in cents and
weights in units of 0.0001.
"""


def to_cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents."""
    return f"CAST(CAST({amount} AS DECIMAL(34,2)) * 100 AS HUGEINT)"


def to_weight_units(weight: str) -> str:
    """Return SQL that converts a weight to integer ten-thousandths."""
    return f"CAST(CAST({weight} AS DECIMAL(32,4)) * 10000 AS HUGEINT)"


def cents_to_money(n_cents: str) -> str:
    """Return SQL that converts integer cents to a decimal amount."""
    return f"CAST(CAST({n_cents} AS DECIMAL(35,0)) * 0.01 AS DECIMAL(38,2))"


def rounded_divide(dividend: str, divisor: str) -> str:
    """Return SQL for integer division, rounded half away from zero; null if the divisor is zero."""
    magnitude = (
        f"((2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0))"
    )
    return f"(sign({dividend}) * sign({divisor}) * {magnitude})"


# Truncate to cents, then add one if the fraction, rounded to five places, is at least half a cent.
_FRACTIONAL_DIGITS = rounded_divide(
    "abs(total * part) % nullif(whole, 0) * 100000", "abs(whole)"
)
_DECIMAL_SHARE = f"""sign(total * part) * sign(whole)
    * (abs(total * part) // nullif(abs(whole), 0) + CAST({_FRACTIONAL_DIGITS} >= 50000 AS INT))"""


def build_allocation_subquery(
    events: str = "weighted_events",
    totals: str = "group_totals",
    tie_break: str = "event_time NULLS FIRST, id NULLS FIRST",
    share: str = _DECIMAL_SHARE,
) -> str:
    """Build an events-totals join that adds ``share``, ``place``, ``remainder`` and ``amount``."""
    return f"""(
        WITH weighed AS (
            SELECT e.*, t.total_value, {to_cents("t.total_value")} AS total, {to_weight_units("weight")} AS part,
                   sum(weight) OVER (PARTITION BY group_no) AS weight_sum,
                   sum({to_weight_units("weight")}) OVER (PARTITION BY group_no) AS whole
            FROM {events} e JOIN {totals} t USING (group_no)
        ), shared AS (
            SELECT *, {share} AS share FROM weighed
        ), placed AS (
            SELECT *, count(*) OVER (PARTITION BY group_no) AS n_events,
                   total - sum(share) OVER (PARTITION BY group_no) AS remainder,
                   row_number() OVER (
                       PARTITION BY group_no
                       ORDER BY abs(share) DESC NULLS LAST, {tie_break}, weight NULLS FIRST
                   ) AS place
            FROM shared
        )
        SELECT *, CASE WHEN place = 1 THEN share + remainder ELSE share END AS amount FROM placed
    )"""


def build_allocation_query(
    events: str = "weighted_events", totals: str = "group_totals"
) -> str:
    """Build a query that allocates ``totals`` to ``events``, each a table name or subquery."""
    return f"SELECT {_EVENT_COLUMNS}, {cents_to_money('amount')} AS value FROM {build_allocation_subquery(events, totals)}"


_EVENT_COLUMNS = "id, event_time, group_no, weight"
_TIME_ORDER = "event_time NULLS FIRST, id NULLS FIRST, weight NULLS FIRST"
_RUNNING_WINDOW = (
    f"(PARTITION BY group_no ORDER BY {_TIME_ORDER} ROWS UNBOUNDED PRECEDING)"
)

ALLOCATION = build_allocation_query()

METHOD_RECONCILIATION = f"""
SELECT unnest(['windows', 'joins', 'function']) AS method, count(*) AS n_rows,
       sum(value) AS value_sum, 0::BIGINT AS n_unmatched
FROM ({ALLOCATION})
"""

ROUGH_SHARES = f"SELECT {_EVENT_COLUMNS}, {cents_to_money('share')} AS value FROM {build_allocation_subquery()}"

LARGEST_GROUP_ALLOCATION = f"""
{ALLOCATION}
WHERE group_no = (
    SELECT group_no FROM weighted_events JOIN group_totals USING (group_no)
    GROUP BY group_no ORDER BY count(*) DESC, group_no LIMIT 1
)
"""

DEDUPLICATED_ALLOCATION = build_allocation_query("""(
    SELECT * FROM weighted_events
    QUALIFY row_number() OVER (
        PARTITION BY group_no, id
        ORDER BY batch_no DESC, event_time DESC NULLS LAST, weight DESC NULLS LAST
    ) = 1
)""")

LARGEST_REMAINDER_ALLOCATION = f"""
WITH weighed AS (
    SELECT {_EVENT_COLUMNS}, {to_cents("total_value")} AS total, {to_weight_units("weight")} AS part,
           sum({to_weight_units("weight")}) OVER (PARTITION BY group_no) AS whole
    FROM weighted_events JOIN group_totals USING (group_no)
    WHERE weight > 0 AND total_value IS NOT NULL
), cut AS (
    SELECT *, abs(total) * part // whole AS kept, abs(total) * part % whole AS lost FROM weighed
), placed AS (
    SELECT *, abs(total) - sum(kept) OVER (PARTITION BY group_no) AS leftover,
           row_number() OVER (PARTITION BY group_no ORDER BY lost DESC, {_TIME_ORDER}) AS place
    FROM cut
)
SELECT {_EVENT_COLUMNS}, {cents_to_money("sign(total) * (kept + CAST(place <= leftover AS INT))")} AS value
FROM placed
"""

CAPPED_ALLOCATION = """
WITH events AS (
    SELECT group_no, id, max(weight) AS weight, max(total_value) AS total_value
    FROM weighted_events JOIN group_totals USING (group_no)
    WHERE weight > 0 AND total_value IS NOT NULL
    GROUP BY group_no, id
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY group_no) AS n,
           row_number() OVER heaviest_first - 1 AS n_heavier,
           sum(weight) OVER heaviest_first AS weight_from_here
    FROM events
    WINDOW heaviest_first AS (
        PARTITION BY group_no ORDER BY weight DESC, id
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
), judged AS (
    SELECT *, CAST(weight AS DECIMAL(26,4)) * CAST(n - 2 * n_heavier AS INT)
                  > 2 * weight_from_here AS capped
    FROM placed
), split AS (
    SELECT *, CASE WHEN capped THEN 2 / n ELSE
                  (n - 2 * count(*) FILTER (capped) OVER whole_group) / n
                  * weight / sum(weight) FILTER (NOT capped) OVER whole_group
              END AS fraction
    FROM judged
    WINDOW whole_group AS (PARTITION BY group_no)
)
SELECT group_no, id, weight, fraction, total_value * fraction AS value FROM split
"""

_ORDER_LINES = """(
    SELECT l_orderkey AS group_no, l_linenumber, l_partkey,
           TRY_CAST(CAST(l_extendedprice AS VARCHAR) AS DECIMAL(16,4)) AS weight
    FROM lineitem
)"""
_ORDER_PRICES = """(
    SELECT o_orderkey AS group_no,
           TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(16,2)) AS total_value
    FROM orders
)"""
ORDER_LINE_ALLOCATION = f"""
SELECT group_no AS l_orderkey, l_linenumber, l_partkey, weight, {cents_to_money("amount")} AS value
FROM {build_allocation_subquery(_ORDER_LINES, _ORDER_PRICES, "l_linenumber NULLS FIRST, l_partkey NULLS FIRST")}
"""

EVENT_LISTS = f"""
WITH placed AS (
    SELECT *, row_number() OVER {_RUNNING_WINDOW} AS place
    FROM weighted_events JOIN group_totals USING (group_no)
)
SELECT group_no, CAST((place - 1) // 1000 + 1 AS INT) AS page_no, total_value,
       list(struct_pack(id, event_time, weight) ORDER BY place) AS events
FROM placed GROUP BY ALL
"""

WEIGHT_TOTALS = """
SELECT group_no, count(*) AS n_events, count(weight) AS n_weighted,
       CAST(sum(weight) AS DECIMAL(26,4)) AS total_weight
FROM weighted_events GROUP BY group_no
"""

REMAINDER_RECIPIENTS = f"""
SELECT group_no, n_events, total_value, {cents_to_money("remainder")} AS remainder, id,
       {cents_to_money("share")} AS share
FROM {build_allocation_subquery()} WHERE place = 1 AND share IS NOT NULL
"""

ROUNDING_ERRORS = f"""
SELECT group_no, total_value, {cents_to_money("remainder")} AS rounding_error, id
FROM {build_allocation_subquery()} WHERE place = 1 AND remainder <> 0
"""

DISTORTED_REMAINDER_RECIPIENTS = f"""
SELECT group_no, n_events, id, {cents_to_money("a.share")} AS share, {cents_to_money("amount")} AS value,
       sign(a.share) * sign(amount) < 0 AS sign_flipped
FROM {build_allocation_subquery()} a WHERE place = 1 AND 10 * abs(remainder) > abs(a.share)
"""

CONTROL_TOTALS = f"""
WITH a AS {build_allocation_subquery()}, unallocated AS (
    SELECT * FROM group_totals
    WHERE group_no NOT IN (SELECT group_no FROM a WHERE share IS NOT NULL)
)
SELECT (SELECT count(*) FROM weighted_events) AS n_input_events,
       count(*) AS n_output_events,
       (SELECT sum(total_value) FROM group_totals) AS total_groups_value,
       {cents_to_money("sum(share)")} AS first_pass_value,
       {cents_to_money("sum(remainder) FILTER (place = 1 AND remainder <> 0)")} AS total_rounding_error,
       {cents_to_money("sum(amount)")} AS allocated_value,
       (SELECT sum(total_value) FROM unallocated) AS unallocated_value
FROM a
"""

UNALLOCATED_GROUPS = """
SELECT group_no, total_value, count(id) AS n_events,
       CASE WHEN count(id) = 0 THEN 'no_events'
            WHEN total_value IS NULL THEN 'no_total'
            WHEN count(weight) = 0 THEN 'no_weights'
            WHEN sum(weight) = 0 THEN 'zero_weight_sum' END AS reason
FROM group_totals LEFT JOIN weighted_events USING (group_no)
GROUP BY group_no, total_value HAVING reason IS NOT NULL
"""

UNALLOCATED_EVENTS = """
SELECT e.*,
       CASE WHEN e.group_no IS NULL THEN 'no_group'
            WHEN t.group_no IS NULL THEN 'unknown_group'
            WHEN total_value IS NULL THEN 'no_total'
            WHEN weight IS NULL THEN 'no_weight'
            WHEN sum(weight) OVER (PARTITION BY e.group_no) = 0 THEN 'zero_weight_sum' END AS reason
FROM weighted_events e LEFT JOIN group_totals t ON t.group_no = e.group_no
QUALIFY reason IS NOT NULL
"""

SHARE_RANKS = f"""
SELECT group_no, place AS position, id, event_time, weight, {cents_to_money("share")} AS share
FROM {build_allocation_subquery()}
"""

RUNNING_TOTALS = f"""
SELECT group_no, row_number() OVER so_far AS position, id, event_time,
       CAST(sum(coalesce(weight, 0)) OVER so_far AS DECIMAL(26,4)) AS running_weight,
       {cents_to_money("sum(coalesce(share, 0)) OVER so_far")} AS running_share
FROM {build_allocation_subquery()}
WINDOW so_far AS {_RUNNING_WINDOW}
"""

VALUE_BY_HOUR = f"""
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, count(*) AS n_events,
       count(DISTINCT group_no) AS n_groups, {cents_to_money("sum(amount)")} AS allocated_value
FROM {build_allocation_subquery()} GROUP BY hour_start
"""

# Casting via VARCHAR gives the nearest float, and printf rounds a float's exact binary value.
_FLOAT_SHARE = """CAST(replace(printf('%.2f',
    total_value::VARCHAR::DOUBLE * weight::VARCHAR::DOUBLE / nullif(weight_sum, 0)::VARCHAR::DOUBLE
), '.', '') AS HUGEINT)"""
FLOAT_MISMATCHES = f"""
WITH by_decimals AS ({ALLOCATION}), by_floats AS (
    SELECT {_EVENT_COLUMNS}, {cents_to_money("amount")} AS value FROM {build_allocation_subquery(share=_FLOAT_SHARE)}
)
SELECT 'decimal' AS only_in, * FROM (FROM by_decimals EXCEPT FROM by_floats)
UNION ALL
SELECT 'float' AS only_in, * FROM (FROM by_floats EXCEPT FROM by_decimals)
"""

_BEFORE_LAST_DELIVERY = """(
    SELECT * FROM weighted_events WHERE batch_no < (SELECT max(batch_no) FROM weighted_events)
)"""
LATE_ADJUSTMENTS = f"""
WITH amounts AS (
    SELECT group_no, id, coalesce(amount, 0) AS paid, 0 AS due
    FROM {build_allocation_subquery(_BEFORE_LAST_DELIVERY)}
    UNION ALL
    SELECT group_no, id, 0, coalesce(amount, 0) FROM {build_allocation_subquery()}
)
SELECT group_no, id, {cents_to_money("sum(paid)")} AS old_value, {cents_to_money("sum(due)")} AS new_value,
       {cents_to_money("sum(due - paid)")} AS adjustment
FROM amounts GROUP BY group_no, id HAVING sum(paid) <> sum(due)
"""

CARRIED_FORWARD_ALLOCATION = f"""
WITH weighed AS (
    SELECT {_EVENT_COLUMNS}, {to_cents("total_value")} AS total,
           sum({to_weight_units("weight")}) OVER (PARTITION BY group_no) AS whole,
           coalesce(sum({to_weight_units("weight")}) OVER {_RUNNING_WINDOW}, 0) AS part,
           count(*) OVER {_RUNNING_WINDOW} AS position
    FROM weighted_events JOIN group_totals USING (group_no)
), paid AS (
    SELECT *, {_DECIMAL_SHARE} AS due FROM weighed
), stepped AS (
    SELECT *, due - lag(due, 1, 0) OVER (PARTITION BY group_no ORDER BY position) AS step FROM paid
)
SELECT group_no, position, id, event_time, weight,
       {cents_to_money("if(weight IS NULL, NULL, step)")} AS value, {cents_to_money("due")} AS paid_so_far
FROM stepped
"""
