"""DuckDB reference SQL for the duplicate, correction and revision queries."""

from centwise.plans.allocation_sql import build_allocation_query

DUPLICATE_EVENTS = """
SELECT group_no, id, count(*) AS n_rows,
       count(DISTINCT struct_pack(event_time, weight)) AS n_versions,
       min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM weighted_events GROUP BY group_no, id HAVING count(*) > 1
"""

CORRECTED_EVENTS = """
SELECT id, event_time, group_no, weight, NULL::BIGINT AS change_no
FROM weighted_events WHERE id NOT IN (SELECT id FROM event_corrections)
UNION ALL
SELECT id, event_time, group_no, weight, change_no FROM event_corrections
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_no DESC) = 1
"""

CORRECTION_EFFECTS = f"""
WITH sides AS (
    SELECT id, event_time, group_no, weight, true AS is_before FROM weighted_events
    UNION ALL
    SELECT id, event_time, group_no, weight, false FROM ({CORRECTED_EVENTS})
)
SELECT id, event_time, group_no, weight,
       count(*) FILTER (is_before) AS n_before, count(*) FILTER (NOT is_before) AS n_after
FROM sides GROUP BY ALL HAVING n_before <> n_after
"""

REVISED_TOTALS = """
WITH latest AS (
    SELECT * FROM group_revisions
    QUALIFY row_number() OVER (PARTITION BY group_no ORDER BY change_no DESC) = 1
)
SELECT coalesce(t.group_no, r.group_no) AS group_no,
       if(change_no IS NULL, t.total_value, r.total_value) AS total_value,
       CASE WHEN t.group_no IS NULL THEN 'inserted'
            WHEN change_no IS NOT NULL AND r.total_value IS DISTINCT FROM t.total_value
                THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       change_no
FROM group_totals t FULL JOIN latest r ON r.group_no = t.group_no
"""

UPDATED_ALLOCATION = build_allocation_query(
    f"({CORRECTED_EVENTS})", f"({REVISED_TOTALS})"
)
