"""DuckDB SQL for the expected contents of the exports."""

from centwise.plans.allocation_sql import ALLOCATION

LANGUAGES = "SELECT language, num_users FROM languages"

TOP_LANGUAGES = """
SELECT CAST(row_number() OVER (ORDER BY num_users DESC, language) AS INT) AS position,
       language, num_users
FROM languages QUALIFY position <= 20
"""

LANGUAGES_FROM_FILES = """
SELECT 'parquet' AS stored_as, language, num_users FROM languages
UNION ALL
SELECT 'csv', nullif(language, ''), num_users FROM languages
"""

EXPORT_ATTEMPTS = """
SELECT unnest(['first', 'repeat', 'replace']) AS attempt, unnest([false, true, false]) AS refused,
       count(*) AS n_rows, CAST(sum(num_users) AS DECIMAL(38,0)) AS total_users
FROM languages
"""

EMPLOYEES = "SELECT employee_no, name, dept, yearly_gross_pay FROM employees"

SORTED_EVENTS = """
SELECT row_number() OVER (
           ORDER BY group_no NULLS FIRST, event_time NULLS FIRST, id, weight NULLS FIRST, batch_no
       ) AS position,
       id, event_time, group_no, weight, batch_no
FROM weighted_events
"""

ALLOCATION_AS_TEXT = f"""
SELECT id::VARCHAR AS id,
       strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%dT%H:%M:%S+00:00') AS event_time,
       group_no::VARCHAR AS group_no, weight::VARCHAR AS weight, value::VARCHAR AS value
FROM ({ALLOCATION})
"""

VALUE_BY_DAY = f"""
SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, count(*) AS n_events,
       sum(value) AS allocated_value
FROM ({ALLOCATION}) GROUP BY event_date
"""
