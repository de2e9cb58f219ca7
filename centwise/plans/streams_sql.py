"""DuckDB SQL for the expected final output of the streaming jobs."""

from centwise.plans.words_sql import build_words_subquery

WORD_COUNTS = (
    f"SELECT word, count(*) AS count FROM {build_words_subquery()} GROUP BY word"
)

WORD_COUNTS_AROUND_STOP = f"""
SELECT word, count(*) FILTER (batch_no <= 4) AS count_at_stop, count(*) AS count
FROM {build_words_subquery()} GROUP BY word
"""

WORD_COUNTS_WITH_BATCHES = f"""
SELECT word, count(*) AS count, min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM {build_words_subquery()} GROUP BY word
"""

WORD_REPORTS = f"""
SELECT report.batch_no, word, count(*) AS count,
       row_number() OVER (PARTITION BY report.batch_no ORDER BY count(*) DESC, word) AS position
FROM (SELECT DISTINCT batch_no FROM text_lines) report
JOIN {build_words_subquery()} seen ON seen.batch_no <= report.batch_no
GROUP BY report.batch_no, word
"""

HOURLY_WORD_COUNTS = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, word, count(*) AS count
FROM {build_words_subquery()} WHERE sent_at IS NOT NULL GROUP BY ALL
"""

NUMBERED_WORDS = """
WITH lines AS (
    SELECT line_no,
           regexp_extract_all(lower(regexp_replace(value, '[^a-zA-Z0-9 ]', '', 'g')), '[^ ]+')
               AS words
    FROM text_lines
)
SELECT line_no, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word FROM lines
"""

DISTINCT_EVENTS = """
SELECT id, event_time, group_no, weight, min(batch_no) AS first_batch_no
FROM weighted_events GROUP BY ALL
"""

PRICED_WEIGHT_TOTALS = """
SELECT group_no, count(*) AS n_events, CAST(sum(weight) AS DECIMAL(26,4)) AS total_weight,
       max(event_time) AS last_event_time,
       total_value::DOUBLE / nullif(sum(weight), 0)::DOUBLE AS value_per_weight
FROM weighted_events JOIN group_totals USING (group_no) GROUP BY group_no, total_value
"""
