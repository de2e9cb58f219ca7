"""DuckDB SQL equivalents of the batch word count queries."""


def build_words_subquery(table: str = "text_lines", text_column: str = "value") -> str:
    """Build a subquery that tokenizes ``text_column`` of ``table`` into one row per ``word``."""
    tokens = f"string_split(lower(regexp_replace({text_column}, '[^a-zA-Z0-9 ]', '', 'g')), ' ')"
    return f"(SELECT * FROM (SELECT *, unnest({tokens}) AS word FROM {table}) WHERE word <> '')"


def _build_lines_subquery(table: str, key_column: str, text_column: str) -> str:
    return rf"(SELECT {key_column}, unnest(string_split_regex({text_column}, '[\r\n]')) AS value FROM {table})"


RANKED_WORDS = f"""
SELECT word, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, word) AS position
FROM {build_words_subquery(_build_lines_subquery("text_lines", "line_no", "value"))} GROUP BY word
"""

DOCUMENT_WORDS = f"""
SELECT word, count(*) AS count, count(DISTINCT doc_id) AS n_documents
FROM {build_words_subquery(_build_lines_subquery("documents", "doc_id", "text"))} GROUP BY word
"""

TOP_WORDS_BY_DAY = f"""
WITH counts AS (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date, word, count(*) AS count
    FROM {build_words_subquery()} WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT sent_date,
       CAST(row_number() OVER (PARTITION BY sent_date ORDER BY count DESC, word) AS INT)
           AS position,
       word, count
FROM counts QUALIFY position <= 20
"""

DELETED_CHARACTERS = """
SELECT unicode(deleted) AS code_point, count(*) AS n_occurrences, count(DISTINCT line_no) AS n_lines
FROM (SELECT line_no, unnest(regexp_extract_all(value, '[^a-zA-Z0-9 ]')) AS deleted FROM text_lines)
GROUP BY code_point
"""
