"""Write the languages table, sorted by user count descending, as files or a transactional table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from centwise.jobs.outcome import JobResult
from centwise.operators.reconcile import union_tables
from centwise.operators.text_fields import cast_to_schema
from centwise.operators.validation import enforce_schema
from centwise.schemas import LANGUAGES
from centwise.sources import lakehouse, storage
from centwise.sources.formats import CSV, PARQUET, round_trip

VIEW = "declared_languages"

# Range partitioning orders rows across files. The input partition ID splits up skewed sort keys.
_SORT_BY_USERS_SQL = """
SELECT language, num_users
FROM (
    SELECT /*+ REPARTITION_BY_RANGE({files} unpopularity, source) */ *
    FROM (SELECT *, ~num_users AS unpopularity, spark_partition_id() AS source FROM {view})
)
SORT BY num_users DESC
"""


def sort_languages(languages: DataFrame, files: int | None = None) -> DataFrame:
    """Enforce the schema, register the ``declared_languages`` temp view, and sort by user count."""
    enforce_schema(languages, LANGUAGES).createOrReplaceTempView(VIEW)
    partitions_arg = "" if files is None else f"{files:d},"
    return languages.sparkSession.sql(
        _SORT_BY_USERS_SQL.format(files=partitions_arg, view=VIEW)
    )


def store_as_files(
    languages: DataFrame, output_dir: str, files: int | None = 1
) -> JobResult:
    """Write sorted rows to ``<output_dir>/parquet`` and ``<output_dir>/csv``, and read both back.

    The result is the union of both, tagged with ``stored_as``. CSV reads an empty name as null.

    Args:
        files: the number of files per directory. Pass None for a large table to let Spark choose.
    """
    paths = {fmt: f"{output_dir}/{fmt}" for fmt in (PARQUET, CSV)}
    storage.require_paths_absent(languages.sparkSession, *paths.values())
    sorted_df = sort_languages(languages, files)
    stored_dfs = {fmt: round_trip(sorted_df, path, fmt) for fmt, path in paths.items()}
    union_df = union_tables(
        {**stored_dfs, CSV: cast_to_schema(stored_dfs[CSV], LANGUAGES)}, "stored_as"
    )
    stages = {"input": languages, "sorted": sorted_df, **stored_dfs}
    return JobResult.logged(
        "languages as files", union_df, schemas=_get_schema_ddls(stages)
    )


def store_as_table(
    languages: DataFrame,
    path: str,
    table_format: str = lakehouse.DELTA,
    fallback: str | None = None,
) -> JobResult:
    """Create the sorted table at ``path`` and read it back. The report includes the format used.

    If ``table_format`` is not installed, ``fallback`` is used; without one the job fails.
    """
    resolved_format = lakehouse.choose_format(
        languages.sparkSession, table_format, fallback
    )
    sorted_df = sort_languages(languages)
    stored_df = round_trip(sorted_df, path, resolved_format)
    stages = {"input": languages, "sorted": sorted_df, "stored": stored_df}
    return JobResult.logged(
        "languages as table",
        stored_df,
        format=resolved_format,
        schemas=_get_schema_ddls(stages),
    )


def _get_schema_ddls(stages: dict[str, DataFrame]) -> dict[str, str]:
    return {stage: df.schema.toDDL() for stage, df in stages.items()}
