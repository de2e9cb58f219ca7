"""Jobs that load CSV deliveries read by :mod:`~centwise.sources.deliveries` into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    isnull,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from centwise.errors import DataQualityError
from centwise.jobs.outcome import JobResult
from centwise.operators.text_fields import (
    cast_to_schema,
    find_failed_fields,
    deduplicate_group_totals,
    split_by_validity,
)
from centwise.schemas import EVENTS, PROBLEM, RAW_LINE
from centwise.sources import storage
from centwise.sources.deliveries import count_data_lines, read_by_header, with_row_no
from centwise.sources.parquet_files import write_parquet
from centwise.sources.scratch import materialize, scratch_scope
from centwise.sources.versioned import VersionedTable


def write_typed_events(delivery_df: DataFrame, output_path: str) -> DataFrame:
    """Cast and write every row of an events delivery; unparseable fields become null."""
    return write_parquet(
        cast_to_schema(delivery_df, EVENTS).drop(PROBLEM, RAW_LINE), output_path
    )


def load_raw_events(
    spark: SparkSession, input_path: str, output_path: str
) -> JobResult:
    """Load events from a CSV file or folder and reconcile the row counts.

    Well-formed lines are cast and written to ``<output_path>/events``; unparseable fields become
    null. Lines with invalid quoting or the wrong field count go to ``<output_path>/quarantine``
    with their error and raw text. The two row counts must sum to the input's data line count.
    The result contains the rows of both outputs.
    """
    events_path = f"{output_path}/events"
    quarantine_path = f"{output_path}/quarantine"
    storage.require_paths_absent(spark, events_path, quarantine_path)
    with scratch_scope():
        delivery_df = with_row_no(read_by_header(spark, input_path, EVENTS))
        typed_df = materialize(cast_to_schema(delivery_df, EVENTS), "typed-lines")
        well_formed_df = typed_df.where(isnull(PROBLEM)).select("row_no", *EVENTS.names)
        malformed_df = typed_df.where(isnotnull(PROBLEM)).select(
            "row_no", PROBLEM, RAW_LINE
        )
        events_df = write_parquet(well_formed_df, events_path)
        quarantine_df = write_parquet(malformed_df, quarantine_path)
    counts = _reconcile_row_counts(
        events_df, quarantine_df, count_data_lines(spark, input_path)
    )
    combined_df = events_df.unionByName(quarantine_df, allowMissingColumns=True)
    return JobResult.logged("raw events delivery", combined_df, **counts)


def write_typed_groups(delivery_df: DataFrame, output_path: str) -> JobResult:
    """Cast a groups delivery and write one total per group to ``<output_path>/groups``.

    Rows without a valid group key and duplicates after a group's first row are written to
    ``<output_path>/set_aside`` with their raw values.
    """
    groups_path = f"{output_path}/groups"
    rejected_path = f"{output_path}/set_aside"
    storage.require_paths_absent(delivery_df.sparkSession, groups_path, rejected_path)
    groups_df = write_parquet(deduplicate_group_totals(delivery_df), groups_path)
    rejected_df = write_parquet(
        delivery_df.join(groups_df, "row_no", "anti"), rejected_path
    )
    return JobResult.logged(
        "groups delivery", groups_df, n_set_aside=rejected_df.count()
    )


def quarantine_events(
    delivery_df: DataFrame, output_path: str, n_lines: int | None = None
) -> JobResult:
    """Split an events delivery into ``<output_path>/accepted`` and ``<output_path>/quarantine``.

    Accepted rows are cast to the schema; quarantined rows keep their raw values. The result lists
    every field that failed validation.

    Args:
        n_lines: expected total row count of both outputs. For files, pass a count independent of
            the CSV parser, such as :func:`~centwise.sources.deliveries.count_data_lines`.
    """
    accepted_path = f"{output_path}/accepted"
    quarantine_path = f"{output_path}/quarantine"
    storage.require_paths_absent(
        delivery_df.sparkSession, accepted_path, quarantine_path
    )
    valid_df, invalid_df = split_by_validity(delivery_df, EVENTS)
    accepted_df = write_parquet(valid_df, accepted_path)
    quarantine_df = write_parquet(invalid_df, quarantine_path)
    counts = _reconcile_row_counts(
        accepted_df, quarantine_df, delivery_df.count() if n_lines is None else n_lines
    )
    return JobResult.logged(
        "events delivery", find_failed_fields(quarantine_df, EVENTS), **counts
    )


def append_delivery(events_table: VersionedTable, delivery_df: DataFrame) -> JobResult:
    """Cast a delivery and append it to the events table with the next ``batch_no``.

    The append is idempotent: deliveries are identified by a content hash, regardless of file name.
    """
    label = f"delivery-{_fingerprint(delivery_df)}"
    is_new = not events_table.has(label)
    if is_new:
        batch_no = events_table.read().agg(zeroifnull(F.max("batch_no")) + 1).scalar()
        typed_df = cast_to_schema(delivery_df, EVENTS).select(
            *EVENTS.names, batch_no.alias("batch_no")
        )
        events_table.append(typed_df, label)
    return JobResult.logged("append delivery", events_table.read(), appended=is_new)


def _reconcile_row_counts(
    accepted_df: DataFrame, quarantine_df: DataFrame, n_lines: int
) -> dict[str, int]:
    n_accepted = accepted_df.count()
    n_quarantined = quarantine_df.count()
    if n_accepted + n_quarantined != n_lines:
        raise DataQualityError(
            f"of {n_lines} lines, {n_accepted} were accepted and {n_quarantined} not"
        )
    return {"n_accepted": n_accepted, "n_quarantined": n_quarantined}


def _fingerprint(df: DataFrame) -> str:
    """Return a content hash that is independent of row and column order."""
    row_hash = xxhash64(to_json(struct(*sorted(df.columns))))
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
    return f"{n_rows}_{hash_sum or 0}"
