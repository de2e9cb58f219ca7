"""The validated end-to-end allocation job for CSV deliveries, and jobs that clean its input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from centwise.errors import DataQualityError
from centwise.jobs.outcome import JobResult
from centwise.operators.allocation import (
    allocate,
    join_group_totals,
    with_shares,
    with_values,
)
from centwise.operators.allocation_methods import METHODS
from centwise.operators.audit import compute_control_totals, events_left_out
from centwise.operators.changes import latest_versions
from centwise.operators.ordering import range_partition_and_sort
from centwise.operators.reconcile import (
    reconcile_tables,
    count_row_occurrences,
    union_tables,
)
from centwise.operators.text_fields import cast_to_schema, deduplicate_group_totals
from centwise.schemas import ALLOCATION, EVENTS, GROUP_TOTALS, PROBLEM, RAW_LINE
from centwise.sources import storage
from centwise.sources.deliveries import read_by_header, with_row_no
from centwise.sources.parquet_files import write_parquet
from centwise.sources.scratch import checkpoint, materialize, scratch_scope

DELIVERY_ORDER = ["group_no", "event_time", "id"]
VALIDATION_METHODS = ("joins", "function")


def run_allocation(
    spark: SparkSession,
    events_csv: str,
    groups_csv: str,
    output_path: str,
    *,
    check_by: str = "joins",
    multiline: bool = False,
) -> JobResult:
    """Allocate the totals in ``groups_csv`` to events in ``events_csv`` and validate the result.

    Under ``output_path``, writes ``allocation`` (sorted by group, time and id), per-group
    ``rounding_errors``, ``damaged_lines`` (malformed lines excluded from either input) and finally
    ``report.json``. Nothing is written unless the control totals balance and the independent method
    ``check_by`` produces identical rows. The returned rows are also sorted.

    Args:
        multiline: allow line breaks inside quoted fields; limits parallelism to one task per file.
    """
    if check_by not in VALIDATION_METHODS:
        raise ValueError(
            f"check_by must be one of {VALIDATION_METHODS}, not {check_by!r}"
        )
    allocation_path = f"{output_path}/allocation"
    errors_path = f"{output_path}/rounding_errors"
    malformed_path = f"{output_path}/damaged_lines"
    report_path = f"{output_path}/report.json"
    storage.require_paths_absent(
        spark, allocation_path, errors_path, malformed_path, report_path
    )
    raw_events_df = read_by_header(spark, events_csv, EVENTS, multiline=multiline)
    raw_groups_df = with_row_no(
        read_by_header(spark, groups_csv, GROUP_TOTALS, multiline=multiline)
    )

    with scratch_scope():
        typed_df = cast_to_schema(raw_events_df, EVENTS).select(
            *EVENTS.names, PROBLEM, RAW_LINE
        )
        staged_events_df = materialize(typed_df, "events")
        events_df = staged_events_df.select(*EVENTS.names)
        totals_df = materialize(
            deduplicate_group_totals(raw_groups_df).select(*GROUP_TOTALS.names),
            "totals",
        )
        with_shares_df = materialize(
            allocate(events_df, totals_df, keep_share=True), "allocation"
        )
        allocation_df = with_shares_df.drop("share")

        metrics = (
            compute_control_totals(events_df, totals_df, with_shares_df)
            .first()
            .asDict()
        )
        allocations = {
            "windows": allocation_df,
            check_by: METHODS[check_by](events_df, totals_df),
        }
        method_metrics = reconcile_allocations(
            allocations, storage.unique_name(f"{output_path}/disputed")
        )

        write_parquet(
            _get_booked_rounding_errors(with_shares_df, totals_df), errors_path
        )
        malformed_df = _union_malformed_lines(
            events=staged_events_df, groups=raw_groups_df
        )
        metrics["n_damaged_lines"] = write_parquet(malformed_df, malformed_path).count()
        sorted_df = checkpoint(range_partition_and_sort(allocation_df, DELIVERY_ORDER))
        write_parquet(sorted_df, allocation_path)
    result = JobResult.logged(
        "allocation", sorted_df, **metrics, methods=method_metrics
    )
    storage.create_text(spark, report_path, result.report_as_json())
    return result


def reconcile_allocations(
    allocations: Mapping[str, DataFrame], mismatches_path: str
) -> list[dict]:
    """Check that two allocations match; return each one's row count, total and unmatched count.

    If they differ, write the mismatched rows to ``mismatches_path``, with their occurrence counts
    in ``n_<method>`` columns, and raise :class:`~centwise.errors.DataQualityError`.
    """
    summary_rows = reconcile_tables(allocations, label="method", amount="value").take(
        len(allocations)
    )
    metrics = [row.asDict() for row in summary_rows]
    if any(row.n_unmatched for row in summary_rows):
        left_method, right_method = allocations
        mismatches_df = count_row_occurrences(**allocations).where(
            f"n_{left_method} != n_{right_method}"
        )
        write_parquet(mismatches_df, mismatches_path)
        raise DataQualityError(
            f"the allocation methods disagree: {metrics}; see {mismatches_path}"
        )
    return metrics


def _union_malformed_lines(**inputs: DataFrame) -> DataFrame:
    malformed_by_input = {
        name: df.select(PROBLEM, RAW_LINE).dropna() for name, df in inputs.items()
    }
    return union_tables(malformed_by_input, "input")


def _get_booked_rounding_errors(
    with_shares_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    adjusted_df = with_shares_df.where("value != share").join(totals_df, "group_no")
    return adjusted_df.selectExpr(
        "group_no", "total_value", "value - share AS rounding_error", "id"
    )


def allocate_latest_versions(events_df: DataFrame, totals_df: DataFrame) -> JobResult:
    """Allocate to the latest version of each event, so a redelivered event gets only one share.

    Deduplication reuses the allocation's shuffle. The report includes the number of duplicate rows
    removed from the groups in ``totals_df``.
    """
    latest_df = join_group_totals(events_df, totals_df).transform(latest_versions)
    allocation_df = with_values(with_shares(latest_df)).select(
        *ALLOCATION.names, "n_rows"
    )
    materialized_df = materialize(allocation_df, "allocation")
    n_removed = materialized_df.agg(zeroifnull(F.sum(col("n_rows") - 1))).first()[0]
    return JobResult.logged(
        "deduplicated allocation", materialized_df.drop("n_rows"), n_removed=n_removed
    )


def quarantine_unallocated(
    events_df: DataFrame, totals_df: DataFrame, output_path: str
) -> JobResult:
    """Write unallocated events to ``output_path`` and count them by reason."""
    unallocated_df = write_parquet(events_left_out(events_df, totals_df), output_path)
    counts_by_reason = dict(unallocated_df.groupBy("reason").count().collect())
    return JobResult.logged("unallocated events", unallocated_df, **counts_by_reason)
