"""Check that each named query expressible in SQL exactly matches its reference SQL result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from centwise.plans import (
    allocation,
    allocation_sql,
    bonuses,
    bonuses_sql,
    changes,
    changes_sql,
    custom_functions,
    deliveries,
    deliveries_sql,
    exports,
    exports_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.comparison import assert_matches_sql
from tests.conftest import NON_UTC_TIME_ZONE, LARGE_SCALE_PLANS, NO_PARTITION_COALESCING

QUERIES = {
    allocation.allocate_by_weight: allocation_sql.ALLOCATION,
    allocation.allocate_with_joins: allocation_sql.ALLOCATION,
    allocation.allocate_with_function: allocation_sql.ALLOCATION,
    allocation.allocation_methods_agreement: allocation_sql.METHOD_RECONCILIATION,
    allocation.first_pass_shares: allocation_sql.ROUGH_SHARES,
    allocation.allocate_single_group: allocation_sql.LARGEST_GROUP_ALLOCATION,
    allocation.allocate_deduplicated_events: allocation_sql.DEDUPLICATED_ALLOCATION,
    allocation.allocate_spread_remainder: allocation_sql.LARGEST_REMAINDER_ALLOCATION,
    allocation.allocate_with_cap: allocation_sql.CAPPED_ALLOCATION,
    allocation.allocate_order_totals_to_lines: allocation_sql.ORDER_LINE_ALLOCATION,
    allocation.group_event_lists: allocation_sql.EVENT_LISTS,
    allocation.allocate_from_group_records: allocation_sql.ALLOCATION,
    allocation.group_weight_totals: allocation_sql.WEIGHT_TOTALS,
    allocation.largest_event_per_group: allocation_sql.REMAINDER_RECIPIENTS,
    allocation.group_rounding_errors: allocation_sql.ROUNDING_ERRORS,
    allocation.remainder_distortion: allocation_sql.DISTORTED_REMAINDER_RECIPIENTS,
    allocation.allocation_control_totals: allocation_sql.CONTROL_TOTALS,
    allocation.unallocated_groups: allocation_sql.UNALLOCATED_GROUPS,
    allocation.unallocated_events: allocation_sql.UNALLOCATED_EVENTS,
    allocation.event_rank_in_group: allocation_sql.SHARE_RANKS,
    allocation.group_running_totals: allocation_sql.RUNNING_TOTALS,
    allocation.allocated_value_by_hour: allocation_sql.VALUE_BY_HOUR,
    allocation.allocation_methods_mismatch: allocation_sql.FLOAT_MISMATCHES,
    allocation.late_delivery_adjustments: allocation_sql.LATE_ADJUSTMENTS,
    custom_functions.apply_function_per_group: allocation_sql.CARRIED_FORWARD_ALLOCATION,
    custom_functions.apply_function_per_row: bonuses_sql.MONTHLY_ACCRUALS,
    deliveries.allocation_job_from_csv: deliveries_sql.DELIVERED_ALLOCATION,
    deliveries.events_csv_typed: deliveries_sql.TYPED_EVENTS,
    deliveries.groups_csv_typed: deliveries_sql.TYPED_GROUPS,
    deliveries.events_csv_quarantine: deliveries_sql.FAILED_FIELDS,
    deliveries.csv_typing_losses: deliveries_sql.CAST_LOSSES,
    deliveries.groups_csv_repeated_keys: deliveries_sql.DUPLICATE_GROUPS,
    deliveries.events_append_delivery: deliveries_sql.EVENTS_WITH_DELIVERY,
    changes.repeated_event_ids: changes_sql.DUPLICATE_EVENTS,
    changes.reconcile_event_versions: changes_sql.CORRECTION_EFFECTS,
    changes.events_upsert_corrections: changes_sql.CORRECTED_EVENTS,
    changes.group_totals_upsert_revisions: changes_sql.REVISED_TOTALS,
    changes.reallocate_changed_groups: changes_sql.UPDATED_ALLOCATION,
    exports.top_languages: exports_sql.TOP_LANGUAGES,
    exports.languages_parquet_csv_round_trip: exports_sql.LANGUAGES_FROM_FILES,
    exports.languages_lakehouse_round_trip: exports_sql.LANGUAGES,
    exports.languages_rerun_output: exports_sql.EXPORT_ATTEMPTS,
    exports.employees_csv_lossless_round_trip: exports_sql.EMPLOYEES,
    exports.events_sorted_export: exports_sql.SORTED_EVENTS,
    exports.allocation_csv_export: exports_sql.ALLOCATION_AS_TEXT,
    exports.allocation_publish_restart: exports_sql.VALUE_BY_DAY,
    bonuses.employee_bonuses: bonuses_sql.ROUND_FIGURE_BONUSES,
    bonuses.employee_bonuses_to_cent: bonuses_sql.CENT_BONUSES,
    bonuses.bonus_cost_by_dept: bonuses_sql.COST_BY_DEPT,
    bonuses.default_rate_depts: bonuses_sql.UNLISTED_DEPTS,
    bonuses.bonus_pool_by_pay: bonuses_sql.POOL_BONUSES,
    bonuses.top_bonuses_per_dept: bonuses_sql.LARGEST_BONUSES,
    bonuses.bonus_instalments: bonuses_sql.INSTALMENTS,
    words.word_count_text_files: words_sql.RANKED_WORDS,
    words.document_word_count: words_sql.DOCUMENT_WORDS,
    words.top_words_per_day: words_sql.TOP_WORDS_BY_DAY,
    words.word_cleaning_losses: words_sql.DELETED_CHARACTERS,
    streams.stream_word_count: streams_sql.WORD_COUNTS,
    streams.stream_word_count_restart: streams_sql.WORD_COUNTS_AROUND_STOP,
    streams.stream_word_count_reports: streams_sql.WORD_REPORTS,
    streams.stream_word_count_upsert: streams_sql.WORD_COUNTS_WITH_BATCHES,
    streams.stream_word_count_hourly: streams_sql.HOURLY_WORD_COUNTS,
    streams.stream_words_to_folder: streams_sql.NUMBERED_WORDS,
    streams.stream_events_csv_ingest: deliveries_sql.ACCEPTED_EVENTS,
    streams.stream_distinct_events: streams_sql.DISTINCT_EVENTS,
    streams.stream_group_weight_totals: streams_sql.PRICED_WEIGHT_TOTALS,
    streams.stream_allocation: allocation_sql.ALLOCATION,
}

# Map each dataset to its directory fixture and the Spark settings to run with.
CASES = {
    "stored_tables": ("data_dir", {}),
    "awkward_tables": (
        "awkward_dir",
        LARGE_SCALE_PLANS | NO_PARTITION_COALESCING | NON_UTC_TIME_ZONE,
    ),
    "empty_tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small query leaves cores idle."""

    def compare(query, input_dir: str, settings: dict) -> None:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        assert_matches_sql(query(session, input_dir), QUERIES[query], input_dir)

    # Initialize PySpark's callback server up front; its lazy startup is not thread-safe.
    spark.readStream.load(format="rate").writeStream.foreachBatch(print)
    tests = [item for item in request.session.items if item.path == request.path]
    pool, futures = ThreadPoolExecutor(4), {}
    for query, case in (
        map(test.callspec.params.get, ("query", "case")) for test in tests
    ):
        fixture_name, settings = CASES[case]
        input_dir = request.getfixturevalue(fixture_name)
        futures[query, case] = pool.submit(compare, query, input_dir, settings)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(comparisons, query, case):
    comparisons[query, case].result()
