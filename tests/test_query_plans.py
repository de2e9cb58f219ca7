"""Test the physical plan properties that determine how queries scale."""

import re

import pytest

from centwise import allocate
from centwise.plans import (
    allocation,
    bonuses,
    changes,
    deliveries,
    estimates,
    exports,
    words,
)
from centwise.sources.catalog import load_events_and_totals
from tests.conftest import changed_settings

SINGLE_SHUFFLE_QUERIES = [
    allocation.allocate_by_weight,
    allocation.allocate_spread_remainder,
    allocation.allocate_with_cap,
    allocation.allocate_order_totals_to_lines,
    allocation.allocation_methods_mismatch,
    allocation.event_rank_in_group,
    allocation.first_pass_shares,
    allocation.group_event_lists,
    allocation.group_rounding_errors,
    allocation.group_running_totals,
    allocation.group_weight_totals,
    allocation.late_delivery_adjustments,
    bonuses.bonus_pool_by_pay,
    bonuses.top_bonuses_per_dept,
    changes.repeated_event_ids,
    estimates.approx_weight_quantiles,
    words.document_word_count,
    words.word_cleaning_losses,
    words.word_count_unicode,
]
NO_SHUFFLE_QUERIES = [
    bonuses.bonus_instalments,
    bonuses.employee_bonuses,
    bonuses.employee_bonuses_to_cent,
    exports.top_languages,
]


def named(query) -> str:
    return query.__name__


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain_query(query, *args) -> str:
        with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            query(spark, data_dir, *args).explain()
        return capsys.readouterr().out

    return explain_query


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize(
    "query", SINGLE_SHUFFLE_QUERIES + NO_SHUFFLE_QUERIES, ids=named
)
def test_plan_has_at_most_one_shuffle_and_no_python_udfs(plan, query):
    plan_text = plan(query)
    assert count_shuffles(plan_text) == (query in SINGLE_SHUFFLE_QUERIES)
    assert not re.search("Python|InArrow|InPandas", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        allocation.allocate_by_weight,
        bonuses.bonus_pool_by_pay,
        changes.reconcile_event_versions,
    ],
    ids=named,
)
@pytest.mark.usefixtures("large_scale_plans")
def test_large_scale_plans_use_only_equi_joins(plan, query):
    assert not re.search("Cartesian|NestedLoop", plan(query))


def test_large_totals_are_not_broadcast_and_events_are_shuffled_once(spark, plan):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        plan_text = plan(allocation.allocate_by_weight)
    assert "Broadcast" not in plan_text
    assert count_shuffles(plan_text) == 2


def test_events_bucketed_by_group_are_not_shuffled(spark, data_dir, plan, tmp_path):
    events, totals = load_events_and_totals(spark, data_dir)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events.write.bucketBy(n_buckets, "group_no").saveAsTable(
        "bucketed", path=f"{tmp_path}/events"
    )
    assert (
        count_shuffles(plan(lambda *_: allocate(spark.table("bucketed"), totals))) == 0
    )


def test_rate_lookup_is_broadcast_only_below_threshold(spark, plan):
    assert "BroadcastHashJoin" in plan(bonuses.employee_bonuses_to_cent)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in plan(bonuses.employee_bonuses_to_cent)


def test_group_filter_is_pushed_down_to_both_scans(plan):
    assert plan(allocation.allocate_single_group, 7).count("EqualTo(group_no,7)") == 2


def test_scans_prune_unused_columns(plan):
    assert "ReadSchema: struct<group_no:bigint>" in plan(estimates.approx_heavy_groups)
    assert "ReadSchema: struct<text:string>" in plan(words.document_word_count)


@pytest.mark.parametrize(
    "query", [bonuses.top_bonuses_per_dept, words.top_words_per_day], ids=named
)
def test_top_n_applies_partial_window_group_limit_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan(query))


@pytest.mark.usefixtures("large_scale_plans")
def test_hot_groups_are_filtered_at_scan_and_read_once_without_shuffle(plan):
    plan_text = plan(allocation.allocate_by_weight)
    assert len(re.findall(r"FileScan .*/hot-groups-", plan_text)) == 1
    assert len(re.findall(r"FileScan .*/weighted_events", plan_text)) == 1
    assert re.search(r"PushedFilters: \[.*Not\((In|EqualTo)\(group_no", plan_text)
    assert count_shuffles(plan_text) == 2


def test_allocation_job_returns_sorted_output_without_extra_shuffle(plan):
    assert count_shuffles(plan(deliveries.allocation_job_from_csv)) == 0
