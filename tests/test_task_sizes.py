"""Tests for the number of rows that operators scan and shuffle, in total and per task."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import col, expr, lit

from centwise import allocate
from centwise.jobs.maintenance import Ledger, reallocate_groups
from centwise.operators import skew
from centwise.operators.allocation_deltas import compute_late_adjustments
from centwise.operators.allocation_functions import (
    PAYOUTS_SCHEMA,
    allocate_by_function,
    carry_rounding_forward,
)
from centwise.operators.allocation_joins import allocate_by_joins
from centwise.operators.allocation_rules import allocate_capped
from centwise.operators.allocation_views import value_by_hour
from centwise.operators.callbacks import apply_per_page
from centwise.operators.changes import find_duplicate_events
from centwise.operators.records import allocate_records, nest_events
from centwise.schemas import WEIGHT
from centwise.sources.scratch import materialize
from centwise.sources.versioned import VersionedTable
from tests.comparison import collect_multiset
from tests.conftest import changed_settings

N_ROWS, N_GROUPS, ROWS_PER_TASK = 12_000, 300, 500
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "3000"}
SMALL_TASK_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.centwise.rowsPerTask": str(ROWS_PER_TASK),
    skew.HOT_GROUP_ROWS_SETTING: "2000",
}

# Avoid a literal: Spark would optimize it out of the grouping keys, unlike a stored column.
SINGLE_GROUP_EXPR = f"id DIV {N_ROWS}"

parametrize_group_distributions = pytest.mark.parametrize(
    "group_no", [f"id % {N_GROUPS}", SINGLE_GROUP_EXPR]
)


def generate_events(spark, group_expr=f"id % {N_GROUPS}"):
    return spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id",
        "timestamp_seconds(id) AS event_time",
        f"bigint({group_expr}) AS group_no",
        "cast(1 + id % 7 AS DECIMAL(16,4)) AS weight",
    )


@pytest.fixture
def totals(spark):
    groups = spark.range(N_GROUPS)
    return groups.selectExpr(
        "id AS group_no", "cast(id + 10 AS DECIMAL(16,2)) AS total_value"
    )


def collect_task_metrics(spark, action) -> list[tuple]:
    """Run ``action`` and return the stage ID and metrics of each task."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    results = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        results += [
            (stage_id, metrics.get()) for metrics in task_metrics if metrics.isDefined()
        ]
    return results


def count_shuffled_rows_per_task(spark, action) -> list[int]:
    """Run ``action`` and return the number of shuffle records read by each task."""
    return [
        metrics.shuffleReadMetrics().recordsRead()
        for _, metrics in collect_task_metrics(spark, action)
    ]


def count_input_rows(spark, action) -> int:
    """Run ``action`` and return the total number of rows read from files."""
    return sum(
        metrics.inputMetrics().recordsRead()
        for _, metrics in collect_task_metrics(spark, action)
    )


def count_sort_aggregate_rows_per_task(spark, action) -> list[int]:
    """Run ``action`` and return the number of rows read by each task in a SortAggregate stage."""
    status_store = spark.sparkContext._jsc.sc().statusStore()

    def has_sort_aggregate(stage_id: int) -> bool:
        operators = (
            status_store.operationGraphForStage(stage_id).rootCluster().childClusters()
        )
        return any(
            operators.apply(i).name() == "SortAggregate"
            for i in range(operators.size())
        )

    return [
        metrics.inputMetrics().recordsRead()
        + metrics.shuffleReadMetrics().recordsRead()
        for stage_id, metrics in collect_task_metrics(spark, action)
        if has_sort_aggregate(stage_id)
    ]


def get_max_shuffled_rows_per_task(spark, build_df) -> int:
    """Return the maximum shuffle records read by any task when run with too few partitions."""
    with changed_settings(spark, SMALL_TASK_CONF):
        return max(count_shuffled_rows_per_task(spark, lambda: build_df().toArrow()))


def test_reallocation_shuffles_events_once_and_no_stored_rows(spark, totals, tmp_path):
    events = generate_events(spark)
    initial_events = events.where("id < 9000 OR group_no < 50")
    table = VersionedTable.create(
        allocate(initial_events, totals), str(tmp_path), ["group_no"], 3
    )
    affected_groups = materialize(
        totals.where("group_no >= 50").select("group_no"), "touched"
    )
    with changed_settings(spark, NO_BROADCAST_CONF):
        shuffled_counts = count_shuffled_rows_per_task(
            spark, lambda: reallocate_groups(table, events, totals, affected_groups)
        )
    assert N_ROWS <= sum(shuffled_counts) < 1.5 * N_ROWS
    assert collect_multiset(table.read()) == collect_multiset(allocate(events, totals))


def test_each_reallocation_task_writes_to_one_bucket(spark, totals, tmp_path):
    events = generate_events(spark)
    table = VersionedTable.create(
        allocate(events, totals), str(tmp_path), ["group_no"], 3
    )
    reallocate_groups(table, events, totals, totals.select("group_no"))
    partition_ids = [
        file.name.split("-")[1] for file in tmp_path.glob("_version-2/rows/*/*.parquet")
    ]
    assert len(partition_ids) == len(set(partition_ids)) >= 3


def test_ledger_create_evaluates_input_events_once(spark, totals, tmp_path):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(batch.num_rows)
            yield batch

    events = generate_events(spark)
    Ledger.create(
        events.mapInArrow(count_rows, events.schema), totals, f"{tmp_path}/ledger"
    )
    assert n_computed.value == N_ROWS


def test_ledger_applies_corrections_in_five_scans(spark, totals, tmp_path):
    events = generate_events(spark)
    ledger = Ledger.create(events, totals, f"{tmp_path}/ledger")
    reassigned_events = events.where("id < 200").withColumn("group_no", expr("id % 7"))
    corrections = materialize(
        reassigned_events.selectExpr("id AS change_no", "*"), "corrections"
    )
    empty_revisions = totals.selectExpr("group_no AS change_no", "*").limit(0)
    # The threshold is high enough to broadcast the correction IDs, but not the full rows.
    with changed_settings(spark, SMALL_BROADCAST_CONF):
        n_input_rows = count_input_rows(
            spark, lambda: ledger.apply(corrections, empty_revisions)
        )
    assert n_input_rows < 6 * N_ROWS
    corrected_events = events.where("id >= 200").union(reassigned_events)
    assert collect_multiset(ledger.allocation.read()) == collect_multiset(
        allocate(corrected_events, totals)
    )


@pytest.mark.parametrize("words", [1, 8, 2**19])
@pytest.mark.usefixtures("large_scale_plans")
def test_bitmap_anti_join_is_exact_despite_hash_collisions(spark, monkeypatch, words):
    monkeypatch.setattr(skew, "_BITMAP_WORDS", words)
    events = generate_events(spark, f"nullif(if(id % 3 = 0, 4, id % {N_GROUPS}), 1)")
    excluded_keys = spark.range(0, 400, 2).selectExpr("int(nullif(id, 0)) AS group_no")
    expected = events.join(excluded_keys, "group_no", "anti").select(*events.columns)
    assert collect_multiset(
        skew.bitmap_anti_join(events, excluded_keys, ["group_no"])
    ) == collect_multiset(expected)


def test_bitmap_anti_join_above_broadcast_threshold_scans_keys_and_rows_once_each(
    spark,
):
    events = materialize(generate_events(spark), "stored")
    excluded_keys = materialize(
        spark.range(50, 1050, numPartitions=1).toDF("group_no"), "removed"
    )
    with changed_settings(spark, SMALL_BROADCAST_CONF):
        assert not skew.is_broadcastable(excluded_keys)
        n_input_rows = count_input_rows(
            spark,
            lambda: skew.bitmap_anti_join(
                events, excluded_keys, ["group_no"]
            ).toArrow(),
        )
    assert n_input_rows < 2.2 * N_ROWS


@pytest.mark.parametrize(
    ("words", "step", "shuffles"),
    [
        pytest.param(2**19, 2, False, id="no key in doubt"),
        pytest.param(8, 2, False, id="few keys in doubt"),
        pytest.param(1, 1, False, id="only null stays"),
        pytest.param(1, 2, True, id="too many keys in doubt"),
    ],
)
def test_bitmap_anti_join_preserves_null_keys_and_duplicates(
    spark, monkeypatch, words, step, shuffles
):
    monkeypatch.setattr(skew, "_BITMAP_WORDS", words)
    events = generate_events(spark, f"nullif(if(id % 3 = 0, 4, id % {N_GROUPS}), 1)")
    stored_events = materialize(events.union(events), "stored")
    keys = spark.range(0, 4000, step, 1).selectExpr("int(nullif(id, 398)) AS group_no")
    excluded_keys = materialize(keys, "removed")
    with changed_settings(spark, SMALL_BROADCAST_CONF):
        assert not skew.is_broadcastable(excluded_keys)
        result = skew.bitmap_anti_join(stored_events, excluded_keys, ["group_no"])
        assert any(count_shuffled_rows_per_task(spark, result.toArrow)) == shuffles
    assert result.columns == stored_events.columns
    assert collect_multiset(result) == collect_multiset(
        stored_events.join(excluded_keys, "group_no", "anti").select(
            *stored_events.columns
        )
    )


def test_find_duplicate_events_has_bounded_task_size(spark):
    events = generate_events(spark).selectExpr("*", "1 AS batch_no")
    assert (
        get_max_shuffled_rows_per_task(spark, lambda: find_duplicate_events(events))
        < 2 * ROWS_PER_TASK
    )


def test_compute_late_adjustments_has_bounded_task_size(spark, totals):
    events = generate_events(spark)
    max_rows = get_max_shuffled_rows_per_task(
        spark, lambda: compute_late_adjustments(events, totals, events["id"] > 9000)
    )
    assert max_rows < 2 * ROWS_PER_TASK


def test_oversized_groups_are_hot_regardless_of_group_count(spark):
    events = generate_events(spark, "if(id < 10000, id % 100, id)")
    settings = {skew.HOT_GROUP_ROWS_SETTING: "20", "spark.centwise.rowsPerTask": "100"}
    with changed_settings(spark, settings):
        is_hot = skew.find_hot_groups(events, ["group_no"])
    assert events.where(is_hot).count() == 10_000


@parametrize_group_distributions
def test_allocate_capped_has_bounded_task_size(spark, totals, group_no):
    events = generate_events(spark, group_no)
    assert (
        get_max_shuffled_rows_per_task(spark, lambda: allocate_capped(events, totals))
        < 2 * ROWS_PER_TASK
    )


def test_duplicate_events_keep_task_size_bounded_and_results_consistent(spark, totals):
    events = generate_events(spark, SINGLE_GROUP_EXPR).withColumn(
        "id", expr("if(id % 3 = 0, 0, id)")
    )
    for build_df in (
        lambda: allocate_capped(events, totals),
        lambda: compute_late_adjustments(events, totals, col("id") > 9000),
    ):
        assert get_max_shuffled_rows_per_task(spark, build_df) < 2 * ROWS_PER_TASK
        with changed_settings(spark, SMALL_TASK_CONF):
            small_task_result = collect_multiset(build_df())
        assert small_task_result == collect_multiset(build_df())


@parametrize_group_distributions
def test_allocate_by_function_has_bounded_task_size(spark, totals, group_no):
    events = generate_events(spark, group_no)
    max_rows = get_max_shuffled_rows_per_task(
        spark, lambda: allocate_by_function(events, totals, page_size=25)
    )
    assert max_rows < 2 * ROWS_PER_TASK


@parametrize_group_distributions
def test_apply_per_page_has_bounded_task_size(spark, totals, group_no):
    def build_payouts():
        events = generate_events(spark, group_no)
        return apply_per_page(
            events, totals, carry_rounding_forward, PAYOUTS_SCHEMA, page_size=25
        )

    assert get_max_shuffled_rows_per_task(spark, build_payouts) < 2 * ROWS_PER_TASK


def test_apply_per_page_handles_duplicate_events_with_bounded_task_size(spark, totals):
    first_event = generate_events(spark).first()
    constant_columns = {
        name: lit(first_event[name]) for name in ("id", "event_time", "weight")
    }
    duplicates = materialize(
        generate_events(spark, SINGLE_GROUP_EXPR).withColumns(constant_columns),
        "copies",
    )

    def build_payouts():
        return apply_per_page(
            duplicates, totals, carry_rounding_forward, PAYOUTS_SCHEMA, page_size=25
        )

    assert get_max_shuffled_rows_per_task(spark, build_payouts) < 2 * ROWS_PER_TASK
    with changed_settings(spark, SMALL_TASK_CONF):
        small_task_result = collect_multiset(build_payouts())
    assert small_task_result == collect_multiset(build_payouts())


def test_oversized_pages_run_in_separate_tasks(spark, totals):
    def build_payouts():
        events = generate_events(spark, SINGLE_GROUP_EXPR)
        return apply_per_page(
            events, totals, carry_rounding_forward, PAYOUTS_SCHEMA, ROWS_PER_TASK + 100
        )

    assert get_max_shuffled_rows_per_task(spark, build_payouts) < 2 * ROWS_PER_TASK


@parametrize_group_distributions
def test_nest_events_and_allocate_records_have_bounded_task_size(
    spark, totals, group_no
):
    def build_allocation():
        records = nest_events(generate_events(spark, group_no), totals, page_size=10)
        return allocate_records(materialize(records, "records"))

    assert get_max_shuffled_rows_per_task(spark, build_allocation) < 2 * ROWS_PER_TASK


def test_allocate_by_joins_assigns_remainders_without_shuffling_ledger(spark, totals):
    weight = expr(f"cast(if(id < {2 * N_GROUPS}, -50, 1 + id % 7) AS DECIMAL(16,4))")
    events = generate_events(spark).withColumn("weight", weight)
    with changed_settings(spark, NO_BROADCAST_CONF):
        allocation = allocate_by_joins(events, totals)
        assert sum(count_shuffled_rows_per_task(spark, allocation.toArrow)) < N_ROWS / 2
    assert collect_multiset(allocation) == collect_multiset(allocate(events, totals))


def test_value_by_hour_has_bounded_task_size(spark, totals):
    events = generate_events(spark, f"if(id % 3 = 0, 0, id % {N_GROUPS})")
    assert (
        get_max_shuffled_rows_per_task(spark, lambda: value_by_hour(events, totals))
        < 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    ("weight", "n_largest"), [("1 + 999 * int(id = 7)", 1), ("1", N_ROWS)]
)
def test_only_largest_shares_of_hot_group_are_sorted(spark, totals, weight, n_largest):
    events = generate_events(spark, SINGLE_GROUP_EXPR).withColumn(
        "weight", expr(weight).cast(WEIGHT)
    )
    with changed_settings(spark, SMALL_TASK_CONF):
        row_counts = count_sort_aggregate_rows_per_task(
            spark, lambda: value_by_hour(events, totals).toArrow()
        )
    assert max(row_counts) < 2 * ROWS_PER_TASK
    assert n_largest <= sum(row_counts) < n_largest + 100


def test_hot_group_results_are_independent_of_task_size(spark, totals):
    # Weights by group: 0 is all null, 1 all tied, 2 tied in absolute value, 3 has its maximum last.
    weights = "array(NULL, 1, if(id % 1000 = 2, if(id < 4000, -900, 900), 1), id * id)"
    weight = expr(f"{weights}[int(group_no)]").cast(WEIGHT)
    events = generate_events(spark, "id % 4").withColumn("weight", weight)
    for build_df in (
        lambda: allocate(events, totals),
        lambda: compute_late_adjustments(events, totals, col("id") > 9000),
    ):
        with changed_settings(spark, SMALL_TASK_CONF):
            small_task_result = collect_multiset(build_df())
        assert small_task_result == collect_multiset(build_df())
