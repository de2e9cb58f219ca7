"""Test that partitions stay balanced under skew, with one group holding a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from centwise import allocate
from centwise.errors import SchemaMismatchError
from centwise.operators import allocation_rules, allocation_views
from centwise.operators.ordering import (
    add_row_numbers,
    range_partition_and_sort,
    get_top_n_rows,
)
from centwise.operators.skew import (
    HOT_GROUP_ROWS_SETTING,
    find_hot_groups,
    skew_aware_join,
)
from tests.comparison import collect_multiset, collect_rows
from tests.conftest import changed_settings
from tests.frames import create_df

N_ROWS, N_GROUPS, HOT_GROUP = 24_000, 500, 0

pytestmark = pytest.mark.usefixtures("large_scale_plans", "many_slices")


@pytest.fixture
def events(spark):
    """Return skewed events in which every third row is a duplicate of the same event."""
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id",
        "timestamp_seconds(if(id % 3 = 0, 0, id % 50)) AS event_time",
        f"if(id % 3 = 0, {HOT_GROUP}, 1 + id % {N_GROUPS}) AS group_no",
        "cast(if(id % 3 = 0, 1, 1 + id % 7) AS DECIMAL(16,4)) AS weight",
    )


@pytest.fixture
def totals(spark):
    group_ids_df = spark.range(N_GROUPS + 1)
    return group_ids_df.selectExpr(
        "id AS group_no", "cast(id + 10 AS DECIMAL(16,2)) AS total_value"
    )


def get_max_task_row_fraction(df) -> float:
    """Return the largest fraction of rows computed by a single task."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def collect_hot_keys(df, key="group_no") -> set:
    is_hot = find_hot_groups(df, [key])
    return (
        set()
        if is_hot is None
        else {row[0] for row in collect_rows(df.where(is_hot).select(key))}
    )


def test_plain_window_puts_hot_group_in_one_partition(events):
    windowed_df = events.withColumn(
        "n", count("*").over(Window.partitionBy("group_no"))
    )
    assert get_max_task_row_fraction(windowed_df) > 1 / 3


@pytest.mark.parametrize(
    "operator",
    [
        allocate,
        allocation_rules.allocate_largest_remainder,
        allocation_views.rank_by_share,
        allocation_views.running_totals,
        pytest.param(
            lambda events, totals: skew_aware_join(events, totals, ["group_no"]),
            id="join",
        ),
        pytest.param(
            lambda events, _: range_partition_and_sort(events, ["group_no", "id"]),
            id="sort",
        ),
    ],
)
def test_operators_distribute_hot_group_across_partitions(events, totals, operator):
    assert get_max_task_row_fraction(operator(events, totals)) < 0.2


def test_detects_hot_groups_by_sampling(spark, events):
    with changed_settings(spark, {HOT_GROUP_ROWS_SETTING: "2000"}):
        assert collect_hot_keys(events) == {HOT_GROUP}


def test_group_below_row_threshold_is_not_hot(spark, events):
    with changed_settings(spark, {HOT_GROUP_ROWS_SETTING: str(N_ROWS)}):
        assert collect_hot_keys(events) == set()


def test_large_groups_are_not_hot_with_many_groups_per_partition(spark):
    assert (
        collect_hot_keys(spark.range(N_ROWS).selectExpr("id % 100 AS group_no"))
        == set()
    )


def test_detects_null_hot_key(events):
    assert collect_hot_keys(
        events.selectExpr(f"nullif(group_no, {HOT_GROUP}) AS group_no")
    ) == {None}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_with_narrower_key_type(events, totals, how):
    right_df = totals.where("group_no < 250").selectExpr("int(group_no)", "total_value")
    joined_df = skew_aware_join(events, right_df, ["group_no"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        events.join(right_df, "group_no", how)
    )


def test_salted_join_shuffles_each_side_once(events, totals, capsys):
    skew_aware_join(events, totals, ["group_no"]).explain()
    assert capsys.readouterr().out.count("Exchange ") == 2


def test_rejects_collated_keys_whose_equal_values_hash_differently(spark):
    with pytest.raises(SchemaMismatchError, match="spelled alike"):
        find_hot_groups(spark.sql("SELECT 'a' COLLATE UTF8_LCASE AS dept"), ["dept"])


@pytest.mark.parametrize("slices", [None, 1, 5])
def test_distributed_row_numbering_matches_single_window(events, slices):
    order_by = [desc("event_time"), "id"]
    df = events.withColumns(
        {"half": expr("nullif(id % 2, 1)"), "x": expr("nullif(id, 5)")}
    )
    numbered_df = add_row_numbers(
        df, order_by, keys=["half"], running={"so_far": "x"}, slices=slices
    )
    window = Window.partitionBy("half").orderBy(*order_by)
    running_total = F.sum(zeroifnull("x")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    expected_df = df.withColumns(
        {"position": row_number().over(window), "so_far": running_total}
    )
    assert collect_multiset(
        numbered_df.select(*expected_df.columns)
    ) == collect_multiset(expected_df)


def test_top_n_assigns_distinct_positions_to_duplicate_rows(spark):
    df = create_df(
        spark, [("a", 1), ("a", 1), ("a", 2), (None, 3)], "key STRING, x INT"
    )
    assert collect_multiset(get_top_n_rows(df, ["x"], 2)).keys() == {
        ("a", 1, 1),
        ("a", 1, 2),
    }
    assert collect_multiset(get_top_n_rows(df, [desc("x")], 1, ["key"])).keys() == {
        ("a", 2, 1),
        (None, 3, 1),
    }


def test_large_top_n_prefilters_within_each_partition(events, capsys):
    top_df = get_top_n_rows(events, ["id"], 1001, ["group_no"]).where(
        col("group_no") == HOT_GROUP
    )
    top_df.explain()
    assert capsys.readouterr().out.count("Window [") == 2
    assert sorted(collect_rows(top_df.select("position", "id"))) == [
        (n, 0) for n in range(1, 1002)
    ]
