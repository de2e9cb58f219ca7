"""Per-group window computations that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    zeroifnull,
)

from centwise.operators.ordering import POSITION, Order, add_row_numbers
from centwise.operators.skew import (
    broadcast_join,
    estimate_group_sizes,
    repartition_by_keys,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from centwise.sources.scratch import materialize

# Uniquely identifies a row within its group, even among exact duplicates. Aggregates can use it
# to select a single row.
ROW_ID = "_row_id"

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by key, with skew-aware window operations.

    A window function is the cheapest way to add group-level values, but it sends each group to a
    single task. Rows are therefore split into two branches that give the same results:

    * Ordinary groups are shuffled once by key, with a partition count that scales with the row
      count. All later steps reuse that partitioning.
    * Hot groups (see :func:`~centwise.operators.skew.estimate_group_sizes`) stay distributed.
      Their partial aggregates are merged and broadcast back, one row per hot group. This takes
      another pass over the rows, so they are first materialized to a scratch table.
    """

    key: str
    ordinary: DataFrame
    hot: DataFrame | None = None
    is_hot: Column | None = None
    hot_tasks: int | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, n_buckets: int | None = None) -> GroupedRows:
        """Group ``df`` by ``key`` and eagerly detect hot groups. Null is treated as a regular key.

        With ``n_buckets``, each partition of ordinary groups maps to a single hash bucket.
        """
        spark = df.sparkSession
        sizes = estimate_group_sizes(df, [key])
        is_hot = sizes.is_hot
        n_partitions = estimate_num_partitions(spark, sizes.ordinary_rows)
        if n_buckets:
            n_partitions = n_buckets * ceil(
                (n_partitions or get_shuffle_partitions(spark)) / n_buckets
            )
        if is_hot is None:
            return cls(key, repartition_by_keys(df, n_partitions, key))
        ordinary_df = repartition_by_keys(df.where(~is_hot), n_partitions, key)
        return cls(
            key,
            ordinary_df,
            df.where(is_hot),
            is_hot,
            estimate_num_partitions(spark, sizes.hot_rows),
        )

    def join(self, lookup_df: DataFrame) -> GroupedRows:
        """Inner join on the group key to ``lookup_df``, which has one row per group."""
        return self._on_routes(
            lambda ordinary_df: ordinary_df.join(lookup_df, self.key),
            lambda hot_df: hot_df.join(
                broadcast(lookup_df.where(self.is_hot)), self.key
            ),
        )

    def transform(self, step: Step) -> GroupedRows:
        """Apply a transformation that processes each group independently.

        An aggregation whose grouping columns include the key reuses the partitioning of the
        ordinary groups. After the branches are unioned, it would need another shuffle.
        """
        return self._on_routes(step, step)

    def aggregate_by(self, columns: Sequence[str], *aggregates: Column) -> GroupedRows:
        """Compute ``aggregates`` for each distinct value of ``columns`` within each group.

        Intended for high-cardinality columns, where partial aggregation does not help. A large hot
        branch is first shuffled into bounded partitions, except for values that are themselves hot.
        """
        keys = [self.key, *columns]

        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys).agg(*aggregates)

        def repartition_and_aggregate(df: DataFrame) -> DataFrame:
            is_hot_key = estimate_group_sizes(df, keys).is_hot
            if is_hot_key is None:
                return aggregate(repartition_by_keys(df, self.hot_tasks, *keys))
            ordinary_agg_df = aggregate(
                repartition_by_keys(df.where(~is_hot_key), self.hot_tasks, *keys)
            )
            return ordinary_agg_df.unionByName(aggregate(df.where(is_hot_key)))

        return self._on_routes(
            aggregate, repartition_and_aggregate if self.hot_tasks else aggregate
        )

    def with_columns(self, **columns: Column) -> GroupedRows:
        """Add or replace columns using row-level expressions."""
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> GroupedRows:
        """Filter rows by ``condition``."""
        return self.transform(lambda df: df.where(condition))

    def with_aggregates(self, **aggregates: Column) -> GroupedRows:
        """Add group-level aggregates, such as ``F.sum("weight")``, to every row."""
        return self._identified()._on_routes(
            lambda ordinary_df: self._by_window(ordinary_df, aggregates),
            lambda hot_df: self._by_broadcast(hot_df, aggregates),
        )

    def with_first_rows(
        self, orders: Mapping[str, Sequence[Column]], **aggregates: Column
    ) -> GroupedRows:
        """Add ``aggregates`` and the ``ROW_ID`` of the group's first row in each named sort order.

        Orders are ascending. The first sort key must be numeric; rows where it is null are ignored.

        Comparing full sort keys makes Spark sort a task's entire input. For a large hot branch,
        only rows with the minimum leading key are compared. All rows could tie on that key, so
        the candidates are shuffled into bounded partitions.
        """
        first_row_ids = {
            name: min_by(ROW_ID, when(order[0].isNotNull(), struct(*order, ROW_ID)))
            for name, order in orders.items()
        }
        if not self.hot_tasks:
            return self.with_aggregates(**aggregates, **first_row_ids)
        leading_keys = {f"{name}_lead": order[0] for name, order in orders.items()}
        min_leading_keys = {name: F.min(key) for name, key in leading_keys.items()}
        # With plain equality, Spark infers a null check that evaluates the leading key again.
        is_min_conditions = [
            isnotnull(name) & key.eqNullSafe(col(name))
            for name, key in leading_keys.items()
        ]

        def add_hot_first_row_ids(df: DataFrame) -> DataFrame:
            df = self._by_broadcast(df, aggregates | min_leading_keys)
            candidates_df = repartition_by_keys(
                df.where(reduce(or_, is_min_conditions)), self.hot_tasks, ROW_ID
            )
            first_row_ids_df = self._per_hot_group(candidates_df, first_row_ids)
            return broadcast_join(
                df.drop(*leading_keys, *first_row_ids),
                first_row_ids_df,
                [self.key],
                "left",
            )

        return self._identified()._on_routes(
            lambda ordinary_df: self._by_window(
                ordinary_df, aggregates | first_row_ids
            ),
            add_hot_first_row_ids,
        )

    def with_positions(self, order: Order, **running: str) -> GroupedRows:
        """Add ``position``, the 1-based row number within each group, sorted by ``order``.

        Each keyword adds a running sum of the column it names, with nulls treated as zero.
        """
        window = Window.partitionBy(self.key).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {POSITION: row_number().over(window).cast("long")}
        for name, source_col in running.items():
            columns[name] = F.sum(zeroifnull(source_col)).over(running_window)

        def add_hot_row_numbers(df: DataFrame) -> DataFrame:
            # The row ID lets range partitioning also split duplicates from one input partition.
            sort_keys = [*order, ROW_ID] if ROW_ID in df.columns else order
            return add_row_numbers(
                df, sort_keys, keys=[self.key], running=running, slices=self.hot_tasks
            )

        return self._on_routes(
            lambda ordinary_df: ordinary_df.withColumns(columns), add_hot_row_numbers
        )

    def by_page(self, page: Column) -> GroupedRows:
        """Co-locate each ``page`` of a group in one partition, without sorting its rows."""
        return self._on_routes(
            lambda ordinary_df: ordinary_df,
            lambda hot_df: repartition_by_keys(hot_df, self.hot_tasks, self.key, page),
        )

    def in_pages(self, page: Column) -> GroupedRows:
        """Co-locate each ``page`` of a group in one partition, contiguous and sorted by position.

        A hot group's pages are assigned round-robin, as hash collisions would skew the partitions.
        """
        n_partitions = self.hot_tasks or get_shuffle_partitions(
            self.ordinary.sparkSession
        )
        partition_id = pmod(
            F.hash(self.key).cast("long") + page, lit(n_partitions)
        ).cast("int")
        pages = self._on_routes(
            lambda df: df,
            lambda hot_df: hot_df.repartitionById(n_partitions, partition_id),
        )
        return pages.transform(lambda df: df.sortWithinPartitions(self.key, POSITION))

    def finish(self, step: Step) -> DataFrame:
        """Apply a final step as in :meth:`transform`, then union the branches."""
        ordinary_df = step(self.ordinary)
        return (
            ordinary_df if self.hot is None else ordinary_df.unionByName(step(self.hot))
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from both branches and return a single DataFrame."""
        return self.finish(lambda df: df.select(*columns))

    def _by_window(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        window = Window.partitionBy(self.key)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def _by_broadcast(
        self, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        agg_df = self._per_hot_group(df, aggregates)
        return broadcast_join(df.drop(*aggregates), agg_df, [self.key])

    def _per_hot_group(
        self, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        # Materialize the result so that later aggregations do not recompute it.
        return materialize(df.groupBy(self.key).agg(*agg_exprs), "hot-aggregates")

    def _identified(self) -> GroupedRows:
        """Add ``ROW_ID``, materializing hot rows to keep it stable across passes and retries."""
        if ROW_ID in self.ordinary.columns:
            return self
        with_row_ids = self.with_columns(**{ROW_ID: monotonically_increasing_id()})
        return with_row_ids._on_routes(
            lambda df: df,
            lambda hot_df: materialize(hot_df, "hot-groups", compression="zstd"),
        )

    def _on_routes(self, ordinary_step: Step, hot_step: Step) -> GroupedRows:
        hot_df = None if self.hot is None else hot_step(self.hot)
        return replace(self, ordinary=ordinary_step(self.ordinary), hot=hot_df)
