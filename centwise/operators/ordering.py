"""Distributed sorting, row numbering and running sums for data too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from centwise.operators.skew import broadcast_join, get_shuffle_partitions
from centwise.sources.scratch import checkpoint

Order = Sequence[Column | str]

POSITION = "position"
_SOURCE = "_source"
_SLICE = "_slice"
_SEQUENCE = "_sequence"
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def range_partition_and_sort(
    df: DataFrame, order: Order, slices: int | None = None
) -> DataFrame:
    """Range partition ``df`` by ``order`` into ``slices`` partitions and sort within each.

    Unlike ``orderBy``, this can split tied rows across partitions. With ``slices=None``, Spark
    chooses the partition count from the data size.
    """
    if slices is not None and slices < 1:
        raise ValueError(f"the number of slices must be at least 1, not {slices}")
    partition_args = [] if slices is None else [slices]
    tagged_df = df.withColumn(_SOURCE, spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(*partition_args, *order, _SOURCE)
    return partitioned_df.drop(_SOURCE).sortWithinPartitions(*order)


def add_row_numbers(
    df: DataFrame,
    order: Order,
    *,
    keys: Sequence[str] = (),
    running: Mapping[str, str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order``, computed in parallel.

    Rows are range partitioned, sorted and checkpointed. Each partition is then offset by the
    totals of the preceding partitions.

    Args:
        keys: restart the numbering for each group of these columns. Intended for a bounded number
            of large groups; :class:`~centwise.operators.grouped.GroupedRows` handles any number.
        running: running sums to add, as a mapping from output to source column. Sums include the
            current row and treat nulls as zero. If there are none, the result stays sorted.
        slices: the number of range partitions; chosen by Spark by default.
    """
    running = running or {}
    index_cols = {
        _SLICE: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    partitioned_df = checkpoint(
        range_partition_and_sort(df, [*keys, *order], slices).withColumns(index_cols)
    )
    offsets_df = _compute_partition_offsets(partitioned_df, keys, running)
    if running:
        # Partition by ID, since the window's hash partitioning would give some tasks several ranges.
        partitioned_df = partitioned_df.repartitionById(
            slices or get_shuffle_partitions(df.sparkSession), _SLICE
        )
    joined_df = broadcast_join(partitioned_df, offsets_df, [_SLICE, *keys])

    running_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(_SEQUENCE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: col(name) + zeroifnull(F.sum(source_col).over(running_window))
        for name, source_col in running.items()
    }
    numbered_df = joined_df.withColumns(
        {POSITION: col(POSITION) + col(_SEQUENCE), **running_sums}
    )
    return numbered_df.drop(_SLICE, _SEQUENCE)


def _compute_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], running: Mapping[str, str]
) -> DataFrame:
    """Compute the row number and running sum offsets for each group in each partition."""
    totals_df = partitioned_df.groupBy(_SLICE, *keys).agg(
        count("*").alias("_rows"),
        F.min(_SEQUENCE).alias("_first"),
        *[F.sum(source_col).alias(name) for name, source_col in running.items()],
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(column: str) -> Column:
        return zeroifnull(F.sum(column).over(preceding_window))

    return totals_df.select(
        _SLICE,
        *keys,
        (sum_preceding("_rows") + 1 - col("_first")).alias(POSITION),
        *[sum_preceding(name).alias(name) for name in running],
    )


def get_top_n_rows(
    df: DataFrame, order: Order, n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``order`` with their position, overall or per ``keys`` group.

    Each task keeps only its local top ``n`` per group before the shuffle, so large groups add no
    cost. If ``n`` exceeds Spark's window group limit threshold, an extra ranking pass does this.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")

    def rank_and_limit(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn(POSITION, position).where(col(POSITION) <= n)

    if not keys:
        return rank_and_limit(df.orderBy(*order).limit(n))
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df.withColumn(_SOURCE, spark_partition_id()), *keys, _SOURCE
        ).drop(_SOURCE)
    return rank_and_limit(df, *keys)
