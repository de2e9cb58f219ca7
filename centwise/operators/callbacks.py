"""Apply user-defined Python functions per row or per group.

Use these for logic that Spark expressions cannot represent. Data is transferred in Arrow batches,
but built-in expressions are still several times faster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from decimal import Decimal
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centwise.errors import DataQualityError
from centwise.operators.allocation import EVENT_LAYOUT, join_group_totals
from centwise.operators.records import page_number
from centwise.operators.skew import spread_over_cores
from centwise.workers import ship_library

MAX_BROADCAST_LOOKUP_ROWS = 100_000
EVENTS_PER_PAGE = 100_000

# Results from small groups are buffered and returned to Spark in batches of about this many rows.
_RESULT_BATCH_ROWS = 10_000
# Python's per-row overhead makes even a table of this size worth repartitioning across all cores.
_MIN_REPARTITION_BYTES = 64 * 2**10
# Header column: holds the group context on the first row of each page, and is null elsewhere.
_HEAD_COLUMN = "_head"


class GroupContext(NamedTuple):
    """Group-level metadata passed to a group or page function along with its events."""

    group_no: int
    total_value: Decimal | None
    n_events: int
    total_weight: Decimal | None
    # Event count and total weight of earlier pages; zero when the function gets the whole group.
    events_before: int
    weight_before: Decimal


RowFunction = Callable[[dict[str, Any]], Iterable[Mapping[str, Any]]]
BatchFunction = Callable[[pa.RecordBatch], pa.Table]
GroupFunction = Callable[[GroupContext, Iterator[pa.RecordBatch]], Iterable[pa.Table]]
PageFunction = Callable[[GroupContext, pa.Table], pa.Table]


def broadcast_lookup(df: DataFrame, key_col: str, value_col: str) -> Broadcast:
    """Broadcast a small table as a dictionary for lookups in row and group functions."""
    entries = df.select(key_col, value_col).take(MAX_BROADCAST_LOOKUP_ROWS + 1)
    if len(entries) > MAX_BROADCAST_LOOKUP_ROWS:
        raise DataQualityError(
            f"a shared lookup holds at most {MAX_BROADCAST_LOOKUP_ROWS} rows; join this one instead"
        )
    return df.sparkSession.sparkContext.broadcast(dict(entries))


def flat_map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and concatenate the returned tables.

    Batch boundaries are arbitrary, so the function must process each row independently.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _coalesce_results(map(func, batches), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def flat_map_rows(df: DataFrame, func: RowFunction, schema: StructType) -> DataFrame:
    """Apply ``func`` to each row, passed as a dictionary, and return all the rows it yields.

    Easier to use than :func:`flat_map_batches`, but many times slower.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_batch(batch: pa.RecordBatch) -> pa.Table:
        results = [result for row in batch.to_pylist() for result in func(row)]
        return pa.Table.from_pylist(results, schema=arrow_schema)

    return flat_map_batches(
        spread_over_cores(df, _MIN_REPARTITION_BYTES), process_batch, schema
    )


def apply_per_group(
    events: DataFrame, totals: DataFrame, func: GroupFunction, schema: StructType
) -> DataFrame:
    """Call ``func`` exactly once per group matched in ``totals`` and concatenate the results.

    It receives the group's events in time order as an iterator of Arrow batches, so they need not
    all fit in memory. Each call runs in a single task, however large the group; prefer
    :func:`apply_per_page` if the logic allows it.
    """
    return _apply_in_arrow(
        events, totals, func, schema, col("position") == 1, page=lit(1)
    )


def apply_per_page(
    events: DataFrame,
    totals: DataFrame,
    func: PageFunction,
    schema: StructType,
    page_size: int = EVENTS_PER_PAGE,
) -> DataFrame:
    """Apply ``func`` to consecutive pages of each group in ``totals`` and concatenate the results.

    Each call receives up to ``page_size`` events of one group in time order as an Arrow table,
    plus the event count and weight of earlier pages. The pages of a large group run in parallel.
    """

    def process_page(
        context: GroupContext, batches: Iterator[pa.RecordBatch]
    ) -> Iterable[pa.Table]:
        return [func(context, pa.Table.from_batches(batches))]

    is_page_start = (col("position") - 1) % page_size == 0
    return _apply_in_arrow(
        events, totals, process_page, schema, is_page_start, page_number(page_size)
    )


def _apply_in_arrow(
    events: DataFrame,
    totals: DataFrame,
    func: GroupFunction,
    schema: StructType,
    is_page_start: Column,
    page: Column,
) -> DataFrame:
    ship_library(events.sparkSession)
    groups = (
        join_group_totals(events, totals)
        .with_aggregates(_n_events=count("*"), _total_weight=F.sum("weight"))
        .with_positions(EVENT_LAYOUT.row_order, _weight_so_far="weight")
    )
    context_struct = struct(
        "group_no",
        "total_value",
        col("_n_events").alias("n_events"),
        col("_total_weight").alias("total_weight"),
        (col("position") - 1).alias("events_before"),
        (col("_weight_so_far") - zeroifnull("weight")).alias("weight_before"),
    )
    header = when(is_page_start, context_struct).alias(_HEAD_COLUMN)
    columns = events.columns
    arrow_schema = to_arrow_schema(schema)

    # Splitting one Arrow stream per task into calls is far cheaper than one stream per group.
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        calls = groupby(_split_batches_by_call(batches), key=itemgetter(0))
        results = (
            func(context, map(itemgetter(1), slices)) for context, slices in calls
        )
        return _coalesce_results(chain.from_iterable(results), arrow_schema)

    pages = groups.in_pages(page)
    return pages.finish(
        lambda df: df.select(*columns, header).mapInArrow(process_partition, schema)
    )


def _split_batches_by_call(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[GroupContext, pa.RecordBatch]]:
    """Split batches before each row with a header, and yield each slice with its group context."""
    context = None
    for batch in batches:
        headers = batch[_HEAD_COLUMN]
        rows = batch.drop_columns(_HEAD_COLUMN)
        boundaries = [*pc.indices_nonzero(headers.is_valid()).to_pylist(), len(rows)]
        if boundaries[0]:
            yield context, rows[: boundaries[0]]
        page_headers = headers.drop_null()
        contexts = map(
            GroupContext,
            *[page_headers.field(name).to_pylist() for name in GroupContext._fields],
        )
        for context, (start, end) in zip(contexts, pairwise(boundaries)):
            yield context, rows.slice(start, end - start)


def _coalesce_results(
    results: Iterable[pa.Table], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Coalesce small tables into larger batches cast to ``schema``, matching columns by name."""
    buffer, n_rows = [], 0
    for result in filter(len, results):
        buffer.append(result)
        n_rows += len(result)
        if n_rows >= _RESULT_BATCH_ROWS:
            yield from _concat_and_cast(buffer, schema)
            buffer, n_rows = [], 0
    if buffer:
        yield from _concat_and_cast(buffer, schema)


def _concat_and_cast(tables: list[pa.Table], schema: pa.Schema) -> list[pa.RecordBatch]:
    """Concatenate tables and cast them to ``schema``.

    A cast has a high fixed cost, so consecutive tables with the same schema are cast together.
    """
    runs = (
        pa.concat_tables(run) for _, run in groupby(tables, key=attrgetter("schema"))
    )
    cast_tables = [
        run.select(schema.names).combine_chunks().cast(schema) for run in runs
    ]
    return pa.concat_tables(cast_tables).combine_chunks().to_batches()
