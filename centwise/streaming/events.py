"""Streaming jobs for weighted events: ingestion, deduplication, running sums and allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, try_divide
from pyspark.sql.streaming import StreamingQuery

from centwise.jobs.maintenance import reallocate_groups
from centwise.jobs.upserts import insert, replace_rows_by_key, get_affected_buckets
from centwise.operators.text_fields import cast_to_schema, split_by_validity
from centwise.schemas import ALLOCATION, EVENTS, PROBLEM, RAW_LINE
from centwise.sources.scratch import materialize
from centwise.streaming.runner import StreamRun, start_foreach_batch, start_table_job


def start_event_ingest(
    raw_events: DataFrame, accepted_path: str, quarantine_path: str, run: StreamRun
) -> StreamingQuery:
    """Cast raw rows to the event schema, append valid ones and quarantine the rest as text."""
    spark = raw_events.sparkSession
    typed_df = cast_to_schema(raw_events, EVENTS).drop(PROBLEM, RAW_LINE)
    accepted_table = run.table(spark, accepted_path, typed_df.schema)
    quarantine_table = run.table(spark, quarantine_path, raw_events.schema)

    def route_batch(batch_df: DataFrame, label: str) -> None:
        valid_df, invalid_df = split_by_validity(batch_df, EVENTS)
        accepted_table.append(valid_df, label)
        quarantine_table.append(invalid_df, label)

    return start_foreach_batch(raw_events, route_batch, run)


def start_distinct_events(
    events: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate events and append each one to a table with its ``first_batch_no``.

    Duplicates may arrive arbitrarily late, so the state store retains every event. A delivery costs
    one lookup per event regardless of history size. When a job catches up on several deliveries at
    once, ``dropDuplicates`` would keep an arbitrary duplicate; this aggregation keeps the first.
    """
    # In a streaming query this is the micro-batch timestamp, which is reused on replay after failure.
    timestamped_df = events.withColumn("seen_at", current_timestamp())
    distinct_events = timestamped_df.groupBy(*EVENTS.names).agg(
        F.min("batch_no").alias("first_batch_no"),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
    )
    new_events = distinct_events.where("is_new").drop("is_new")
    table = run.table(events.sparkSession, table_path, new_events.schema)
    return start_table_job(new_events, table, table.append, run, mode="update")


def start_weight_totals(
    events: DataFrame, totals: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the running total weight and value per unit of weight for each group in ``totals``.

    Events are aggregated before joining ``totals``, so the join processes one row per updated group.
    """
    group_stats = events.groupBy("group_no").agg(
        count("*").alias("n_events"),
        F.sum("weight").alias("total_weight"),
        F.max("event_time").alias("last_event_time"),
    )

    def add_value_per_weight(groups: DataFrame) -> DataFrame:
        value_per_weight = try_divide(col("total_value").cast("double"), "total_weight")
        joined_df = groups.join(totals, "group_no")
        return joined_df.select(
            *group_stats.columns, value_per_weight.alias("value_per_weight")
        )

    table = run.table(
        events.sparkSession,
        table_path,
        add_value_per_weight(group_stats).schema,
        ["group_no"],
    )

    def write_batch(updated_groups: DataFrame, label: str) -> None:
        replace_rows_by_key(
            table, updated_groups, add_value_per_weight(updated_groups), label
        )

    return start_table_job(group_stats, table, write_batch, run, mode="update")


def start_allocation(
    events: DataFrame,
    totals: DataFrame,
    events_path: str,
    allocation_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Incrementally update an allocation table so that it stays balanced as events arrive.

    Each delivery is inserted into the table at ``events_path``, then the affected groups are
    reallocated. Both tables are bucketed by ``group_no``, and only the affected buckets are read
    and written. Historical events are shuffled once for allocation and are not rewritten. Both
    tables record the delivery's label, so a restart between the two steps reruns only the
    reallocation.
    """
    spark = events.sparkSession
    events_table = run.table(spark, events_path, EVENTS, ["group_no"])
    allocation_table = run.table(spark, allocation_path, ALLOCATION, ["group_no"])

    def insert_and_reallocate(batch_df: DataFrame, label: str) -> None:
        insert(events_table, batch_df, label)
        affected_groups = materialize(
            batch_df.select("group_no").dropna().distinct(), "touched-groups"
        )
        event_buckets, allocation_buckets = get_affected_buckets(
            affected_groups, events_table, allocation_table
        )
        event_history = events_table.read(event_buckets)
        reallocate_groups(
            allocation_table,
            event_history,
            totals,
            affected_groups,
            label,
            buckets=allocation_buckets,
        )

    return start_table_job(
        events.select(*EVENTS.names), allocation_table, insert_and_reallocate, run
    )
