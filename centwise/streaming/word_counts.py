"""Running word counts over a stream of lines.

Late lines are never dropped, so exact counts keep one state row per key indefinitely.
Only :func:`start_frequent_words` has state that does not grow with the vocabulary.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    explode_outer,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from centwise.functions.utc import utc_hour_start
from centwise.functions.words import ascii_words
from centwise.jobs.upserts import upsert
from centwise.operators.ordering import POSITION, add_row_numbers
from centwise.operators.sketches import build_frequency_sketches, find_frequent_items
from centwise.operators.word_counts import (
    count_words,
    explode_words_with_position,
    report_order,
    explode_words,
)
from centwise.sources.versioned import BUCKET_PER_KEY, VersionedTable
from centwise.streaming.runner import (
    StreamRun,
    start_foreach_batch,
    start_parquet_sink,
    start_table_job,
)

log = logging.getLogger(__name__)

_REPORTS_SCHEMA = "batch_no INT, word STRING, count BIGINT, position BIGINT"
_FREQUENT_WORDS_SCHEMA = "word STRING, estimated_count BIGINT, n_words BIGINT"


def start_word_count(
    lines: DataFrame, table_path: str | None, run: StreamRun
) -> StreamingQuery:
    """Write cumulative word counts after each delivery, most frequent word first.

    Each report becomes the next table version. Without ``table_path``, the top rows are printed.
    """
    counts = count_words(lines)
    if not table_path:
        return start_foreach_batch(counts, _print_report, run, mode="complete")
    table = run.table(lines.sparkSession, table_path, counts.schema)

    def write_batch(all_counts: DataFrame, label: str) -> None:
        table.overwrite(all_counts.orderBy(*report_order()), label)

    return start_table_job(counts, table, write_batch, run, mode="complete")


def _print_report(all_counts: DataFrame, label: str) -> None:
    print(f"Word counts after {label}")
    all_counts.orderBy(*report_order()).show()


def start_word_reports(
    lines: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a ranked report of cumulative word counts as of each ``batch_no``.

    A micro-batch may contain multiple, partial or out-of-order deliveries. Reports from its
    lowest ``batch_no`` onward are rewritten; earlier reports are unchanged.
    """
    schema = StructType.fromDDL(_REPORTS_SCHEMA)
    table = run.table(
        lines.sparkSession, table_path, schema, ["batch_no"], BUCKET_PER_KEY
    )
    return start_table_job(lines, table, partial(_update_reports, table), run)


def _update_reports(table: VersionedTable, lines: DataFrame, label: str) -> None:
    """Rebuild each affected report from the latest stored report and new words as of its batch."""
    incoming_batches = table.buckets_of(lines)
    stored_batches = table.buckets
    if not incoming_batches:
        return
    affected_batches = sorted(
        n for n in {*stored_batches, *incoming_batches} if n >= incoming_batches[0]
    )
    base_batches = [
        max((stored for stored in stored_batches if stored <= n), default=None)
        for n in affected_batches
    ]
    source_batch = col("batch_no")
    target_batches = lit(affected_batches)

    dependent_batches = F.filter(
        target_batches,
        lambda _, i: lit(base_batches).cast("array<int>")[i] == source_batch,
    )
    base_counts = table.read(base for base in base_batches if base is not None).drop(
        POSITION
    )
    base_counts = base_counts.withColumn("batch_no", explode(dependent_batches))
    new_counts = (
        explode_words(lines, source_batch).groupBy(source_batch, "word").count()
    )
    new_counts = new_counts.withColumn(
        "batch_no", explode(F.filter(target_batches, lambda n: n >= source_batch))
    )
    counts = (
        base_counts.union(new_counts)
        .groupBy(source_batch, "word")
        .agg(F.sum("count").alias("count"))
    )
    table.replace(
        add_row_numbers(counts, report_order(), keys=["batch_no"]),
        label,
        buckets=affected_batches,
    )


def start_word_upserts(
    lines: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a word count table, upserting only the counts that each delivery changes."""
    counts = (
        explode_words(lines, "batch_no")
        .groupBy("word")
        .agg(
            count("*").alias("count"),
            F.min("batch_no").alias("first_batch_no"),
            F.max("batch_no").alias("last_batch_no"),
        )
    )
    table = run.table(lines.sparkSession, table_path, counts.schema, ["word"])
    return start_table_job(counts, table, partial(upsert, table), run, mode="update")


def _log_missing_timestamps(n_lines: int) -> None:
    log.info("%d lines so far had no time and were left out", n_lines)


def start_hourly_word_count(
    lines: DataFrame,
    table_path: str,
    run: StreamRun,
    *,
    report_untimed: Callable[[int], None] = _log_missing_timestamps,
) -> StreamingQuery:
    """Maintain word counts per UTC hour of ``sent_at``. Late lines update their event-time hour.

    When lines with a null timestamp arrive, ``report_untimed`` is called with their cumulative
    count across restarts.
    """
    # A line with a null timestamp is counted once, under a null hour and a null word.
    timestamped_words = when(isnotnull("sent_at"), ascii_words("value"))
    occurrences = lines.select(
        utc_hour_start("sent_at").alias("hour_start"),
        explode_outer(timestamped_words).alias("word"),
    )
    keys = ["hour_start", "word"]
    counts = (
        occurrences.where("word IS NOT NULL OR hour_start IS NULL")
        .groupBy(*keys)
        .count()
    )
    table = run.table(lines.sparkSession, table_path, counts.schema, keys)

    def upsert_batch(updated_counts: DataFrame, label: str) -> None:
        upsert(table, updated_counts.where("hour_start IS NOT NULL"), label)
        n_missing_timestamps = (
            updated_counts.where("hour_start IS NULL").agg(F.max("count")).first()[0]
        )
        if n_missing_timestamps:
            report_untimed(n_missing_timestamps)

    return start_table_job(counts, table, upsert_batch, run, mode="update")


def start_word_log(lines: DataFrame, folder: str, run: StreamRun) -> StreamingQuery:
    """Append every word, with its line and position, to a Parquet folder. The query is stateless."""
    return start_parquet_sink(explode_words_with_position(lines), folder, run)


def start_frequent_words(
    lines: DataFrame,
    table_path: str,
    run: StreamRun,
    *,
    share: float = 0.0015,
    tolerance: float = 0.0005,
) -> StreamingQuery:
    """After each delivery, write the words whose estimated relative frequency is at least ``share``.

    The count error is at most ``tolerance`` times the total word count. The state has a fixed size.
    """
    schema = StructType.fromDDL(_FREQUENT_WORDS_SCHEMA)
    table = run.table(lines.sparkSession, table_path, schema)

    def write_batch(sketches: DataFrame, label: str) -> None:
        table.overwrite(find_frequent_items(sketches, share).toDF(*schema.names), label)

    sketches = build_frequency_sketches(explode_words(lines), "word", tolerance)
    return start_table_job(sketches, table, write_batch, run, mode="complete")
