"""Queries that replay stored tables through the streaming jobs and return the final output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import StreamingQuery

from centwise.operators.word_counts import explode_words_with_position
from centwise.schemas import EVENTS
from centwise.sources.catalog import load_table, load_text_table
from centwise.sources.scratch import create_scratch_folder
from centwise.sources.versioned import VersionedTable
from centwise.streaming import events, word_counts
from centwise.streaming.replay import StreamReplay
from centwise.streaming.runner import StreamRun

# Starts a streaming job given its input stream, output table path and run configuration.
TableJob = Callable[[DataFrame, str, StreamRun], StreamingQuery]


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final snapshot of the running word count."""
    return _replay_through_job(
        _load_lines(spark, data_dir), word_counts.start_word_count
    )


def stream_word_count_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked snapshot of the running word count for each input batch."""
    return _replay_through_job(
        _load_lines(spark, data_dir), word_counts.start_word_reports
    )


def stream_word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count table maintained by upserting only the changed counts."""
    return _replay_through_job(
        _load_lines(spark, data_dir), word_counts.start_word_upserts
    )


def stream_word_count_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per hourly ``sent_at`` window, including all late-arriving lines."""
    return _replay_through_job(
        _load_lines(spark, data_dir), word_counts.start_hourly_word_count
    )


def stream_approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stream's heavy-hitter words: all with at least 0.2% frequency, none below 0.1%."""
    return _replay_through_job(
        _load_lines(spark, data_dir), word_counts.start_frequent_words
    )


def stream_word_count_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Simulate an outage and return the word counts at shutdown and after recovery."""
    replay = StreamReplay.of_batches(_load_lines(spark, data_dir))
    path = create_scratch_folder(spark, "counts")
    run = _create_stream_run(spark)
    replay.feed(
        word_counts.start_word_count(replay.stream, path, run), up_to=stop_after
    )
    counts_at_stop_df = (
        VersionedTable(spark, path).read().withColumnRenamed("count", "count_at_stop")
    )
    replay.land_all()
    word_counts.start_word_count(
        replay.stream, path, replace(run, drain=True)
    ).awaitTermination()
    joined_df = (
        VersionedTable(spark, path).read().join(counts_at_stop_df, "word", "left")
    )
    return joined_df.select(
        "word", zeroifnull("count_at_stop").alias("count_at_stop"), "count"
    )


def stream_words_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every word of every line to a Parquet file sink and return its contents."""
    lines_df = _load_lines(spark, data_dir)
    replay = StreamReplay.of_batches(lines_df)
    folder = create_scratch_folder(spark, "words")
    replay.feed(
        word_counts.start_word_log(replay.stream, folder, _create_stream_run(spark))
    )
    return spark.read.schema(explode_words_with_position(lines_df).schema).parquet(
        folder
    )


def stream_events_csv_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = 4
) -> DataFrame:
    """Ingest the raw events as several batches of CSV files and return the accepted rows."""
    raw_df = load_text_table(spark, data_dir, "event_csv_rows")
    replay = StreamReplay.of_csv_rows(raw_df, EVENTS, deliveries)
    accepted_path = create_scratch_folder(spark, "accepted")
    quarantine_path = create_scratch_folder(spark, "quarantine")
    replay.feed(
        events.start_event_ingest(
            replay.stream, accepted_path, quarantine_path, _create_stream_run(spark)
        )
    )
    return VersionedTable(spark, accepted_path).read()


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the stream."""
    return _replay_through_job(
        load_table(spark, data_dir, "weighted_events"), events.start_distinct_events
    )


def stream_group_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final weight sum and value per unit weight for each group in ``group_totals``."""
    totals_df = load_table(spark, data_dir, "group_totals")

    def start_query(stream_df: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
        return events.start_weight_totals(stream_df, totals_df, path, run)

    return _replay_through_job(
        load_table(spark, data_dir, "weighted_events"), start_query
    )


def stream_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the allocation after each batch of events and return the final result."""
    totals_df = load_table(spark, data_dir, "group_totals")
    events_path = create_scratch_folder(spark, "events")

    def start_query(stream_df: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
        return events.start_allocation(stream_df, totals_df, events_path, path, run)

    return _replay_through_job(
        load_table(spark, data_dir, "weighted_events"), start_query
    )


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_text_table(spark, data_dir, "text_lines")


def _replay_through_job(df: DataFrame, start: TableJob) -> DataFrame:
    """Replay ``df`` through a job one ``batch_no`` at a time and return its output table."""
    spark = df.sparkSession
    replay = StreamReplay.of_batches(df)
    path = create_scratch_folder(spark, "table")
    replay.feed(start(replay.stream, path, _create_stream_run(spark)))
    return VersionedTable(spark, path).read()


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(create_scratch_folder(spark, "checkpoint"))
