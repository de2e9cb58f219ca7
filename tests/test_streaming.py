"""Test streaming job output after each delivery and exactly-once recovery from crashes."""

import os
import re
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from centwise import allocate
from centwise.schemas import (
    ALLOCATION,
    DELIVERED_EVENTS,
    EVENTS,
    GROUP_TOTALS,
    TEXT_LINES,
)
from centwise.sources.versioned import BUCKETS_SETTING, VersionedTable
from centwise.streaming import events, inputs, runner, word_counts
from centwise.streaming.replay import StreamReplay
from centwise.streaming.runner import StreamRun
from tests.comparison import collect_multiset, collect_rows
from tests.conftest import changed_settings
from tests.frames import (
    minutes_after_noon,
    create_df,
    write_parquet_file,
    write_text_file,
)

LINE_BATCHES = [
    [(1, 1, minutes_after_noon(0), "b a b"), (2, 1, None, "a")],
    [(3, 2, minutes_after_noon(60), "c a")],
    [(4, 3, minutes_after_noon(1), "A!"), (5, 3, None, None)],
]
WEIGHTED_EVENT_BATCHES = [
    [(1, minutes_after_noon(0), 1, 1, 1), (2, None, 2, None, 1)],
    [(3, minutes_after_noon(2), 1, 2, 2), (2, None, 2, None, 2)],
    [(3, minutes_after_noon(2), 1, 2, 3), (4, minutes_after_noon(-9), 9, 1, 3)],
]
TOTALS = [(1, 10), (2, 5)]


class StreamingJobHarness:
    """Source directory, sinks and checkpoint for a job that is restarted to process new files."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.watched = base_dir / "watched"
        self.watched.mkdir()
        self.table = f"{base_dir}/table"
        self.other_table = f"{base_dir}/other-table"
        self.run = StreamRun(f"{base_dir}/checkpoint", drain=True)

    def stream(self, schema):
        return inputs.read_parquet_stream(self.spark, str(self.watched), schema)

    def land(self, rows, schema):
        write_parquet_file(
            self.watched / f"{len(list(self.watched.iterdir()))}.parquet", rows, schema
        )

    def stored(self, path=None) -> list[tuple]:
        return sorted(
            collect_rows(VersionedTable(self.spark, path or self.table).read())
        )


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.fixture
def crash(monkeypatch):
    """Run a job and fail it after a table write, before the batch commits to the checkpoint."""

    def run_until_crash(start_query):
        with monkeypatch.context() as patch:
            for name in ("append", "replace", "overwrite"):
                patch.setattr(
                    VersionedTable,
                    name,
                    fail_after_write(getattr(VersionedTable, name)),
                )
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_query().awaitTermination()

    def fail_after_write(write_method):
        def wrapper(table, rows, label="", **options):
            write_method(table, rows, label, **options)
            if label:
                raise RuntimeError("power cut")

        return wrapper

    return run_until_crash


def weight_totals(rig, stream):
    totals = create_df(rig.spark, TOTALS, GROUP_TOTALS)
    return events.start_weight_totals(stream, totals, rig.table, rig.run)


def live_allocation(rig, stream):
    totals = create_df(rig.spark, TOTALS, GROUP_TOTALS)
    return events.start_allocation(stream, totals, rig.other_table, rig.table, rig.run)


def make_job_starter(start_query):
    return lambda rig, stream: start_query(stream, rig.table, rig.run)


WORD_JOBS = {
    "count": (
        make_job_starter(word_counts.start_word_count),
        [("a", 4), ("b", 2), ("c", 1)],
    ),
    "upserts": (
        make_job_starter(word_counts.start_word_upserts),
        [("a", 4, 1, 3), ("b", 2, 1, 1), ("c", 1, 2, 2)],
    ),
    "hourly": (
        make_job_starter(word_counts.start_hourly_word_count),
        [
            (minutes_after_noon(0), "a", 2),
            (minutes_after_noon(0), "b", 2),
            (minutes_after_noon(60), "a", 1),
            (minutes_after_noon(60), "c", 1),
        ],
    ),
    "reports": (
        make_job_starter(word_counts.start_word_reports),
        [(1, "a", 2, 1), (1, "b", 2, 2)]
        + [(2, "a", 3, 1), (2, "b", 2, 2), (2, "c", 1, 3)]
        + [(3, "a", 4, 1), (3, "b", 2, 2), (3, "c", 1, 3)],
    ),
    "frequent": (
        make_job_starter(word_counts.start_frequent_words),
        [("a", 4, 7), ("b", 2, 7), ("c", 1, 7)],
    ),
}
EVENT_JOBS = {
    "distinct": (
        make_job_starter(events.start_distinct_events),
        [
            (1, minutes_after_noon(0), 1, 1, 1),
            (2, None, 2, None, 1),
            (3, minutes_after_noon(2), 1, 2, 2),
            (4, minutes_after_noon(-9), 9, 1, 3),
        ],
    ),
    "weight-totals": (
        weight_totals,
        [(1, 3, 5, minutes_after_noon(2), 2.0), (2, 2, None, None, None)],
    ),
    "allocation": (
        live_allocation,
        [(1, minutes_after_noon(0), 1, 1, 2)]
        + [(2, None, 2, None, None)] * 2
        + [(3, minutes_after_noon(2), 1, 2, 4)] * 2,
    ),
}


@pytest.mark.parametrize(
    ("deliveries", "schema", "job", "expected"),
    [(LINE_BATCHES, TEXT_LINES, *case) for case in WORD_JOBS.values()]
    + [
        (WEIGHTED_EVENT_BATCHES, DELIVERED_EVENTS, *case)
        for case in EVENT_JOBS.values()
    ],
    ids=[*WORD_JOBS, *EVENT_JOBS],
)
def test_batch_replay_after_crash_is_idempotent(
    rig, crash, deliveries, schema, job, expected
):
    def start_query():
        return job(rig, rig.stream(schema))

    rig.land(deliveries[0], schema)
    start_query().awaitTermination()
    rig.land(deliveries[1], schema)
    crash(start_query)
    rig.land(deliveries[2], schema)
    start_query().awaitTermination()
    assert rig.stored() == expected


def test_every_report_is_complete_and_sorted(spark, rig, capsys):
    def run_and_capture_report() -> list[tuple]:
        lines = inputs.text_file_lines(spark, str(rig.watched))
        word_counts.start_word_count(lines, None, rig.run).awaitTermination()
        return re.findall(r"(\w+)\| *(\d+)\|", capsys.readouterr().out)

    write_text_file(rig.watched / "1.txt", "To be,  or NOT to be?")
    assert run_and_capture_report() == [
        ("be", "2"),
        ("to", "2"),
        ("not", "1"),
        ("or", "1"),
    ]
    write_text_file(rig.watched / "2.txt", "to sleep")
    assert run_and_capture_report() == [
        ("to", "3"),
        ("be", "2"),
        ("not", "1"),
        ("or", "1"),
        ("sleep", "1"),
    ]
    assert run_and_capture_report() == []


def test_deduplication_keeps_earliest_delivery_in_backlog(rig):
    for delivery in reversed(WEIGHTED_EVENT_BATCHES):
        rig.land(delivery, DELIVERED_EVENTS)
    job, expected = EVENT_JOBS["distinct"]
    job(rig, rig.stream(DELIVERED_EVENTS)).awaitTermination()
    assert rig.stored() == expected


def test_streaming_allocation_matches_batch_after_each_delivery(spark, rig):
    received_events = []
    totals = create_df(spark, TOTALS, GROUP_TOTALS)
    for delivery in WEIGHTED_EVENT_BATCHES:
        received_events += [event[:4] for event in delivery]
        rig.land(delivery, DELIVERED_EVENTS)
        live_allocation(rig, rig.stream(DELIVERED_EVENTS)).awaitTermination()
        expected_df = allocate(create_df(spark, received_events, EVENTS), totals)
        assert collect_multiset(
            VersionedTable(spark, rig.table).read()
        ) == collect_multiset(expected_df)


def test_lines_with_null_timestamp_are_counted_across_restarts(rig):
    null_timestamp_counts = []
    for delivery in LINE_BATCHES:
        rig.land(delivery, TEXT_LINES)
        word_counts.start_hourly_word_count(
            rig.stream(TEXT_LINES),
            rig.table,
            rig.run,
            report_untimed=null_timestamp_counts.append,
        ).awaitTermination()
    assert null_timestamp_counts == [1, 2]


def test_restart_does_not_duplicate_logged_words(spark, rig):
    for delivery in LINE_BATCHES[:2]:
        rig.land(delivery, TEXT_LINES)
        word_counts.start_word_log(
            rig.stream(TEXT_LINES), rig.table, rig.run
        ).awaitTermination()
    logged_words = sorted(collect_rows(spark.read.parquet(rig.table)))
    assert logged_words == [
        (1, 1, "b"),
        (1, 2, "a"),
        (1, 3, "b"),
        (2, 1, "a"),
        (3, 1, "c"),
        (3, 2, "a"),
    ]


def test_ingest_is_exactly_once_after_crash_between_table_writes(spark, rig, crash):
    def start_query():
        delivery_df = inputs.read_csv_delivery_stream(spark, str(rig.watched), EVENTS)
        return events.start_event_ingest(
            delivery_df, rig.table, rig.other_table, rig.run
        )

    header = "row_no,id,event_time,group_no,weight"
    # The row with the invalid timestamp is synthetic test data.
    write_text_file(
        rig.watched / "1.csv", header, "1,7,2025-03-03T12:00:00Z,1,2", "2,8,noon,1,2"
    )
    crash(start_query)
    start_query().awaitTermination()
    assert rig.stored() == [(1, 7, minutes_after_noon(0), 1, 2)]
    assert rig.stored(rig.other_table) == [(2, "8", "noon", "1", "2", None, None)]


def test_files_per_batch_splits_backlog_into_micro_batches(spark, rig):
    for delivery in LINE_BATCHES:
        rig.land(delivery, TEXT_LINES)
    batch_sizes = []
    lines = inputs.read_parquet_stream(
        spark, str(rig.watched), TEXT_LINES, files_per_batch=1
    )
    query = runner.start_foreach_batch(
        lines, lambda batch_df, _: batch_sizes.append(batch_df.count()), rig.run
    )
    query.awaitTermination()
    assert sorted(batch_sizes) == [1, 2, 2]
    assert all(
        spark.conf.get(setting, None) is None for setting in runner.STATE_DEFAULTS
    )


def test_replay_emits_complete_batches_in_numeric_order(spark, rig):
    df = spark.range(12, numPartitions=3).selectExpr(
        "array(10, -1, 2)[int(id % 3)] AS batch_no"
    )
    replay, batches = StreamReplay.of_batches(df), []

    def record_batch(batch_df, _):
        batches.append(collect_rows(batch_df))

    replay.feed(
        runner.start_foreach_batch(
            replay.stream, record_batch, StreamRun(rig.run.checkpoint)
        )
    )
    assert batches == [[(batch_no,)] * 4 for batch_no in (-1, 2, 10)]
    assert not spark.streams.active


SOURCES = {
    "text": (inputs.text_file_lines, lambda path: write_text_file(path, "a")),
    "parquet": (
        lambda spark, source_dir: inputs.read_parquet_stream(
            spark, source_dir, GROUP_TOTALS
        ),
        lambda path: write_parquet_file(path, TOTALS[:1], GROUP_TOTALS),
    ),
    "csv": (
        lambda spark, source_dir: inputs.read_csv_delivery_stream(
            spark, source_dir, GROUP_TOTALS, numbered=False
        ),
        lambda path: write_text_file(path, "group_no,total_value", "1,10"),
    ),
}


@pytest.mark.parametrize(("source", "write"), SOURCES.values(), ids=SOURCES)
def test_backdated_file_is_processed_exactly_once(spark, rig, tmp_path, source, write):
    batch_sizes = []

    def start_query(run):
        stream = source(spark, str(rig.watched))
        return runner.start_foreach_batch(
            stream, lambda batch_df, _: batch_sizes.append(batch_df.count()), run
        )

    def add_source_file(name: str, days_ago: int) -> None:
        mtime = time.time() - days_ago * 24 * 3600
        os.utime(write(tmp_path / name), (mtime, mtime))
        (tmp_path / name).rename(rig.watched / name)

    query = start_query(replace(rig.run, drain=False))
    for name, days_ago in [("fresh", 0), ("backfill", 365)]:
        add_source_file(name, days_ago)
        query.processAllAvailable()
    query.stop()
    assert batch_sizes == [1, 1]
    add_source_file("older", 400)
    start_query(rig.run).awaitTermination()
    assert batch_sizes == [1, 1, 1]


@pytest.mark.parametrize(
    "micro_batches",
    [[[1, 2, 3, 4, 5]], [[1], [2, 3], [5], [4]], [[4, 5], [1, 2], [3]]],
    ids=["backlog", "split deliveries", "out of turn"],
)
def test_writes_one_report_per_delivery_regardless_of_batching_or_order(
    rig, micro_batches
):
    job, expected = WORD_JOBS["reports"]
    for line_numbers in micro_batches:
        rig.land(
            [
                line
                for lines in LINE_BATCHES
                for line in lines
                if line[0] in line_numbers
            ],
            TEXT_LINES,
        )
        job(rig, rig.stream(TEXT_LINES)).awaitTermination()
    assert rig.stored() == expected


def test_keep_versions_limits_retention_of_superseded_reports(spark, rig):
    for file_no in range(4):
        write_text_file(rig.watched / f"{file_no}.txt", "a")
    lines = inputs.text_file_lines(spark, str(rig.watched), files_per_batch=1)
    run = replace(rig.run, keep_versions=1)
    word_counts.start_word_count(lines, rig.table, run).awaitTermination()
    retained_versions = sorted(
        path.parent.name for path in Path(rig.table).glob("_version-[2-9]/rows")
    )
    assert (retained_versions, rig.stored()) == (
        ["_version-4", "_version-5"],
        [("a", 4)],
    )


def test_single_group_update_reads_and_writes_only_its_bucket(spark, rig):
    totals = create_df(spark, [(group_no, 10) for group_no in range(40)], GROUP_TOTALS)

    def process_delivery(rows) -> None:
        rig.land(rows, EVENTS)
        paths = rig.other_table, rig.table
        events.start_allocation(
            rig.stream(EVENTS), totals, *paths, rig.run
        ).awaitTermination()

    with changed_settings(spark, {BUCKETS_SETTING: "16"}):
        process_delivery(
            [
                (event_id, minutes_after_noon(event_id), event_id % 40, 1)
                for event_id in range(400)
            ]
        )
    (bucket,) = VersionedTable(spark, rig.table).buckets_of(
        totals.where("group_no = 7")
    )
    base_dir = Path(rig.table).parent
    # Corrupt all other buckets so that the job fails if it reads any of them.
    for file in base_dir.glob("*table/_version-*/rows/*/*.parquet"):
        if file.parent.name != f"_bucket={bucket}":
            file.write_text("spoiled")
    process_delivery([(400, minutes_after_noon(400), 7, 10)])
    written_buckets = [path.name for path in base_dir.glob("*table/_version-3/rows/*/")]
    assert written_buckets == [f"_bucket={bucket}"] * 2
    group_df = VersionedTable(spark, rig.table).read([bucket]).where("group_no = 7")
    assert sorted(str(row[-1]) for row in collect_rows(group_df)) == ["0.50"] * 10 + [
        "5.00"
    ]


@pytest.mark.parametrize(("event_buckets", "lookups"), [(4, 1), (3, 2)])
def test_identically_bucketed_tables_share_bucket_lookup(
    spark, rig, monkeypatch, event_buckets, lookups
):
    lookup_calls = []
    original_buckets_of = VersionedTable.buckets_of

    def spy_buckets_of(table, rows):
        lookup_calls.append(table.path)
        return original_buckets_of(table, rows)

    monkeypatch.setattr(VersionedTable, "buckets_of", spy_buckets_of)
    rig.run.table(spark, rig.other_table, EVENTS, ["group_no"], event_buckets)
    rig.run.table(spark, rig.table, ALLOCATION, ["group_no"], 4)
    deliveries = [*WEIGHTED_EVENT_BATCHES[:2], [(5, minutes_after_noon(3), None, 1, 3)]]
    for delivery in deliveries:
        rig.land(delivery, DELIVERED_EVENTS)
        live_allocation(rig, rig.stream(DELIVERED_EVENTS)).awaitTermination()
    assert len(lookup_calls) == lookups * len(deliveries)
    received_df = create_df(
        spark, [event[:4] for delivery in deliveries for event in delivery], EVENTS
    )
    expected_df = allocate(received_df, create_df(spark, TOTALS, GROUP_TOTALS))
    assert collect_multiset(
        VersionedTable(spark, rig.table).read()
    ) == collect_multiset(expected_df)


def test_streaming_ingest_quarantines_only_malformed_lines(spark, rig):
    # The malformed lines are synthetic test data.
    malformed = {
        2: '2,2,"2025-03-03T12:00:00Z,1,2',
        3: "3,3,2025-03-03T12:00:00Z,1,12,5",
    }
    lines = [
        malformed.get(n, f"{n},{n},2025-03-03T12:00:00Z,1,2") for n in range(1, 1001)
    ]
    write_text_file(
        rig.watched / "1.csv", "row_no,id,event_time,group_no,weight", *lines
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        delivery_df = inputs.read_csv_delivery_stream(spark, str(rig.watched), EVENTS)
        delivery_df = delivery_df.selectExpr("*", "spark_partition_id() AS task")
        events.start_event_ingest(
            delivery_df, rig.table, rig.other_table, rig.run
        ).awaitTermination()
    assert [row[0] for row in rig.stored()] == [1, *range(4, 1001)]
    assert len({row[-1] for row in rig.stored()}) > 1
    assert [row[:-1] for row in rig.stored(rig.other_table)] == [
        (2, None, None, None, None, "quotes", malformed[2]),
        (3, None, None, None, None, "fields", malformed[3]),
    ]
