"""Tests for versioned tables with atomic commits."""

import json
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, rand

from centwise.errors import (
    DataQualityError,
    ConcurrentWriteError,
    SchemaMismatchError,
    TableNotReadyError,
)
from centwise.jobs import upserts
from centwise.jobs.upserts import insert, replace_rows_by_key, upsert
from centwise.sources import storage, versioned
from centwise.sources.versioned import BUCKET_PER_KEY, VersionedTable
from tests.comparison import collect_rows
from tests.frames import read_folder_contents, create_df

INITIAL_ROWS = [(1, "a"), (1, "b"), (2, "c")]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, "key LONG, text STRING")


@pytest.fixture
def table(rows, tmp_path):
    return VersionedTable.create(rows(*INITIAL_ROWS), f"{tmp_path}/keyed", ["key"])


@pytest.fixture
def log(rows, tmp_path):
    return VersionedTable.create(rows(*INITIAL_ROWS), f"{tmp_path}/keyless")


def reopen_table(table, **options) -> VersionedTable:
    return VersionedTable(table.spark, table.path, **options)


def reopen_and_read_rows(table) -> list[tuple]:
    return sorted(collect_rows(reopen_table(table).read()))


def test_writes_apply_in_order_without_modifying_existing_files(table, rows, tmp_path):
    original_files = read_folder_contents(tmp_path)
    replace_rows_by_key(
        table, rows((1, None), (2, None), (3, None)), rows((1, "old"), (3, "added"))
    )
    upsert(table, rows((1, "new")))
    insert(table, rows((1, "later")).select("text", "key"))
    assert reopen_and_read_rows(table) == [(1, "later"), (1, "new"), (3, "added")]
    assert original_files.items() <= read_folder_contents(tmp_path).items()


@pytest.mark.usefixtures("large_scale_plans")
def test_read_after_upserts_is_single_file_scan(table, rows, capsys):
    for key in range(3):
        upsert(table, rows((key, "new")))
    reopen_table(table).read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Exchange|Aggregate", plan)


def test_insert_writes_only_new_rows(spark, table, rows):
    insert(table, rows((1, "later")))
    written_rows = spark.read.parquet(f"{table.path}/_version-2/rows").select(
        "key", "text"
    )
    assert collect_rows(written_rows) == [(1, "later")]
    assert reopen_and_read_rows(table) == sorted([*INITIAL_ROWS, (1, "later")])


def test_fragmented_bucket_is_compacted_without_data_loss(table, rows, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_FOLDERS_PER_BUCKET", 3)
    table = reopen_table(table, keep_versions=0)
    new_rows = [(1, f"new {n}") for n in range(6)]
    for row in new_rows:
        insert(table, rows(row))
        assert max(table.folders_per_bucket.values()) <= 3
    assert reopen_and_read_rows(table) == sorted(INITIAL_ROWS + new_rows)


def test_table_without_key_hash_metadata_preserves_bucketing(
    spark, rows, tmp_path, monkeypatch
):
    original_create_text = storage.create_text

    def create_text_without_key_hash(spark, path, text):
        metadata = {
            name: value
            for name, value in json.loads(text).items()
            if name != "key_hash"
        }
        return original_create_text(spark, path, json.dumps(metadata))

    with monkeypatch.context() as patch:
        patch.setattr(versioned, "_KEY_HASH", "xxhash64")
        patch.setattr(storage, "create_text", create_text_without_key_hash)
        table = VersionedTable.create(rows(*INITIAL_ROWS), str(tmp_path), ["key"], 1000)
    upsert(reopen_table(table), rows((1, "new")))
    assert reopen_and_read_rows(table) == [(1, "new"), (2, "c")]


def test_reads_have_snapshot_isolation(table, rows):
    snapshot = table.read()
    table.overwrite(rows((9, "z")))
    assert sorted(collect_rows(snapshot)) == INITIAL_ROWS
    assert reopen_and_read_rows(table) == [(9, "z")]


def test_failed_write_is_not_visible_and_can_be_retried(table, rows):
    new_rows = rows((1, "x"), (2, "y"))
    failing_rows = new_rows.repartition(2).where(assert_true(rand() < 0).isNull())
    with pytest.raises(SparkRuntimeException):
        replace_rows_by_key(table, new_rows, failing_rows, "fix")
    assert reopen_and_read_rows(table) == INITIAL_ROWS
    replace_rows_by_key(reopen_table(table), new_rows, new_rows, "fix")
    assert reopen_and_read_rows(table) == [(1, "x"), (2, "y")]


def test_labelled_append_is_idempotent(log, rows):
    for label in ("monday", "tuesday", "monday"):
        reopen_table(log).append(rows((3, label)), label)
    assert reopen_and_read_rows(log) == [*INITIAL_ROWS, (3, "monday"), (3, "tuesday")]


def test_only_latest_label_in_series_is_retained(log, rows):
    for batch_id in range(4):
        log.append(rows(), f"stream/{batch_id}")
    assert [reopen_table(log).has(f"stream/{batch_id}") for batch_id in range(4)] == [
        False
    ] * 3 + [True]
    assert reopen_table(log).version == 5


def test_retention_deletes_only_superseded_rows_written_by_same_instance(
    rows, tmp_path
):
    original_table = VersionedTable.create(
        rows(*INITIAL_ROWS), str(tmp_path), ["key"], BUCKET_PER_KEY
    )
    table = reopen_table(original_table, keep_versions=1)
    upsert(table, rows((2, "first"), (3, "stays")))
    upsert(table, rows((2, "second")))
    upsert(table, rows((2, "third")))
    retained_versions = sorted(
        folder.parts[-3] for folder in tmp_path.glob("*/rows/_bucket=2")
    )
    assert retained_versions == ["_version-1", "_version-3", "_version-4"]
    assert reopen_and_read_rows(table) == [
        (1, "a"),
        (1, "b"),
        (2, "third"),
        (3, "stays"),
    ]


def test_stale_writer_is_rejected(log, rows):
    reopen_table(log).append(rows((3, "first")))
    with pytest.raises(ConcurrentWriteError, match="open it again"):
        log.append(rows((3, "second")))
    assert reopen_and_read_rows(log) == [*INITIAL_ROWS, (3, "first")]


def test_only_one_concurrent_writer_commits(log, rows, monkeypatch):
    def exists_with_concurrent_commit(spark, path):
        monkeypatch.undo()
        reopen_table(log).append(rows((3, "first")))
        return False

    original_publish = storage.StagingFolder.publish

    def publish_with_race(staging_folder, target):
        monkeypatch.setattr(storage, "exists", exists_with_concurrent_commit)
        return original_publish(staging_folder, target)

    monkeypatch.setattr(storage.StagingFolder, "publish", publish_with_race)
    with pytest.raises(ConcurrentWriteError):
        log.append(rows((3, "second")))
    reopen_table(log).append(rows((4, "next")))
    assert reopen_and_read_rows(log) == [*INITIAL_ROWS, (3, "first"), (4, "next")]


def test_incompatible_writes_are_rejected(spark, table, log, rows):
    with pytest.raises(SchemaMismatchError, match="takes"):
        log.append(spark.range(1))
    with pytest.raises(SchemaMismatchError, match="not a table with key columns"):
        upsert(log, rows())
    with pytest.raises(SchemaMismatchError, match="must be replaced"):
        table.append(rows())
    with pytest.raises(DataQualityError, match="outside the given buckets"):
        table.replace(rows((1, "x")), buckets=[])


def test_uncommitted_table_cannot_be_read(spark, tmp_path):
    with pytest.raises(TableNotReadyError):
        VersionedTable(spark, str(tmp_path)).read()
