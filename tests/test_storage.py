"""Tests for scratch storage, file formats and table formats."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from centwise.errors import FormatUnavailableError, OutputExistsError, StorageError
from centwise.jvm import has_class
from centwise.sources import csv_files, lakehouse, scratch, storage
from centwise.sources.formats import CSV, PARQUET, round_trip
from centwise.sources.parquet_files import write_parquet
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.comparison import collect_multiset, collect_rows
from tests.frames import read_folder_contents, create_df, write_text_file


@pytest.fixture
def texts(spark):
    return create_df(spark, enumerate([*EDGE_CASE_TEXTS, None]), "id LONG, text STRING")


@pytest.fixture
def has_delta(spark):
    return has_class(spark, lakehouse.DELTA_CLASS)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark, shared_dir):
    unrelated_file = Path(write_text_file(shared_dir / "of-another-job.txt", "stays"))
    outer_scope_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.scratch_scope():
        files = scratch.materialize(spark.range(3), "passing").inputFiles()
    paths = [Path(urlsplit(file).path) for file in files]
    assert paths and all(
        shared_dir in path.parents and not path.exists() for path in paths
    )
    assert outer_scope_df.count() == 3
    assert unrelated_file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_directory_name_is_not_treated_as_glob(spark, tmp_path):
    write_text_file(tmp_path / "[ab]" / "day=1" / "rows")
    write_text_file(tmp_path / "a" / "day=2" / "rows")
    assert storage.list_partition_values(spark, f"{tmp_path}/[ab]", "day") == ["1"]


@pytest.mark.parametrize("stored_as", [PARQUET, *lakehouse.TABLE_FORMATS])
def test_typed_format_round_trip_preserves_schema_and_rows(
    texts, tmp_path, stored_as, has_delta
):
    if stored_as == lakehouse.DELTA and not has_delta:
        pytest.skip("the Delta Lake package is not on the class path")
    stored_df = round_trip(texts, f"{tmp_path}/table", stored_as)
    assert (stored_df.dtypes, collect_multiset(stored_df)) == (
        texts.dtypes,
        collect_multiset(texts),
    )


def test_csv_round_trip_returns_strings_and_reads_empty_as_null(texts, tmp_path):
    stored_df = round_trip(texts, f"{tmp_path}/table", CSV)
    assert collect_multiset(stored_df) == collect_multiset(
        texts.selectExpr("string(id)", "nullif(text, '')")
    )


def test_csv_supports_lossless_round_trip(spark, texts, tmp_path):
    csv_files.write_csv(texts, f"{tmp_path}/table")
    options = {"keep_empty_text": True, "multiline": True}
    stored_df = csv_files.read_csv(spark, f"{tmp_path}/table", texts.schema, **options)
    assert collect_multiset(stored_df) == collect_multiset(texts)


@pytest.mark.parametrize("stored_as", [PARQUET, CSV, lakehouse.VERSIONED_PARQUET])
def test_write_to_existing_output_fails_without_modifying_it(
    spark, tmp_path, stored_as
):
    round_trip(spark.range(3), f"{tmp_path}/table", stored_as)
    before = read_folder_contents(tmp_path)
    with pytest.raises(OutputExistsError, match="left untouched"):
        round_trip(spark.range(5), f"{tmp_path}/table", stored_as)
    assert read_folder_contents(tmp_path) == before


def test_overwrite_replaces_all_rows_and_backs_up_old_files(spark, tmp_path):
    write_parquet(spark.range(3), f"{tmp_path}/out")
    assert collect_rows(
        write_parquet(spark.range(7, 8), f"{tmp_path}/out/", replace=True)
    ) == [(7,)]
    (backup,) = tmp_path.glob("out.replaced-*")
    assert spark.read.parquet(str(backup)).count() == 3


def test_failed_overwrite_preserves_existing_output(spark, tmp_path):
    write_parquet(spark.range(3), f"{tmp_path}/out")
    before = read_folder_contents(tmp_path / "out")
    failing_df = spark.range(9).where(assert_true(col("id") < 8).isNull())
    with pytest.raises(SparkRuntimeException):
        write_parquet(failing_df, f"{tmp_path}/out", replace=True)
    assert read_folder_contents(tmp_path / "out") == before


def test_unavailable_format_raises_unless_fallback_is_given(spark, has_delta, caplog):
    if has_delta:
        pytest.skip("the Delta Lake package is on the class path")
    with pytest.raises(FormatUnavailableError, match="'delta' is not installed"):
        lakehouse.choose_format(spark, lakehouse.DELTA)
    selected_format = lakehouse.choose_format(
        spark, lakehouse.DELTA, lakehouse.VERSIONED_PARQUET
    )
    assert selected_format == lakehouse.VERSIONED_PARQUET
    assert "using 'versioned-parquet' instead" in caplog.text


def test_has_class_finds_class_on_classpath(spark):
    assert has_class(spark, "org.apache.parquet.hadoop.ParquetReader")
