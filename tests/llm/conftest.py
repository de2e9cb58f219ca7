"""Shared corpus fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest

from centwise.llm.batches import BATCH_BYTES_SETTING
from tests.conftest import changed_settings
from tests.frames import write_parquet_file
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return _write_tables(
        made_up.build_edge_case_tables(), tmp_path_factory.mktemp("odd-corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return _write_tables(
        dict.fromkeys(made_up.SCHEMAS, []), tmp_path_factory.mktemp("empty-corpus")
    )


@pytest.fixture
def small_batches(spark):
    """Lower the batch size so Python workers receive multiple batches, as with a large corpus."""
    with changed_settings(spark, {BATCH_BYTES_SETTING: "20000"}):
        yield


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request):
    """Return the sample, edge-case (with large-scale plans) or empty corpus directory."""
    if request.param == "odd":
        for name in ("large_scale_plans", "many_slices", "small_batches"):
            request.getfixturevalue(name)
    fixture_names = {
        "sample": "data_dir",
        "odd": "odd_corpus_dir",
        "empty": "empty_corpus_dir",
    }
    return request.getfixturevalue(fixture_names[request.param])


@pytest.fixture
def texts(corpus_dir) -> list[tuple]:
    """Return the ID and text of every document in ``corpus_dir``."""
    return stored(corpus_dir, "documents", "doc_id", "text")


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def _write_tables(tables: dict, output_dir) -> str:
    for name, rows in tables.items():
        padded_rows = [(*row, *made_up.CLASHING_NAMES) for row in rows]
        extra_columns_ddl = "".join(
            f", `{column}` STRING" for column in made_up.CLASHING_NAMES
        )
        write_parquet_file(
            output_dir / f"{name}.parquet",
            padded_rows,
            made_up.SCHEMAS[name] + extra_columns_ddl,
        )
    return str(output_dir)
