"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order, with timestamps in UTC."""
    return _to_tuples(df.toArrow())


def collect_multiset(df) -> Counter:
    return Counter(collect_rows(df))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's, with a tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = Counter(_to_tuples(actual.drop_columns(float_columns)))
    expected_rows = Counter(_to_tuples(expected.drop_columns(float_columns)))
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        unexpected.most_common(5),
        missing.most_common(5),
    )
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    for name in float_columns:
        assert_allclose(
            actual.sort_by(sort_keys)[name],
            expected.sort_by(sort_keys)[name],
            rtol=1e-12,
        )


def _normalize_type(arrow_type):
    if pa.types.is_timestamp(arrow_type):
        return "instant" if arrow_type.tz else "local time"
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    if pa.types.is_struct(arrow_type):
        return [(field.name, _normalize_type(field.type)) for field in arrow_type]
    return str(arrow_type)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        (
            [_to_hashable(value) for value in column.to_pylist()]
            if pa.types.is_nested(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return list(zip(*columns))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
