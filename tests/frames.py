"""Helpers for building small DataFrames and files from Python values."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from centwise.schemas import EVENTS, GROUP_TOTALS

NOON = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def create_arrow_table(rows, schema: StructType | str) -> pa.Table:
    """Create an Arrow table from rows. Decimal values may be given as strings or integers."""
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    columns = list(zip(*rows)) or [[]] * len(schema)
    arrays = [
        _to_arrow_array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.table(arrays, names=schema.names)


def create_df(spark, rows, schema: StructType | str):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def groups(spark, group_specs: dict):
    """Create events (a minute apart) and totals from ``{group_no: (total, weights)}``."""
    group_weights = [
        (group, weight)
        for group, (_, weights) in group_specs.items()
        for weight in weights
    ]
    events = [
        (event_id, minutes_after_noon(event_id), *group_weight)
        for event_id, group_weight in enumerate(group_weights, start=1)
    ]
    totals = [(group, total) for group, (total, _) in group_specs.items()]
    return create_df(spark, events, EVENTS), create_df(spark, totals, GROUP_TOTALS)


def collect_column(df, column: str, order_by: str = "id") -> list:
    """Collect one column sorted by ``order_by``, converting decimals to strings."""
    values = df.toArrow().sort_by(order_by)[column].to_pylist()
    return [str(value) if isinstance(value, Decimal) else value for value in values]


def write_text_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_parquet_file(path: Path, rows, schema: StructType | str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def _to_arrow_array(values, arrow_type) -> pa.Array:
    if pa.types.is_decimal(arrow_type):
        values = [None if value is None else Decimal(value) for value in values]
    return pa.array(values, arrow_type)
