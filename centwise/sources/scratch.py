"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from centwise.errors import StorageError
from centwise.session import is_local_mode
from centwise.sources import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise StorageError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="centwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the current scope or the application ends."""
    folder = storage.TemporaryFolder(spark, get_shared_folder(spark), label)
    scope = _scope.get()
    return scope.enter_context(folder) if scope else folder.path


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new scratch folder, for writers that fail if the path exists."""
    return f"{create_scratch_folder(spark, label)}/rows"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch folders created within this context on exit.

    Write out results before exiting: DataFrames built inside must not be read afterwards.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    Use for results that are expensive to compute and read repeatedly, often with column pruning.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving partitions and row order within each."""
    spark = df.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
