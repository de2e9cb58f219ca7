"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work with any path Spark itself can write to.
Deletes are limited to a :class:`TemporaryFolder` or :class:`StagingFolder` created by the same run.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from centwise.errors import OutputExistsError, StorageError
from centwise.jvm import resolve_hadoop_path

# The marker file that Spark creates after a successful write, and the option that enables it.
SUCCESS_FILE = "_SUCCESS"
SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class TemporaryFolder:
    """A uniquely named temporary folder in ``parent``.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{unique_name(prefix)}"
        self._file_system, self._location = resolve_hadoop_path(spark, self.path)
        if not self._file_system.mkdirs(self._location):
            raise StorageError(f"could not create {self.path}")
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class StagingFolder:
    """A staging folder in ``parent``, which Spark's readers ignore until it is published."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._name = unique_name("_draft")
        self.path = f"{parent}/{self._name}"
        create_file(spark, f"{self.path}/{self._name}.owner", b"")

    def publish(self, target: str) -> bool:
        """Rename to ``target`` and return True on success. Exactly one concurrent writer succeeds."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        if not exists(self._spark, target):
            # If another writer publishes after the check, this folder is moved inside the target.
            fs.rename(hadoop_path, resolve_hadoop_path(self._spark, target)[1])
        if not exists(self._spark, f"{target}/{self._name}.owner"):
            return False
        self.path = target
        return True

    def discard(self, subfolder: str) -> None:
        """Recursively delete a subfolder."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, f"{self.path}/{subfolder}")
        fs.delete(hadoop_path, True)


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise :class:`OutputExistsError` if any of ``paths`` exists."""
    for path in paths:
        if exists(spark, path):
            raise OutputExistsError(f"{path} exists already and was left untouched")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return a table's partition values, parsed from its ``<column>=<value>`` folder names."""
    return [
        path.rpartition("=")[2] for path in glob_paths(spark, folder, f"{column}=*")
    ]


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system, rather than HDFS or an object store."""
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    require_paths_absent(spark, target)
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise StorageError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if ``path`` already exists."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if ``path`` already exists."""
    require_paths_absent(spark, path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
