"""Versioned Parquet tables with atomic commits, for clusters without Delta.

This module only adds a commit marker. Spark writes each commit as plain Parquet to a staging
folder, which is then renamed to the next version number. Reads are plain scans; any merging is
done at write time (see :mod:`~centwise.jobs.upserts`).
"""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, raise_error
from pyspark.sql.types import StructType

from centwise.errors import (
    DataQualityError,
    ConcurrentWriteError,
    OutputExistsError,
    SchemaMismatchError,
    TableNotReadyError,
)
from centwise.sources import storage

# Bucket count for new keyed tables. Defaults to one bucket per cluster core.
BUCKETS_SETTING = "spark.centwise.tableBuckets"
# Sentinel bucket count: use the table's single integer key as the bucket id.
BUCKET_PER_KEY = 0

_BUCKET, _MARKER = "_bucket", "commit.json"
# Matches Spark's shuffle hash, so each task holds a single bucket when the partition count is a
# multiple of the bucket count.
_KEY_HASH = "hash"


@dataclass(frozen=True)
class _VersionMetadata:
    """Metadata for one version of a table."""

    schema: str
    keys: list[str]
    n_buckets: int
    labels: list[str] = field(default_factory=list)
    # Unkeyed tables: the current data is the union of all versions from this one on.
    first_version: int = 1
    # Keyed tables: a (bucket, version) pair per version with rows of a bucket; version 0 if emptied.
    bucket_versions: list[tuple[int, int]] = field(default_factory=list)
    # The SQL function that hashes the keys. The default applies to tables whose metadata omits it.
    key_hash: str = "xxhash64"


class VersionedTable:
    """A table that stores each commit as a new numbered folder of Parquet files.

    An unkeyed table supports appends. A keyed table is bucketed by its keys. Buckets are read,
    appended to and replaced independently, so a commit's cost scales with the affected buckets.

    A commit may have a ``label`` and is skipped if that label is already recorded, which makes
    retries idempotent. For labels of the form ``series/step``, only the latest per series is kept.

    An instance is pinned to the version it opened or last wrote. If another writer commits the
    next version first, that commit is kept and this instance raises
    :class:`~centwise.errors.ConcurrentWriteError`.

    Args:
        keep_versions: delete data written by this instance once it has been superseded for this
            many versions. Readers must finish by then. By default, nothing is deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._keep_versions = keep_versions
        self.version = self._latest_version()
        self._known: _VersionMetadata | None = None
        self._own: dict[int, storage.StagingFolder] = {}
        self._superseded: deque[list[tuple[int, str]]] = deque()

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        keys: Sequence[str] = (),
        n_buckets: int | None = None,
    ) -> VersionedTable:
        """Create a table from ``df``, bucketed by ``keys`` if any are given."""
        spark = df.sparkSession
        table = cls(spark, path)
        if table.version:
            raise OutputExistsError(
                f"{path} holds a table already and was left untouched"
            )
        if n_buckets is None:
            default_parallelism = spark.sparkContext.defaultParallelism
            n_buckets = int(spark.conf.get(BUCKETS_SETTING, str(default_parallelism)))
        schema_json = df.schema.toNullable().json()
        table._known = _VersionMetadata(
            schema_json, list(keys), n_buckets, key_hash=_KEY_HASH
        )
        table.overwrite(df)
        return table

    @property
    def schema(self) -> StructType:
        """The schema stored in the table metadata."""
        return StructType.fromJson(json.loads(self._marker.schema))

    @property
    def keys(self) -> list[str]:
        """The key columns that the table is bucketed by."""
        return self._marker.keys

    @property
    def buckets(self) -> list[int]:
        """The ids of all buckets ever written, including empty ones."""
        return sorted({bucket for bucket, _ in self._marker.bucket_versions})

    @property
    def n_buckets(self) -> int:
        """The number of buckets that the keys are hashed into, or ``BUCKET_PER_KEY``."""
        return self._marker.n_buckets

    @property
    def bucketing(self) -> tuple:
        """The bucketing spec. Tables with equal specs assign a key to the same bucket."""
        typed_keys = tuple((key, self.schema[key].dataType) for key in self.keys)
        return typed_keys, self._marker.key_hash, self.n_buckets

    @property
    def folders_per_bucket(self) -> Counter[int]:
        """The number of folders that hold each bucket's current rows."""
        return Counter(
            bucket for bucket, version in self._marker.bucket_versions if version
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label is already recorded."""
        return label in self._marker.labels

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted ids of the buckets that the keys in ``df`` map to."""
        return sorted(
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        )

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of ``buckets`` (all by default). Later commits do not affect the result."""
        folders = [
            f"{self._folder(version)}/{subfolder}"
            for version, subfolder in self._parts(buckets)
        ]
        if folders:
            return self.spark.read.schema(self.schema).parquet(*folders)
        return create_empty_df(self.spark, self.schema)

    def overwrite(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, label, self.buckets, is_whole=True)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to an unkeyed table."""
        if self.keys:
            raise SchemaMismatchError(
                f"{self.path} has key columns, so its buckets must be replaced"
            )
        self._commit(df, label, [])

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        *,
        buckets: Sequence[int],
        extend_others: bool = False,
        is_laid_out: bool = False,
    ) -> None:
        """Overwrite ``buckets`` with ``df``.

        Args:
            extend_others: append rows that belong to other buckets instead of raising an error.
            is_laid_out: each partition already holds only a few buckets, so skip the shuffle.
                If set incorrectly, the data is still correct but is written as many small files.
        """
        self._require_keys()
        self._commit(
            df, label, buckets, extend_others=extend_others, is_laid_out=is_laid_out
        )

    @property
    def _marker(self) -> _VersionMetadata:
        if self._known is None:
            if not self.version:
                raise TableNotReadyError(f"{self.path} holds no finished table")
            metadata_json = storage.read_text(
                self.spark, f"{self._folder(self.version)}/{_MARKER}"
            )
            self._known = _VersionMetadata(**json.loads(metadata_json))
        return self._known

    def _commit(
        self,
        df: DataFrame,
        label: str,
        replaced_buckets: Sequence[int],
        *,
        is_whole: bool = False,
        extend_others: bool = False,
        is_laid_out: bool = False,
    ) -> None:
        if self.has(label):
            return
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise SchemaMismatchError(
                f"{self.path} takes {expected_dtypes}, not {dict(df.dtypes)}"
            )
        version = self.version + 1
        staging = storage.StagingFolder(self.spark, self.path)
        written_buckets = self._write(
            df.select(*expected_dtypes), f"{staging.path}/rows", is_laid_out
        )
        if not (is_whole or extend_others) and not set(written_buckets) <= set(
            replaced_buckets
        ):
            raise DataQualityError(
                f"rows for {self.path} lie outside the given buckets"
            )
        replaced_set = set(replaced_buckets)
        bucket_versions = [
            (bucket, v)
            for bucket, v in self._marker.bucket_versions
            if bucket not in replaced_set
        ]
        bucket_versions += (
            dict.fromkeys(replaced_buckets, 0) | dict.fromkeys(written_buckets, version)
        ).items()
        latest_labels = {
            name.partition("/")[0]: name
            for name in (*self._marker.labels, label)
            if name
        }
        metadata = replace(
            self._marker,
            labels=list(latest_labels.values()),
            first_version=version if is_whole else self._marker.first_version,
            bucket_versions=sorted(bucket_versions),
        )
        storage.create_text(
            self.spark, f"{staging.path}/{_MARKER}", json.dumps(asdict(metadata))
        )
        if not staging.publish(self._folder(version)):
            raise ConcurrentWriteError(
                f"{self.path} has changed since it was opened; open it again"
            )
        previous_parts = self._parts()
        self.version, self._known, self._own[version] = version, metadata, staging
        self._retire(set(previous_parts) - set(self._parts()))

    def _write(self, df: DataFrame, folder: str, is_laid_out: bool) -> list[int]:
        """Write ``df`` and return its bucket ids. Spark splits large buckets into multiple files."""
        if not self.keys:
            df.write.parquet(folder)
            return []
        df = df.withColumn(_BUCKET, self._bucket())
        partitioned_df = df if is_laid_out else df.hint("rebalance", _BUCKET)
        # Sorting by key improves compression, both on disk and in later shuffles.
        sorted_df = partitioned_df.sortWithinPartitions(_BUCKET, *self.keys)
        sorted_df.write.parquet(folder, partitionBy=_BUCKET, compression="zstd")
        return [
            int(bucket)
            for bucket in storage.list_partition_values(self.spark, folder, _BUCKET)
        ]

    def _require_keys(self) -> None:
        if not self.keys:
            raise SchemaMismatchError(f"{self.path} is not a table with key columns")

    def _bucket(self) -> Column:
        self._require_keys()
        key_cols = [col(key).cast(self.schema[key].dataType) for key in self.keys]
        if self._marker.n_buckets == BUCKET_PER_KEY:
            return coalesce(
                key_cols[0], raise_error(f"{self.keys[0]} must not be null")
            )
        return pmod(
            call_function(self._marker.key_hash, *key_cols), lit(self._marker.n_buckets)
        )

    def _parts(self, buckets: Iterable[int] | None = None) -> list[tuple[int, str]]:
        """Return the current data folders as (version, relative path) pairs."""
        if not self.keys:
            return [
                (v, "rows") for v in range(self._marker.first_version, self.version + 1)
            ]
        selected_buckets = set(self.buckets if buckets is None else buckets)
        bucket_versions = self._marker.bucket_versions
        return [
            (v, f"rows/{_BUCKET}={bucket}")
            for bucket, v in bucket_versions
            if v and bucket in selected_buckets
        ]

    def _retire(self, superseded_parts: Iterable[tuple[int, str]]) -> None:
        if self._keep_versions is None:
            return
        self._superseded.append(
            [(v, subfolder) for v, subfolder in superseded_parts if v in self._own]
        )
        if len(self._superseded) > self._keep_versions:
            for version, subfolder in self._superseded.popleft():
                self._own[version].discard(subfolder)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on contiguous versions."""
        latest, step = 0, 1
        while step:
            if storage.exists(self.spark, f"{self._folder(latest + step)}/{_MARKER}"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _folder(self, version: int) -> str:
        return f"{self.path}/_version-{version}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_cols).limit(0)
