"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from centwise import jvm
from centwise.errors import SchemaMismatchError
from centwise.session import SHUFFLE_PARTITIONS_SETTING
from centwise.sources.scratch import materialize

# Minimum row count of a hot group. Smaller groups are never worth splitting.
HOT_GROUP_ROWS_SETTING = "spark.centwise.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000
# Target maximum rows per task, since a task buffers its rows once per sort and aggregation.
ROWS_PER_TASK_SETTING = "spark.centwise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Sampling this many rows from a group estimates its size to within about 10%.
_SAMPLED_ROWS_PER_HOT_GROUP = 100
_SMALL_TABLE_BYTES = 2 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20
_TASK = "_task"
# Bitmap size in 64-bit words. Each key hashes to a single bit.
_BITMAP_WORDS = 2**19


class GroupSizes(NamedTuple):
    """A predicate matching hot groups, with estimated row counts for ordinary and hot groups."""

    is_hot: Column | None
    ordinary_rows: float
    hot_rows: float


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(spark: SparkSession, n_rows: float) -> int | None:
    """Enough tasks to give each at most ``spark.centwise.rowsPerTask`` of ``n_rows`` on average.

    None if a task per core is enough, so that Spark may choose. It goes by compressed bytes and
    never exceeds its shuffle partitions, which lets the tasks of larger tables outgrow memory.
    """
    required_partitions = n_rows / int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return get_shuffle_partitions(spark) * ceil(
        required_partitions / get_shuffle_partitions(spark)
    )


def repartition_by_keys(
    df: DataFrame, n_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Hash partition ``df`` by ``keys``. Spark chooses the count if ``n_partitions`` is None."""
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching the hot groups of ``df``, or None if there are none."""
    return estimate_group_sizes(df, keys).is_hot


def estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Detect the hot groups of ``df`` and estimate the hot and ordinary row counts.

    A group is hot if it has at least ``spark.centwise.hotGroupRows`` rows and would fill half of
    an average partition (see :func:`estimate_num_partitions`). There are thus at most two hot
    groups per partition, so a table with one row per hot group is safe to broadcast.

    Sizes are estimated eagerly from a sample of the key columns. The estimate only affects the
    execution strategy; every row is processed, with the same result, either way.
    """
    spark = df.sparkSession
    min_hot_rows = int(
        spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / min_hot_rows)
    # A predicate on an unhashed integer key is pushed down to the scan and can skip row groups.
    is_integer_key = len(keys) == 1 and isinstance(
        df.schema[keys[0]].dataType, IntegralType
    )
    group_key = col(keys[0]) if is_integer_key else _key_hash(df, keys)

    sample_df = (
        df.select(*keys).sample(fraction, seed=0).select(group_key.alias("group"))
    )
    sizes_df = sample_df.rollup("group").agg(
        count("*").alias("size"), grouping_id().alias("is_all")
    )
    ranked_df = sizes_df.orderBy(desc("is_all"), desc("size"))
    initial_limit = 2 * get_shuffle_partitions(spark)
    top_groups = ranked_df.take(initial_limit + 1)
    n_sampled = top_groups[0].size if top_groups else 0
    max_hot_groups = 2 * (
        estimate_num_partitions(spark, n_sampled / fraction)
        or get_shuffle_partitions(spark)
    )
    sample_threshold = max(min_hot_rows * fraction, n_sampled / max_hot_groups)
    if (
        max_hot_groups >= len(top_groups) > initial_limit
        and top_groups[-1].size >= sample_threshold
    ):
        top_groups = ranked_df.take(max_hot_groups + 1)
    hot_sizes = {
        row.group: row.size for row in top_groups[1:] if row.size >= sample_threshold
    }
    if not hot_sizes:
        return GroupSizes(None, n_sampled / fraction, 0)
    in_hot_keys = group_key.isin(sorted(hot_sizes.keys() - {None}))
    n_hot_sampled = sum(hot_sizes.values())
    is_hot = (
        group_key.isNull() | in_hot_keys
        if None in hot_sizes
        else group_key.isNotNull() & in_hot_keys
    )
    return GroupSizes(
        is_hot, (n_sampled - n_hot_sampled) / fraction, n_hot_sampled / fraction
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to avoid skew.

    If ``lookup_df`` is within the session's broadcast threshold, ``df`` is not shuffled. Otherwise,
    rows with hot keys are spread over all partitions and their lookup rows are replicated to each.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"how must be inner, left, semi or anti, not {how!r}")
    sizes = None if is_broadcastable(lookup_df) else estimate_group_sizes(df, keys)
    if sizes is None or sizes.is_hot is None:
        return df.join(lookup_df, list(keys), how)
    spark, is_hot = df.sparkSession, sizes.is_hot
    n_partitions = estimate_num_partitions(
        spark, sizes.ordinary_rows + sizes.hot_rows
    ) or get_shuffle_partitions(spark)
    hash_partition_id = pmod(_key_hash(df, keys), lit(n_partitions)).cast("int")
    # Salting by input partition also spreads duplicate rows, and is deterministic on task retry.
    salt = when(is_hot, spark_partition_id() % n_partitions).otherwise(
        hash_partition_id
    )
    lookup_salts = when(is_hot, sequence(lit(0), lit(n_partitions - 1))).otherwise(
        array(hash_partition_id)
    )
    # Use the salt directly as the partition ID. Hashed salts would collide and overload some tasks.
    salted_df = df.withColumn(_TASK, salt).repartitionById(n_partitions, _TASK)
    salted_lookup_df = lookup_df.withColumn(
        _TASK, explode(lookup_salts)
    ).repartitionById(n_partitions, _TASK)
    return salted_df.join(salted_lookup_df, [*keys, _TASK], how).drop(_TASK)


def bitmap_anti_join(
    df: DataFrame, exclusions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a materialized ``df`` with many rows per key, shuffling keys but few full rows.

    Excluded and retained keys are hashed into two fixed-size bitmaps. A row whose bit is set in
    only one bitmap is kept or dropped without a shuffle. Excluded keys whose bit is set in both
    are broadcast to resolve the collisions in the same scan. The colliding rows are only reread
    and shuffled if there are too many such keys to broadcast.
    """
    if is_broadcastable(exclusions_df) or is_broadcastable(df):
        return df.join(exclusions_df, list(keys), "anti")
    key_hash = _key_hash(df, keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    excluded_keys_df = exclusions_df.select(*keys, lit(True).alias("_goes"))
    flagged_keys_df = (
        df.select(*keys).distinct().join(excluded_keys_df, list(keys), "left")
    )
    bitmaps_df = flagged_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(when(col("_goes"), bit_mask).otherwise(0)).alias("_going"),
        bit_or(when(col("_goes"), 0).otherwise(bit_mask)).alias("_staying"),
    )
    bitmaps_df = materialize(bitmaps_df.where("_staying != 0"), "key-bitmaps")
    maybe_excluded, maybe_retained = (
        col(name).bitwiseAND(bit_mask) != 0 for name in ("_going", "_staying")
    )
    in_retained_bitmap = (word_index == col("_word")) & maybe_retained
    prefiltered_df = df.join(broadcast(bitmaps_df), in_retained_bitmap)
    colliding_keys_df = excluded_keys_df.join(
        broadcast(bitmaps_df), in_retained_bitmap & maybe_excluded, "semi"
    )
    colliding_keys_df = materialize(colliding_keys_df, "doubtful-keys")

    def drop_excluded_rows(candidates_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        # Left join and filter: Spark would push an anti-join below the bitmap join, onto all rows.
        joined_df = skew_aware_join(
            candidates_df.select(*df.columns), keys_df, keys, "left"
        )
        return joined_df.where("_goes IS NULL").select(*df.columns)

    if is_broadcastable(colliding_keys_df):
        return drop_excluded_rows(prefiltered_df, colliding_keys_df)
    retained_df = prefiltered_df.where(~maybe_excluded).select(*df.columns)
    return retained_df.unionByName(
        drop_excluded_rows(prefiltered_df.where(maybe_excluded), excluded_keys_df)
    )


def broadcast_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``small_df`` and join it to ``df`` using null-safe equality on ``keys``.

    Only use this for tables of bounded size, such as one row per hot group or per partition.
    """
    key_aliases = {key: f"_bounded_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    broadcast_df = broadcast(small_df.withColumnsRenamed(key_aliases))
    return df.join(broadcast_df, join_conditions, how).drop(*key_aliases.values())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return jvm.estimated_bytes(df) <= jvm.broadcast_threshold(df.sparkSession)


def spread_over_cores(df: DataFrame, min_bytes: int = _SMALL_TABLE_BYTES) -> DataFrame:
    """Repartition a stored table if needed before expensive per-row work, such as text parsing.

    A medium-sized table may have too few row groups to use even half the cores, so it is shuffled
    across all of them. Tables under ``min_bytes`` are not worth the shuffle, and large tables
    already have enough parallelism.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_medium_sized = (
        min_bytes < jvm.estimated_bytes(df) < n_cores / 2 * _ROW_GROUP_BYTES
    )
    return df.repartition(n_cores) if is_medium_sized else df


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` cast to their types in ``df``, so wider or narrower key types hash the same."""
    key_types = {key: df.schema[key].dataType for key in keys}
    if any(
        isinstance(key_type, StringType) and key_type != StringType()
        for key_type in key_types.values()
    ):
        raise SchemaMismatchError(
            f"text keys must be equal only if spelled alike, unlike {key_types}"
        )
    return xxhash64(
        *[col(key).try_cast(data_type) for key, data_type in key_types.items()]
    )
