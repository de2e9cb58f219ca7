"""Synthetic groups and events at any scale, for load tests and trial runs.

Every value is derived from a hash of the seed and the row's key, so the same seed produces the
same rows regardless of partitioning or task retries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    xxhash64,
)

from centwise.functions.utc import SECONDS_PER_DAY
from centwise.operators.ordering import add_row_numbers
from centwise.operators.skew import get_shuffle_partitions
from centwise.schemas import EVENTS, MONEY, WEIGHT

# Value ranges: totals of 5.00 to 100.00, weights of 0.0001 to 100.0000, timestamps within one day.
TOTAL_CENTS_RANGE = (500, 10_000)
WEIGHT_UNITS_RANGE = (1, 1_000_000)
DEFAULT_DAY = date(2022, 8, 1)
FIRST_ID = 100_001

_EVENTS_PER_BLOCK = 10_000


def generate_synthetic_totals(
    spark: SparkSession, n_groups: int = 10, seed: int = 0
) -> DataFrame:
    """Generate groups numbered from 1, with uniformly distributed totals."""
    groups = spark.range(1, n_groups + 1).toDF("group_no")
    cents = _random_int(TOTAL_CENTS_RANGE, seed, "total", "group_no")
    return groups.withColumn(
        "total_value", (cents.cast("decimal(10,0)") / 100).cast(MONEY)
    )


def generate_synthetic_events(
    groups: DataFrame,
    events_per_group: int = 100,
    seed: int = 0,
    event_date: date = DEFAULT_DAY,
) -> DataFrame:
    """Generate events for each ``group_no`` in ``groups``, with consecutive ids in time order.

    Timestamps and weights are uniformly distributed. Large groups are generated in parallel blocks.
    """
    if events_per_group < 1:
        raise ValueError(f"events_per_group must be at least 1, not {events_per_group}")
    last_slot = lit(events_per_group).cast("long")
    block_start = explode(sequence(lit(1), last_slot, lit(_EVENTS_PER_BLOCK))).alias(
        "start"
    )
    blocks = groups.select("group_no", block_start).repartition(
        get_shuffle_partitions(groups.sparkSession), "group_no", "start"
    )
    block_end = least(col("start") + (_EVENTS_PER_BLOCK - 1), last_slot)
    slots = blocks.select(
        "group_no", explode(sequence("start", block_end)).alias("slot")
    )

    day_start = (event_date - date(1970, 1, 1)).days * SECONDS_PER_DAY
    epoch_seconds = _random_int(
        (day_start, day_start + SECONDS_PER_DAY - 1), seed, "time", "group_no", "slot"
    )
    weight_units = _random_int(WEIGHT_UNITS_RANGE, seed, "weight", "group_no", "slot")
    events = slots.select(
        timestamp_seconds(epoch_seconds).alias("event_time"),
        "group_no",
        (weight_units.cast("decimal(10,0)") / 10_000).cast(WEIGHT).alias("weight"),
    )
    numbered_df = add_row_numbers(events, events.columns)
    return numbered_df.withColumn("id", col("position") + (FIRST_ID - 1)).select(
        *EVENTS.names
    )


def _random_int(
    bounds: tuple[int, int], seed: int, salt: str, *key_cols: str
) -> Column:
    """Return a deterministic pseudorandom integer within ``bounds``, inclusive."""
    low, high = bounds
    return pmod(xxhash64(lit(seed), lit(salt), *key_cols), lit(high - low + 1)) + low
