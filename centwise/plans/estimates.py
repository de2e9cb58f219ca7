"""Approximate and synthetic-data queries, specified by bounds and properties, not exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centwise.jobs.weights import estimate_weights
from centwise.operators import sketches
from centwise.sources.catalog import load_events, load_table, load_text_table
from centwise.sources.synthetic import generate_synthetic_events


def approx_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter groups with approximately 0.6% or more of all events.

    Includes every group at or above 0.8% and none below 0.4%.
    """
    return sketches.find_heavy_hitter_groups(load_events(spark, data_dir))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90, p99 and maximum weight per group."""
    return sketches.estimate_weight_quantiles(load_events(spark, data_dir))


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary growth per batch, which drives the streaming word count's state size."""
    return sketches.estimate_vocabulary_growth(
        load_text_table(spark, data_dir, "text_lines")
    )


def estimate_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weights for events with a missing weight and for the model's holdout set."""
    return estimate_weights(load_events(spark, data_dir)).rows


def generate_events_for_groups(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate one day of synthetic events, 100 per stored group, for sizing an allocation job."""
    return generate_synthetic_events(
        load_table(spark, data_dir, "group_totals"), seed=seed
    )
