"""Estimate an event's weight from its group and hour of day.

The model is ``weight = group level * hour factor``, fitted in log space. The baseline is the
group median. The model falls back to the baseline for groups with no clear hourly effect, and
for all groups if the hour factors do not reduce the training error enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    rint,
    signum,
    when,
)

from centwise.functions.utc import utc_hour_of_day
from centwise.operators.grouped import GroupedRows
from centwise.operators.skew import skew_aware_join
from centwise.schemas import WEIGHT
from centwise.sources.scratch import materialize

# Inlier bounds. Weights outside them are excluded from training, and estimates are clamped to them.
LEAST_USUAL = Decimal("0.0001")
GREATEST_USUAL = Decimal("100")

# Hour factors are used only if the ratio of model to baseline training error is below this value.
_REQUIRED_ERROR_RATIO = 0.98
# A group falls back to its median if its ratio of baseline to model training error is below this
# threshold and it has enough events to rule out noise.
_FLAT_ERROR_RATIO, _FLAT_LEAST_EVENTS = 0.5, 4
_UNKNOWN_HOUR = 24
_FIXED_POINT_SCALE = 10_000


def is_inlier(weight: Column) -> Column:
    """Return whether a weight is within the inlier bounds, or null for a null weight."""
    return weight.between(LEAST_USUAL, GREATEST_USUAL)


@dataclass(frozen=True)
class WeightModel:
    """A fitted model: per-group parameters, hour factors, and a global median for unseen groups."""

    groups: DataFrame
    hour_factors: list[float]
    overall_median: Decimal
    uses_hours: bool

    @classmethod
    def fit(cls, events: DataFrame) -> WeightModel:
        """Fit the model on events with inlier weights."""
        inliers = events.where(is_inlier(col("weight"))).withColumn(
            "hour", _event_hour()
        )
        training = materialize(inliers.select("group_no", "weight", "hour"), "training")
        factors = _fit_hour_factors(training)
        groups = materialize(_fit_groups(training, factors), "weight-model")
        model_error, median_error = groups.agg(
            F.sum("model_error"), F.sum("median_error")
        ).first()
        uses_hours = (
            bool(median_error) and model_error / median_error < _REQUIRED_ERROR_RATIO
        )
        return cls(groups, factors, _compute_global_median(training), uses_hours)

    def estimate(self, events: DataFrame) -> DataFrame:
        """Add ``estimated_weight``, plus ``median_weight`` as a baseline for comparison."""
        median = coalesce("median", lit(self.overall_median)).cast(WEIGHT)
        hourly_estimate = coalesce(
            "level", median.cast("double")
        ) * _lookup_hour_factor(self.hour_factors, _event_hour())
        clamped = greatest(
            least(hourly_estimate.cast(WEIGHT), lit(GREATEST_USUAL)), lit(LEAST_USUAL)
        )
        estimate = (
            when(col("is_flat"), median).otherwise(clamped)
            if self.uses_hours
            else median
        )
        parameters = self.groups.select("group_no", "median", "level", "is_flat")
        return skew_aware_join(events, parameters, ["group_no"], "left").select(
            *events.columns,
            estimate.alias("estimated_weight"),
            median.alias("median_weight"),
        )


def _event_hour() -> Column:
    return coalesce(utc_hour_of_day("event_time"), lit(_UNKNOWN_HOUR))


def _lookup_hour_factor(factors: list[float], hour: Column) -> Column:
    return get(lit(factors), hour)


def _to_fixed_point(value: Column) -> Column:
    """Convert to integer ten-thousandths so that sums do not depend on row order."""
    return rint(value.cast("double") * _FIXED_POINT_SCALE).cast("long")


def _fit_hour_factors(training: DataFrame) -> list[float]:
    """Fit a multiplicative factor per hour from within-group deviations in log weight."""
    group_hour_stats = (
        training.where("group_no IS NOT NULL")
        .groupBy("group_no", "hour")
        .agg(
            count("*").alias("n"),
            (F.sum(_to_fixed_point(ln("weight"))) / _FIXED_POINT_SCALE).alias(
                "log_sum"
            ),
        )
    )
    group_window = Window.partitionBy("group_no")
    group_fraction = col("n") / F.sum("n").over(group_window)
    deviations = group_hour_stats.select(
        "hour",
        (col("log_sum") - F.sum("log_sum").over(group_window) * group_fraction).alias(
            "excess"
        ),
        (col("n") * (1 - group_fraction)).alias("evidence"),
    )
    # Regularization: adding 1 to the denominator shrinks the factors of sparse hours towards 1.
    factor = F.round(exp(F.sum("excess") / (F.sum("evidence") + 1)), 4)
    factors_by_hour = dict(
        deviations.groupBy("hour").agg(factor).take(_UNKNOWN_HOUR + 1)
    )
    return [factors_by_hour.get(hour, 1.0) for hour in range(_UNKNOWN_HOUR + 1)]


def _fit_groups(training: DataFrame, factors: list[float]) -> DataFrame:
    """Compute the median and level per group, along with the training error of each."""
    weight = col("weight")
    factor = _lookup_hour_factor(factors, col("hour"))
    in_upper_half = col("position") * 2 >= col("n")
    fitted = (
        GroupedRows.of(training.where("group_no IS NOT NULL"), "group_no")
        .with_positions(["weight"])
        .with_aggregates(
            n=count("*"), log_sum=F.sum(_to_fixed_point(ln(weight / factor)))
        )
        .with_columns(level=exp(col("log_sum") / col("n") / _FIXED_POINT_SCALE))
    )
    # The sum of absolute deviations from the median equals sum(upper half) - sum(lower half).
    deviation_sign = signum(col("position") * 2 - col("n") - 1)
    agg_exprs = (
        F.min(when(in_upper_half, weight)).alias("median"),
        F.sum(_to_fixed_point(F.abs(weight - col("level") * factor))).alias(
            "model_error"
        ),
        F.sum(_to_fixed_point(weight * deviation_sign)).alias("median_error"),
    )
    errors = fitted.finish(
        lambda df: df.groupBy("group_no", "n", "level").agg(*agg_exprs)
    )
    is_flat = (col("n") >= _FLAT_LEAST_EVENTS) & (
        col("median_error") < col("model_error") * _FLAT_ERROR_RATIO
    )
    return errors.withColumn("is_flat", is_flat)


def _compute_global_median(training: DataFrame) -> Decimal:
    """Return the lower median of all training weights, or 1 if there are none.

    Avoids a global sort: a coarse histogram finds the 0.1-wide bin containing the median, and a
    second finds the exact weight within it. For inlier weights, each has at most 1001 bins.
    """
    coarse_bin = floor(col("weight") * 10)
    coarse_histogram = _compute_histogram(training, coarse_bin)
    if not coarse_histogram:
        return Decimal(1)
    median_bin, rank = _find_bin_for_rank(
        coarse_histogram, (sum(n for _, n in coarse_histogram) + 1) // 2
    )
    fine_histogram = _compute_histogram(
        training.where(coarse_bin == median_bin), col("weight")
    )
    return _find_bin_for_rank(fine_histogram, rank)[0]


def _compute_histogram(df: DataFrame, bin_expr: Column) -> list[tuple]:
    return sorted(map(tuple, df.groupBy(bin_expr).count().collect()))


def _find_bin_for_rank(histogram: list[tuple], rank: int) -> tuple:
    """Return the bin containing the row at ``rank``, and the row's rank within that bin."""
    for bin_key, n_rows in histogram:
        if rank <= n_rows:
            return bin_key, rank
        rank -= n_rows
    raise ValueError("the histogram has fewer rows than the rank asked for")
