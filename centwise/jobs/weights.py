"""Impute missing weights and evaluate the estimates on a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from centwise.jobs.outcome import JobResult
from centwise.operators.weight_model import WeightModel, is_inlier
from centwise.schemas import EVENTS
from centwise.sources.scratch import materialize


def estimate_weights(events: DataFrame, hold_out_every: int = 5) -> JobResult:
    """Predict an ``estimated_weight`` for each distinct event that has no weight or is held out.

    Events whose ID is divisible by ``hold_out_every`` are excluded from training. The report gives
    the mean absolute error on this holdout set for both the model and a group-median baseline.
    """
    is_held_out = col("id") % hold_out_every == 0
    model = WeightModel.fit(events.where(~is_held_out))
    events_to_score = events.where(is_held_out | isnull("weight")).select(*EVENTS.names)
    predictions = materialize(model.estimate(events_to_score), "weight-estimates")
    metrics = predictions.where(is_inlier(col("weight"))).selectExpr(
        "count(*) AS n_tested",
        "avg(abs(weight - estimated_weight)) AS model_error",
        "avg(abs(weight - median_weight)) AS median_error",
    )
    estimates = predictions.drop("weight", "median_weight").distinct()
    return JobResult.logged("weight estimates", estimates, **metrics.first().asDict())
