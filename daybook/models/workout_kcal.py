"""Estimate the calories burned in watch workouts.

The prediction is the product of duration, the workout type's burn rate, a speed factor relative to that
type's average speed, and a per-person factor. Rates and factors are ratios of sums, shrunk towards a global
prior when data is sparse, so an unseen label or a new person falls back to the prior.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from daybook.functions.numbers import clip
from daybook.models.scoring import Forecast, score
from daybook.operators import watch
from daybook.skew import skew_join, deduplicate
from daybook.sources.scratch import materialize

# Prior weights for smoothing: in minutes for per-label rates, and in calories for per-person factors.
_PRIOR_MINUTES = 30
_PRIOR_KCAL = 200

# Bounds on the ratio of speed to average speed. Outside this range the recorded distance is unreliable.
_SPEED_RANGE = (0.7, 1.4)


def estimate_workout_kcal(samples: DataFrame, holdout_from: date) -> Forecast:
    """Predict calories for unlabelled and holdout workouts, scored against a global-rate baseline."""
    observation = Observation()
    rate = expr(
        "try_divide(sum(if(is_training, kcal, 0)), sum(if(is_training, minutes, 0))) AS rate"
    )
    workouts = materialize(
        _prepare_workouts(samples, holdout_from).observe(observation, rate), "workouts"
    )
    global_rate = observation.get["rate"] or 0.0

    estimates = _with_expected_kcal(workouts, global_rate)
    person_factors = (
        estimates.filter("is_training")
        .groupBy("person_id")
        .agg(_smoothed_ratio("kcal", "expected_kcal", 1.0, _PRIOR_KCAL).alias("factor"))
    )
    predictions = skew_join(
        estimates.filter("NOT is_training"), person_factors, ["person_id"], "left"
    ).withColumns(
        {
            "predicted_kcal": expr(
                "greatest(0D, expected_kcal * coalesce(factor, 1D))"
            ),
            "baseline_kcal": col("minutes") * global_rate,
        }
    )
    return Forecast(
        predictions.select("sample_id", "person_id", "kcal", "predicted_kcal"),
        score(
            "workout_kcal",
            "mae",
            predictions,
            "kcal",
            "predicted_kcal",
            "baseline_kcal",
        ),
    )


def _prepare_workouts(samples: DataFrame, holdout_from: date) -> DataFrame:
    workouts = watch.device_samples(samples).filter(
        "sample_type = 'workout' AND end_ts > start_ts"
    )
    features = workouts.selectExpr(
        "sample_id",
        "person_id",
        "coalesce(sample_label, '') AS label",
        "((end_ts - start_ts) div INTERVAL '0.000001' SECOND) / 6e7 AS minutes",
        "if(distance_km > 0, distance_km, NULL) AS km",
        "kcal",
        f"kcal IS NOT NULL AND date < DATE '{holdout_from}' AS is_training",
    )
    return deduplicate(features, "sample_id")


def _with_expected_kcal(workouts: DataFrame, global_rate: float) -> DataFrame:
    """Add ``expected_kcal``, the calories an average person would burn in each workout."""
    label_stats = (
        workouts.filter("is_training")
        .groupBy("label")
        .agg(
            _smoothed_ratio("kcal", "minutes", global_rate, _PRIOR_MINUTES).alias(
                "rate"
            ),
            expr("sum(km) / sum(nvl2(km, minutes, NULL)) AS usual_speed"),
        )
    )
    speed_factor = coalesce(
        clip(expr("try_divide(km / minutes, usual_speed)"), *_SPEED_RANGE), lit(1.0)
    )
    expected_kcal = col("minutes") * coalesce("rate", lit(global_rate)) * speed_factor
    return skew_join(workouts, label_stats, ["label"], "left").withColumn(
        "expected_kcal", expected_kcal
    )


def _smoothed_ratio(
    numerator: str, denominator: str, prior: float, weight: float
) -> Column:
    return try_divide(F.sum(numerator) + weight * prior, F.sum(denominator) + weight)
