"""Forecast next-morning energy from the current and preceding days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from daybook.functions.numbers import clip
from daybook.models.linear import fit_and_predict
from daybook.models.scoring import Forecast, score
from daybook.operators.days import PERSON_DAY_KEY
from daybook.operators.expectations import null_if_out_of_range
from daybook.operators.timeline import daily_window

_PRIOR_RATING = 3.0

# Smooth a new person's mean energy with this many pseudo-observations of the midpoint rating.
_PRIOR_DAYS = 3


def forecast_next_day_energy(daily: DataFrame, holdout_from: date) -> Forecast:
    """Predict ``next_energy`` for each holdout day with an energy rating. The baseline is the training mean."""
    metrics = ("energy", "mood", "sleep_h", "resting_hr", "steps")
    features = _build_features()
    examples = (
        daily.withColumns({metric: null_if_out_of_range(metric) for metric in metrics})
        .select(
            *PERSON_DAY_KEY,
            null_if_out_of_range("next_energy", like="energy").alias("label"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("energy_today IS NOT NULL")
    )
    predictions = fit_and_predict(
        examples, list(features), holdout_from, _PRIOR_RATING
    ).withColumn("predicted_energy", clip("prediction", 1.0, 5.0))
    return Forecast(
        predictions.selectExpr(
            *PERSON_DAY_KEY, "label AS next_energy", "predicted_energy"
        ),
        score(
            "next_day_energy",
            "rmse",
            predictions,
            "label",
            "predicted_energy",
            "training_mean",
        ),
    )


def _build_features() -> dict[str, Column]:
    cumulative_window = daily_window()
    four_day_window = daily_window().rowsBetween(-3, 0)

    def subtract_running_mean(metric: str) -> Column:
        return coalesce(col(metric) - avg(metric).over(cumulative_window), lit(0.0))

    def to_indicator(condition: str) -> Column:
        return expr(f"if({condition}, 1D, 0D)")

    energy_sum = F.sum("energy").over(cumulative_window)
    energy_count = count("energy").over(cumulative_window)
    return {
        "energy_today": col("energy"),
        "recent_energy": avg("energy").over(four_day_window),
        "usual_energy": (energy_sum + _PRIOR_DAYS * _PRIOR_RATING)
        / (energy_count + _PRIOR_DAYS),
        "unusual_mood": subtract_running_mean("mood"),
        "unusual_sleep": subtract_running_mean("sleep_h"),
        "unusual_resting_hr": subtract_running_mean("resting_hr"),
        "unusual_steps": subtract_running_mean("steps"),
        "lifted": to_indicator("plan_status IN ('done', 'extra')"),
        "skipped": to_indicator("plan_status = 'skipped'"),
        "did_cardio": to_indicator("cardio_min > 0"),
        "ate_under": to_indicator("food_status = 'under'"),
        "ate_over": to_indicator("food_status = 'over'"),
        "had_protein": to_indicator("hit_protein"),
        "weekend_follows": to_indicator("weekday IN ('friday', 'saturday')"),
    }
