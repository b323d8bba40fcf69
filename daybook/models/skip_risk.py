"""Forecast the probability that a planned session is skipped, based on the preceding days."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    datediff,
    expr,
    lag,
    last,
    least,
    lit,
    log,
)

from daybook.functions.dates import weekday_name
from daybook.models.linear import fit_and_predict
from daybook.models.scoring import Forecast, score
from daybook.operators.days import PERSON_DAY_KEY
from daybook.operators.expectations import null_if_out_of_range
from daybook.operators.timeline import daily_window

# Smooth a new person's skip rate with this many pseudo-observations at the prior rate.
_PRIOR_SESSIONS = 2
_PRIOR_RATE = 0.4


def forecast_skip_risk(daily: DataFrame, holdout_from: date) -> Forecast:
    """Predict the skip probability of each planned holdout session. The baseline is the training set's skip rate."""
    features = _build_features()
    labelled_days = daily.withColumns(
        {
            "label": expr(
                "CASE plan_status WHEN 'skipped' THEN 1D WHEN 'done' THEN 0D END"
            ),
            "is_logged": expr(
                "coalesce(energy, mood, gut, sleep_h, steps, kcal, sets) IS NOT NULL"
            ),
            "energy": null_if_out_of_range("energy"),
        }
    )
    examples = labelled_days.select(
        *PERSON_DAY_KEY,
        "planned_session",
        "is_planned_training",
        "label",
        *(feature.cast("double").alias(name) for name, feature in features.items()),
    ).filter("is_planned_training")
    predictions = fit_and_predict(
        examples, list(features), holdout_from, _PRIOR_RATE, logistic=True
    )
    return Forecast(
        predictions.selectExpr(
            *PERSON_DAY_KEY,
            "planned_session",
            "label = 1 AS skipped",
            "prediction AS skip_probability",
        ),
        score(
            "skip_risk", "brier", predictions, "label", "prediction", "training_mean"
        ),
    )


def _build_features() -> dict[str, Column]:
    """Build features from windows that end on the previous day. Only the weekday comes from the current day."""
    history_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    two_week_window = daily_window().rowsBetween(-14, -1)

    def smoothed_skip_rate(outcome: Column | str, window: WindowSpec) -> Column:
        skips = coalesce(F.sum(outcome).over(window), lit(0.0))
        return (skips + _PRIOR_SESSIONS * _PRIOR_RATE) / (
            count(outcome).over(window) + _PRIOR_SESSIONS
        )

    # Every session counts as skipped once a person stops logging, which says little about their habits when active.
    last_logged = F.max(expr("if(is_logged, date, NULL)")).over(history_window)
    days_since_logged = coalesce(datediff("date", last_logged), lit(1))
    return {
        "skip_rate_when_logging": smoothed_skip_rate(
            expr("if(is_logged, label, NULL)"), history_window
        ),
        "recent_skip_rate": smoothed_skip_rate("label", two_week_window),
        "skipped_last": coalesce(
            last("label", ignorenulls=True).over(history_window), lit(_PRIOR_RATE)
        ),
        "silence": log(least(days_since_logged, lit(7))),
        "has_paused": days_since_logged > 2,
        "energy_yesterday": coalesce(lag("energy").over(daily_window()), lit(3.0)),
        "is_friday": weekday_name("date") == "friday",
        "is_weekend": weekday_name("date").isin("saturday", "sunday"),
    }
