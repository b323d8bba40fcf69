"""Forecast a session's estimated one-rep max from the person's earlier sessions of that exercise.

The model works in log space, relative to the median of the last few sessions. This puts all lifts on the same
scale and limits the effect of a mistyped weight on the forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    exp,
    expr,
    lag,
    least,
    lit,
    log,
    unix_date,
)

from daybook.analytics.strength import filter_plausible_weighted_sets
from daybook.functions.numbers import clip, array_median
from daybook.functions.training import one_rep_max
from daybook.models.linear import fit_and_predict
from daybook.models.scoring import Forecast, score
from daybook.operators.facts import exercise_window

_SESSION_KEY = ("person_id", "exercise", "date")

# Real sessions rarely deviate from the recent median by more than this in log space.
_MAX_LOG_DEVIATION = 0.15


def forecast_one_rep_max(sets: DataFrame, today: date, holdout_from: date) -> Forecast:
    """Predict the one-rep max of each holdout session that has history. The baseline is the previous session's value."""
    sessions = (
        filter_plausible_weighted_sets(sets.filter(col("date") <= today))
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max(one_rep_max()).alias("actual_kg"),
            log(F.max(one_rep_max())).alias("level"),
        )
    )
    features = _build_features()
    examples = _with_history(sessions).select(
        *_SESSION_KEY,
        "actual_kg",
        "previous_kg",
        "anchor",
        _clipped_deviation("level").alias("label"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    predictions = fit_and_predict(
        examples, list(features), holdout_from, prior=0.0
    ).withColumn(
        "predicted_kg",
        exp(
            col("anchor") + clip("prediction", -_MAX_LOG_DEVIATION, _MAX_LOG_DEVIATION)
        ),
    )
    return Forecast(
        predictions.select(*_SESSION_KEY, "actual_kg", "previous_kg", "predicted_kg"),
        score(
            "one_rep_max",
            "mae",
            predictions,
            "actual_kg",
            "predicted_kg",
            "previous_kg",
        ),
    )


def _with_history(sessions: DataFrame) -> DataFrame:
    def over_preceding(aggregate: Column, lookback: int | None = None) -> Column:
        return aggregate.over(
            exercise_window().rowsBetween(
                -lookback if lookback else Window.unboundedPreceding, -1
            )
        )

    epoch_day = unix_date("date")
    history = {
        "previous_kg": lag("actual_kg").over(exercise_window()),
        "last_five": over_preceding(collect_list("level"), 5),
        "mean_of_three": over_preceding(avg("level"), 3),
        "mean_of_eight": over_preceding(avg("level"), 8),
        "mean_of_all": over_preceding(avg("level")),
        "age_days": epoch_day - over_preceding(avg(epoch_day), 8),
    }
    return (
        sessions.withColumns(history)
        .filter("previous_kg IS NOT NULL")
        .withColumn("anchor", array_median("last_five"))
    )


def _build_features() -> dict[str, Column]:
    return {
        "last_swing": _clipped_deviation("ln(previous_kg)"),
        "swing_of_three": _clipped_deviation("mean_of_three"),
        "swing_of_eight": _clipped_deviation("mean_of_eight"),
        "swing_of_all": _clipped_deviation("mean_of_all"),
        "days_of_progress": least("age_days", lit(90.0)),
    }


def _clipped_deviation(log_expr: str) -> Column:
    return clip(expr(f"{log_expr} - anchor"), -_MAX_LOG_DEVIATION, _MAX_LOG_DEVIATION)
