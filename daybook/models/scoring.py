"""Evaluate a model against a naive baseline on holdout data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# SQL template for each metric. The placeholder is the prediction error (predicted - actual).
METRICS = {
    "mae": "avg(abs({}))",
    "rmse": "sqrt(avg(pow({}, 2)))",
    "brier": "avg(pow({}, 2))",
}


@dataclass(frozen=True)
class Forecast:
    """A model's holdout predictions and a single-row DataFrame of its evaluation metrics."""

    predictions: DataFrame
    score: DataFrame


def score(
    model_name: str,
    metric: str,
    df: DataFrame,
    actual: str,
    predicted: str,
    baseline: str,
) -> DataFrame:
    """Compute the error of the ``predicted`` and ``baseline`` columns over rows where ``actual`` is not null."""
    model_error, baseline_error = (
        METRICS[metric].format(f"{column} - {actual}")
        for column in (predicted, baseline)
    )
    return df.selectExpr(
        f"'{model_name}' AS model",
        f"'{metric}' AS metric",
        f"count({actual}) AS held_out_rows",
        f"{model_error} AS model_error",
        f"{baseline_error} AS baseline_error",
        f"try_divide({model_error}, {baseline_error}) AS error_ratio",
    )
