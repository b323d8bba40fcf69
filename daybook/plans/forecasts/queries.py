"""Model-fitting queries. Forecast scores are upserted into ``model_scores`` in ``output`` or in scratch storage."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.clock import RUN_AT, holdout_start
from daybook.models import energy, one_rep_max, segments, skip_risk, workout_kcal
from daybook.models.scoring import Forecast
from daybook.plans.lineage import Lineage
from daybook.schemas import MODEL_SCORES, create_literal_df
from daybook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def next_day_energy_model(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Predict next-morning energy for each rated day in the holdout period."""
    forecast = energy.forecast_next_day_energy(
        Lineage(spark, data_dir, run_at).daily_facts, holdout_start(run_at)
    )
    return _report_forecast(forecast, Warehouse.at(spark, output))


def skip_risk_model(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Predict the skip probability for each planned session in the holdout period, including today's."""
    forecast = skip_risk.forecast_skip_risk(
        Lineage(spark, data_dir, run_at).daily_facts, holdout_start(run_at)
    )
    return _report_forecast(forecast, Warehouse.at(spark, output))


def one_rep_max_forecast(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Predict the one-rep max for each session in the holdout period."""
    forecast = one_rep_max.forecast_one_rep_max(
        Lineage(spark, data_dir).sets, run_at.date(), holdout_start(run_at)
    )
    return _report_forecast(forecast, Warehouse.at(spark, output))


def workout_kcal_model(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Estimate calories for watch workouts that have no calorie value or end in the holdout period."""
    forecast = workout_kcal.estimate_workout_kcal(
        Lineage(spark, data_dir).samples, holdout_start(run_at)
    )
    return _report_forecast(forecast, Warehouse.at(spark, output))


def habit_segments(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Segment people into four peer groups by typical sleep, resting heart rate, steps and energy."""
    return segments.habit_segments(Lineage(spark, data_dir, run_at).wellbeing)


def _report_forecast(forecast: Forecast, warehouse: Warehouse) -> DataFrame:
    score = forecast.score.first()
    log.info(
        "%(model)s: %(metric)s %(model_error)s against a baseline of %(baseline_error)s on %(held_out_rows)d rows",
        score.asDict(),
    )
    warehouse.table("model_scores").upsert(
        create_literal_df(warehouse.spark, [score], MODEL_SCORES)
    )
    return forecast.predictions
