"""Tests for model holdout accuracy, data leakage and behaviour with minimal training data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, isnotnull, to_date, when

from daybook import schemas
from daybook.clock import RUN_AT
from daybook.models.energy import forecast_next_day_energy
from daybook.models.one_rep_max import forecast_one_rep_max
from daybook.models.segments import habit_segments
from daybook.models.skip_risk import forecast_skip_risk
from daybook.models.workout_kcal import estimate_workout_kcal
from daybook.plans.forecasts.queries import workout_kcal_model
from daybook.plans.lineage import Lineage
from tests.support import get_dataset_dir, frame, rows

HOLDOUT_START = date(2026, 3, 1)
MID_MARCH = date(2026, 3, 16)


@pytest.fixture(scope="module")
def tables(spark):
    tables = Lineage(spark, get_dataset_dir("sf0.01"))
    tables.materialize("daily_facts")
    tables.materialize("sets")
    return tables


def columns(df, *names):
    """Collect the named columns as float arrays, converting nulls to NaN."""
    return np.array(rows(df, *names), dtype=float).T


def overwrite_columns_where(df, condition, **values):
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def assert_same_predictions(left_df, right_df, *key_and_prediction_cols):
    left_rows = rows(left_df, *key_and_prediction_cols)
    right_rows = rows(right_df, *key_and_prediction_cols)
    assert left_rows and [row[:-1] for row in left_rows] == [
        row[:-1] for row in right_rows
    ]
    assert [row[-1] for row in left_rows] == pytest.approx(
        [row[-1] for row in right_rows], abs=1e-6
    )


def test_energy_forecast(tables):
    forecast = forecast_next_day_energy(tables.daily_facts, HOLDOUT_START)
    rated_df = tables.daily_facts.filter("energy BETWEEN 1 AND 5")
    [train_labels] = columns(
        rated_df.filter("next_energy BETWEEN 1 AND 5").filter(
            col("date") < HOLDOUT_START
        ),
        "next_energy",
    )
    actual, predicted = columns(forecast.predictions, "next_energy", "predicted_energy")
    error_ratio = np.sqrt(
        np.nanmean((predicted - actual) ** 2)
        / np.nanmean((train_labels.mean() - actual) ** 2)
    )

    assert len(predicted) == rated_df.filter(col("date") >= HOLDOUT_START).count()
    assert ((predicted >= 1) & (predicted <= 5)).all()
    assert error_ratio <= 0.92
    assert forecast.score.first().error_ratio == pytest.approx(error_ratio)

    after_cutoff = col("date") > MID_MARCH
    perturbed_features_df = overwrite_columns_where(
        tables.daily_facts, after_cutoff, energy=1.0, mood=1.0, sleep_h=2.0, steps=1
    )
    perturbed_df = overwrite_columns_where(
        perturbed_features_df, col("date") >= HOLDOUT_START, next_energy=1.0
    )
    perturbed_forecast = forecast_next_day_energy(perturbed_df, HOLDOUT_START)
    predictions_to_cutoff = (
        result.predictions.filter(col("date") <= MID_MARCH)
        for result in (forecast, perturbed_forecast)
    )
    assert_same_predictions(
        *predictions_to_cutoff, "person_id", "date", "predicted_energy"
    )


def test_skip_risk(tables):
    forecast = forecast_skip_risk(tables.daily_facts, HOLDOUT_START)
    planned_df = tables.daily_facts.filter("is_planned_training").withColumn(
        "skipped", expr("plan_status = 'skipped'")
    )
    [train_labels] = columns(planned_df.filter(col("date") < HOLDOUT_START), "skipped")
    actual, predicted = columns(forecast.predictions, "skipped", "skip_probability")
    error_ratio = np.nanmean((predicted - actual) ** 2) / np.nanmean(
        (train_labels.mean() - actual) ** 2
    )

    assert len(predicted) == planned_df.filter(col("date") >= HOLDOUT_START).count()
    assert (
        np.isnan(actual).sum()
        == planned_df.filter("plan_status = 'planned'").count()
        > 0
    )
    assert ((predicted >= 0) & (predicted <= 1)).all()
    assert error_ratio <= 0.85
    assert forecast.score.first().error_ratio == pytest.approx(error_ratio)

    on_or_after_cutoff = col("date") >= MID_MARCH
    perturbed_df = overwrite_columns_where(
        tables.daily_facts,
        on_or_after_cutoff,
        plan_status="done",
        energy=5.0,
        sets=9,
        kcal=1.0,
    )
    perturbed_forecast = forecast_skip_risk(
        perturbed_df.drop("next_energy", "next_mood", "next_gut"), HOLDOUT_START
    )
    predictions_to_cutoff = (
        result.predictions.filter(col("date") <= MID_MARCH)
        for result in (forecast, perturbed_forecast)
    )
    assert_same_predictions(
        *predictions_to_cutoff, "person_id", "date", "skip_probability"
    )


def test_one_rep_max_forecast(tables):
    forecast = forecast_one_rep_max(tables.sets, RUN_AT.date(), HOLDOUT_START)
    actual, previous, predicted = columns(
        forecast.predictions, "actual_kg", "previous_kg", "predicted_kg"
    )
    error_ratio = np.abs(predicted - actual).mean() / np.abs(previous - actual).mean()

    assert (predicted > 0).all()
    assert error_ratio <= 0.98
    assert forecast.score.first().error_ratio == pytest.approx(error_ratio)

    best_1rm = {}
    for *session_key, kg, reps in rows(
        tables.sets, "person_id", "exercise", "date", "weight_kg", "reps"
    ):
        if kg and kg <= 400 and 1 <= reps <= 100 and session_key[2] <= RUN_AT.date():
            best_1rm[tuple(session_key)] = max(
                best_1rm.get(tuple(session_key), 0), kg * (1 + reps / 30)
            )
    sorted_keys = sorted(best_1rm)
    assert rows(forecast.predictions.drop("predicted_kg")) == [
        (*key, best_1rm[key], best_1rm[prev_key])
        for prev_key, key in zip(sorted_keys, sorted_keys[1:], strict=False)
        if prev_key[:2] == key[:2] and key[2] >= HOLDOUT_START
    ]

    perturbed_df = overwrite_columns_where(
        tables.sets,
        (col("date") >= MID_MARCH) & expr("reps BETWEEN 1 AND 100"),
        reps=99,
    )
    perturbed_forecast = forecast_one_rep_max(
        perturbed_df, RUN_AT.date(), HOLDOUT_START
    )
    predictions_to_cutoff = (
        result.predictions.filter(col("date") <= MID_MARCH)
        for result in (forecast, perturbed_forecast)
    )
    assert_same_predictions(
        *predictions_to_cutoff, "person_id", "exercise", "date", "predicted_kg"
    )


def test_workout_calories(spark, tables, warehouse):
    estimates_df = workout_kcal_model(
        spark, get_dataset_dir("sf0.01"), output=warehouse.root
    )
    is_workout = (
        "source_name = 'watch' AND sample_type = 'workout' AND end_ts > start_ts"
    )
    workouts_df = (
        tables.samples.filter(is_workout)
        .distinct()
        .withColumn("seconds", expr("bigint(end_ts - start_ts)"))
    )
    is_train_row = isnotnull("kcal") & (to_date("end_ts") < HOLDOUT_START)
    train_kcal, train_seconds = columns(
        workouts_df.filter(is_train_row), "kcal", "seconds"
    )
    expected_ids, seconds = columns(
        workouts_df.filter(~is_train_row), "sample_id", "seconds"
    )
    estimated_ids, actual, predicted = columns(
        estimates_df, "sample_id", "kcal", "predicted_kcal"
    )
    baseline = seconds * train_kcal.sum() / train_seconds.sum()
    error_ratio = np.nanmean(np.abs(predicted - actual)) / np.nanmean(
        np.abs(baseline - actual)
    )

    assert list(estimated_ids) == list(expected_ids)
    assert (predicted >= 0).all()
    assert error_ratio <= 0.75
    assert rows(warehouse.read("model_scores"), "model", "error_ratio") == [
        ("workout_kcal", pytest.approx(error_ratio))
    ]

    perturbed_df = overwrite_columns_where(
        tables.samples, to_date("end_ts") >= HOLDOUT_START, kcal=1.0
    )
    perturbed_estimates_df = estimate_workout_kcal(
        perturbed_df, HOLDOUT_START
    ).predictions
    assert_same_predictions(
        estimates_df, perturbed_estimates_df, "sample_id", "predicted_kcal"
    )


def test_habit_segments_are_compact_and_converged(tables):
    *features, labels = columns(habit_segments(tables.daily_facts).drop("person_id"))
    points = np.array(
        [(feature - feature.mean()) / feature.std() for feature in features]
    ).T
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert len(points) >= 20 and set(labels) == {0, 1, 2, 3}
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels.astype(int)].sum()
        <= 0.65 * (points**2).sum()
    )


@pytest.mark.parametrize(
    ("good_days", "expected"), [(6, []), (7, [(1, 7.0, 50.0, 9000.0, 3.0, 0)])]
)
def test_habit_segments_require_seven_valid_days(spark, good_days, expected):
    valid_day = {
        "person_id": 1,
        "sleep_h": 7.0,
        "resting_hr": 50.0,
        "steps": 9000,
        "energy": 3.0,
    }
    daily_df = frame(
        spark,
        [valid_day] * good_days + [valid_day | {"energy": 9.0}],
        schemas.DAILY_FACTS,
    )
    assert rows(habit_segments(daily_df)) == expected


@pytest.mark.parametrize("days_to_learn_from", [0, 1, 3])
def test_daily_models_predict_with_little_or_no_training_data(
    spark, days_to_learn_from
):
    days = [
        {
            "person_id": offset,
            "date": HOLDOUT_START - timedelta(offset),
            "is_planned_training": True,
            "plan_status": ["done", "skipped"][offset % 2],
            "energy": 3.0,
            "next_energy": 1.0 + offset,
        }
        for offset in range(days_to_learn_from + 1)
    ]
    daily_df = frame(spark, days, schemas.DAILY_FACTS)
    [(energy,)] = rows(
        forecast_next_day_energy(daily_df, HOLDOUT_START).predictions,
        "predicted_energy",
    )
    [(risk,)] = rows(
        forecast_skip_risk(daily_df, HOLDOUT_START).predictions, "skip_probability"
    )
    assert 1 <= energy <= 5 and 0 <= risk <= 1


def test_calories_fall_back_to_global_rate_for_unseen_person_and_label(spark):
    def make_workout(sample_id, label, month_day, kcal):
        start = datetime(2026, *month_day)
        return (
            sample_id,
            sample_id,
            "watch",
            "workout",
            label,
            start,
            start + timedelta(minutes=30),
            None,
            None,
            kcal,
            start,
        )

    samples = [
        make_workout(1, "Run", (2, 1), 300.0),
        make_workout(2, None, (2, 1), None),
        make_workout(3, "Polo", (3, 9), 1.0),
    ]
    estimates_df = estimate_workout_kcal(
        frame(spark, samples, schemas.WEARABLE_SAMPLES), HOLDOUT_START
    ).predictions
    assert rows(estimates_df) == [(2, 2, None, 300.0), (3, 3, 1.0, 300.0)]
