"""Aggregate the logbook and the food diary to one row per person and day.

Rows are partially aggregated before the shuffle, so downstream steps see at most one row per person and day,
no matter how much a single account logs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, when

from daybook.functions.text import first_matching_label
from daybook.functions.training import is_strength_workout, one_rep_max
from daybook.journal import HEALTH_KEYS
from daybook.operators import staging
from daybook.schemas import NUTRIENTS

PERSON_DAY_KEY = ["person_id", "date"]

# Maps each source to the flag column indicating whether it has a row for a logged day.
SOURCE_FLAGS = {
    "checkins": "has_checkin",
    "sets": "has_sets",
    "health": "has_health",
    "food": "has_food",
}

_NOTE_SOURCES = {
    "checkins": staging.CHECKINS,
    "sets": staging.SETS,
    "health": staging.HEALTH,
}
_METRIC_COLUMNS = (*staging.CHECKIN_COLUMNS.values(), *HEALTH_KEYS)


def daily_strength(sets: DataFrame) -> DataFrame:
    """Return the exercise count, parsed set count and lifted volume per person and day of the gym log."""
    return sets.groupBy(PERSON_DAY_KEY).agg(
        count_distinct("exercise").alias("exercises"), *_set_aggregates()
    )


def aggregate_sets(sets: DataFrame) -> DataFrame:
    """Aggregate sets to one row per person, day and exercise, including exercises with no parseable sets.

    Already aggregated input is returned unchanged, so the same result can replace the staged sets in
    :func:`logged_days` and in the progression table.
    """
    if "sets_rows" in sets.columns:
        return sets
    return _aggregate_by_exercise(
        sets,
        count("*").alias("sets_rows"),
        F.sum("reps").alias("total_reps"),
        *_set_aggregates(),
        F.max("weight_kg").alias("top_weight_kg"),
        F.max(one_rep_max()).alias("unrounded_1rm_kg"),
    )


def cardio_minutes() -> Column:
    """Return a workout's duration in minutes, or null for strength sessions, which the gym log covers."""
    return when(~is_strength_workout("workout"), col("duration_min"))


def daily_cardio(workouts: DataFrame) -> DataFrame:
    """Sum cardio minutes, and the distance and calories of all watch workouts, per person and day."""
    return workouts.groupBy(PERSON_DAY_KEY).agg(*_cardio_aggregates())


def logged_days(
    logbook: DataFrame, food_days: DataFrame, sets: DataFrame | None = None
) -> DataFrame:
    """Compute all daily metrics for days with any logged data. A missing source yields nulls, not 0.

    Watch sleep takes precedence over manually entered sleep. ``has_rival_notes`` flags days with duplicate day
    notes or watch notes, whose metrics are ambiguous. If the staged ``sets`` are stored separately, pass them
    separately from the logbook: the result is the same, and the other rows are shuffled once instead of twice.
    """
    food = food_days.selectExpr(*PERSON_DAY_KEY, "1 AS food_rows", *NUTRIENTS)
    notes = (
        _aggregate_by_exercise(logbook, *_note_aggregates())
        if sets is None
        else _union_with_exercise_totals(logbook, sets)
    )
    combined = notes.unionByName(food, allowMissingColumns=True)
    sum_columns = [
        name
        for name in combined.columns
        if name not in (*PERSON_DAY_KEY, "exercise", *_METRIC_COLUMNS)
    ]
    totals = combined.groupBy(PERSON_DAY_KEY).agg(
        expr("count(exercise) AS exercises"),
        *_metric_aggregates(),
        *(expr(f"sum({name}) AS {name}") for name in sum_columns),
    )
    return totals.withColumns(
        {
            **{
                flag: expr(f"nvl({source}_rows, 0) > 0")
                for source, flag in SOURCE_FLAGS.items()
            },
            **{
                column: expr(f"if(sets_rows > 0, {column}, NULL)")
                for column in ("exercises", "sets")
            },
            "has_rival_notes": expr("greatest(checkins_rows, health_rows, 0) > 1"),
            "sleep_h": coalesce("sleep_h", "sleep_h_manual"),
            "sleep_source": first_matching_label(
                {"watch": "sleep_h IS NOT NULL", "typed": "sleep_h_manual IS NOT NULL"}
            ),
        }
    ).drop("sleep_h_manual", *(f"{source}_rows" for source in SOURCE_FLAGS))


def _aggregate_by_exercise(logbook: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per person, day and exercise so exercises can be counted. Other rows form one group per day."""
    return logbook.groupBy(*PERSON_DAY_KEY, "exercise").agg(*aggregates)


def _note_aggregates() -> list[Column]:
    counts = (
        expr(f"sum(int(table_name = '{table}')) AS {source}_rows")
        for source, table in _NOTE_SOURCES.items()
    )
    return [*counts, *_metric_aggregates(), *_set_aggregates(), *_cardio_aggregates()]


def _union_with_exercise_totals(logbook: DataFrame, sets: DataFrame) -> DataFrame:
    """Union the measures of the unaggregated non-set logbook rows with the daily totals per exercise."""
    counts = (
        expr(f"int(table_name = '{table}') AS {source}_rows")
        for source, table in _NOTE_SOURCES.items()
    )
    cardio = (measure.alias(name) for name, measure in _cardio_measures().items())
    exercise_totals = aggregate_sets(sets).select(
        *PERSON_DAY_KEY, "exercise", "sets_rows", "sets", "volume_kg"
    )
    return logbook.select(
        *PERSON_DAY_KEY, *counts, *_METRIC_COLUMNS, *cardio
    ).unionByName(exercise_totals, allowMissingColumns=True)


def _metric_aggregates() -> list[Column]:
    """Return max aggregates for the front-matter metrics. A day without duplicate notes has one value for each."""
    return [expr(f"max({metric}) AS {metric}") for metric in _METRIC_COLUMNS]


def _set_aggregates() -> list[Column]:
    return [expr("count(reps) AS sets"), expr("sum(weight_kg * reps) AS volume_kg")]


def _cardio_measures() -> dict[str, Column]:
    return {
        "cardio_min": cardio_minutes(),
        "cardio_km": col("distance_km"),
        "workout_kcal": col("kcal"),
    }


def _cardio_aggregates() -> list[Column]:
    return [F.sum(measure).alias(name) for name, measure in _cardio_measures().items()]
