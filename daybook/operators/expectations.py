"""Data quality expectations for the staged tables, fact tables and incoming feeds."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, to_date

from daybook.journal import GOALS_NOTE, PLAN_NOTE, WEEKDAYS
from daybook.operators import staging
from daybook.operators.checks import (
    WARN,
    Check,
    accepted_values,
    between,
    not_null,
    offences,
    unique,
    unique_combination,
)
from daybook.operators.facts import FOOD_STATUSES, PLAN_STATUSES

# Inclusive ranges of plausible values for the staged columns.
VALID_RANGES = {
    staging.CHECKINS: {"energy": (1, 5), "mood": (1, 5), "gut": (1, 5)},
    staging.SETS: {"reps": (1, 100), "weight_kg": (0, 400)},
    staging.HEALTH: {
        "sleep_h": (0, 16),
        "resting_hr": (30, 120),
        "steps": (0, 100_000),
    },
    staging.WORKOUTS: {
        "duration_min": (1, 600),
        "distance_km": (0, 300),
        "kcal": (0, 5000),
    },
    staging.GOALS: {
        "kcal_training": (800, 6000),
        "kcal_rest": (800, 6000),
        "protein_training": (0, 400),
        "protein_rest": (0, 400),
    },
}

RANGE_CHECKS = tuple(
    between(table, column, *bounds)
    for table, columns in VALID_RANGES.items()
    for column, bounds in columns.items()
)

STAGED_CHECKS = (
    *RANGE_CHECKS,
    unique(staging.CHECKINS, "date"),
    not_null(staging.CHECKINS, "date"),
    unique(staging.HEALTH, "date"),
    not_null(staging.HEALTH, "date"),
    # Warn only: an unparseable line should be reported to its author, but does not affect other metrics.
    not_null(staging.SETS, "reps", WARN),
    not_null(staging.WORKOUTS, "duration_min", WARN),
    accepted_values(staging.PLAN, "weekday", WEEKDAYS),
)

FACT_CHECKS = (
    unique("daily_facts", "date"),
    not_null("daily_facts", "date"),
    not_null("daily_facts", "plan_status"),
    accepted_values("daily_facts", "plan_status", PLAN_STATUSES),
    not_null("daily_facts", "food_status"),
    accepted_values("daily_facts", "food_status", FOOD_STATUSES),
    unique_combination("exercise_sessions", "date", "exercise"),
    unique("weekly_training", "week_start"),
    not_null("weekly_training", "week_start"),
    between("weekly_training", "adherence", 0, 1),
)

FEED_CHECKS = (
    accepted_values("wearable_samples", "source_name", ["watch", "phone", "ring"]),
    accepted_values(
        "wearable_samples",
        "sample_type",
        ["sleep", "steps", "resting_hr", "heart_rate", "workout"],
    ),
    accepted_values(
        "wearable_samples",
        "sample_label",
        ["Core", "Deep", "REM", "Asleep", "Awake", "In Bed"],
        where="sample_type = 'sleep'",
    ),
    accepted_values("food_entries", "meal", ["breakfast", "lunch", "dinner", "snack"]),
)


def get_checks_for_tables(
    tables: Iterable[str], checks: Sequence[Check] = (*STAGED_CHECKS, *FACT_CHECKS)
) -> list[Check]:
    """Return the checks that apply to the given tables."""
    table_names = set(tables)
    return [check for check in checks if check.table in table_names]


def with_file_and_date(table_name: str, df: DataFrame) -> DataFrame:
    """Add ``file`` and ``date`` columns to a versioned settings table to match the other staged tables."""
    if note_path := {staging.PLAN: PLAN_NOTE, staging.GOALS: GOALS_NOTE}.get(
        table_name
    ):
        return df.withColumns({"date": to_date("version_from"), "file": lit(note_path)})
    return df


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the check violations for a mapping of staged or fact table names to DataFrames."""
    violations = (
        offences(with_file_and_date(name, df), get_checks_for_tables([name]))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, violations)


def null_if_out_of_range(column: str, like: str | None = None) -> Column:
    """Replace out-of-range ratings or watch metrics with null. If given, ``like`` names the range to apply."""
    low, high = (VALID_RANGES[staging.CHECKINS] | VALID_RANGES[staging.HEALTH])[
        like or column
    ]
    return expr(f"if({column} >= {low} AND {column} <= {high}, {column}, NULL)")
