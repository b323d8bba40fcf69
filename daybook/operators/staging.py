"""Stage raw tables by parsing values and normalising names, without dropping any note rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.functions.numbers import grouped_count, local_number, number, whole_number
from daybook.functions.text import name_key
from daybook.functions.training import is_training_session
from daybook.journal import CHECKIN_KEYS, TARGETS, WEEKDAYS
from daybook.operators.extract import NOTE_COLUMNS, WORKOUT_COLUMNS
from daybook.operators.history import build_validity_ranges

CHECKINS = "staged_checkins"
HEALTH = "staged_health"
SETS = "staged_sets"
WORKOUTS = "staged_workouts"
PLAN = "staged_plan"
GOALS = "staged_goals"
NOTE_TABLES = (CHECKINS, HEALTH, SETS, WORKOUTS)
ALL_TABLES = (*NOTE_TABLES, PLAN, GOALS)

# Parser for each front-matter key. Watch notes follow the phone's locale; day notes do not.
CHECKIN_PARSERS = dict.fromkeys(CHECKIN_KEYS, number)
HEALTH_PARSERS = {
    "sleep_h": local_number,
    "resting_hr": local_number,
    "steps": grouped_count,
}
GOAL_PARSERS = dict.fromkeys(TARGETS, whole_number)

# Staged column for each day-note key. Manually entered sleep is kept separate from watch-recorded sleep.
CHECKIN_COLUMNS = {
    "energy": "energy",
    "mood": "mood",
    "gut": "gut",
    "sleep_h": "sleep_h_manual",
}

_VERSION_COLUMNS = ("person_id", "version_from", "valid_from", "valid_to")


def stage_checkins(raw: DataFrame) -> DataFrame:
    """Parse morning ratings and manually entered sleep as numbers."""
    parsed_columns = (
        parse(col(key)).alias(CHECKIN_COLUMNS[key])
        for key, parse in CHECKIN_PARSERS.items()
    )
    return raw.select(*NOTE_COLUMNS, *parsed_columns)


def stage_health(raw: DataFrame) -> DataFrame:
    """Parse watch metrics as numbers, handling locale-specific decimal and thousands separators."""
    return raw.select(
        *NOTE_COLUMNS,
        *(parse(col(key)).alias(key) for key, parse in HEALTH_PARSERS.items())
    )


def stage_sets(raw: DataFrame) -> DataFrame:
    """Normalise exercise names to lower case. Unparseable sets are kept with null ``reps``."""
    exercise = name_key("exercise").alias("exercise")
    return raw.select(
        *NOTE_COLUMNS,
        "field_number",
        exercise,
        "set_number",
        "weight_kg",
        "reps",
        "set_text"
    )


def stage_workouts(raw: DataFrame) -> DataFrame:
    """Normalise watch workout names to lower case. Unparseable workouts are kept with null metrics."""
    workout = name_key("workout").alias("workout")
    return raw.select(
        *NOTE_COLUMNS,
        "workout_number",
        workout,
        *WORKOUT_COLUMNS.values(),
        "workout_text"
    )


def stage_plan(history: DataFrame) -> DataFrame:
    """Unpivot to one row per plan version and non-null weekday, effective over ``[valid_from, valid_to)``."""
    entries = build_validity_ranges(history, WEEKDAYS).unpivot(
        list(_VERSION_COLUMNS), list(WEEKDAYS), "weekday", "entry"
    )
    session = name_key("entry")
    return entries.filter("entry IS NOT NULL").select(
        "person_id",
        "version_from",
        "weekday",
        "valid_from",
        "valid_to",
        session.alias("session"),
        is_training_session(session).alias("is_training"),
    )


def cast_bounds_to_string(versions: DataFrame) -> DataFrame:
    """Cast validity bounds to strings, since many clients' date types cannot represent the year 9999 sentinel."""
    return versions.withColumns(
        {bound: col(bound).cast("string") for bound in ("valid_from", "valid_to")}
    )


def stage_goals(history: DataFrame) -> DataFrame:
    """Return one row per goals version with integer targets, effective over ``[valid_from, valid_to)``."""
    parsed_columns = (parse(col(key)).alias(key) for key, parse in GOAL_PARSERS.items())
    return build_validity_ranges(history, TARGETS).select(
        *_VERSION_COLUMNS, *parsed_columns
    )
