"""Schemas for the input feeds and stored tables, defined as ordered mappings from column name to SQL type."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from daybook.journal import CHECKIN_KEYS, HEALTH_KEYS, TARGETS, WEEKDAYS

Schema = Mapping[str, str]


def _columns_of_type(sql_type: str, *columns: str) -> Schema:
    return dict.fromkeys(columns, sql_type)


NUTRIENTS = ("kcal", "protein_g", "carbs_g", "fat_g")

_PERSON = {"person_id": "bigint"}
_DAY = {**_PERSON, "date": "date"}
_NOTE = {**_DAY, "file": "string"}
_PLAN = _columns_of_type("string", *WEEKDAYS)
_GOALS = _columns_of_type("string", *TARGETS)
_VERSION = {
    **_PERSON,
    **_columns_of_type("timestamp_ntz", "version_from", "version_to"),
}
_LOAD_TIMESTAMP = {"_loaded_at": "timestamp_ntz"}

PEOPLE = {**_PERSON, "locale_code": "string", "food_since": "date"}
JOURNAL_NOTES = {
    **_PERSON,
    "note_path": "string",
    "saved_at": "timestamp_ntz",
    "note_text": "string",
}
NOTE_CHANGES = {"change_id": "bigint", **JOURNAL_NOTES, "received_at": "timestamp_ntz"}
PLAN_LOADS = {**_PERSON, "loaded_at": "timestamp_ntz", **_PLAN}
GOAL_LOADS = {**_PERSON, "loaded_at": "timestamp_ntz", **_GOALS}
FOOD_ENTRIES = {
    "entry_id": "bigint",
    **_PERSON,
    "entry_date": "date",
    **_columns_of_type("string", "meal", "food_name"),
    **_columns_of_type("double", *NUTRIENTS),
    "logged_at": "timestamp_ntz",
}
WEARABLE_SAMPLES = {
    "sample_id": "bigint",
    **_PERSON,
    **_columns_of_type("string", "source_name", "sample_type", "sample_label"),
    **_columns_of_type("timestamp_ntz", "start_ts", "end_ts"),
    **_columns_of_type("double", "sample_value", "distance_km", "kcal"),
    "synced_at": "timestamp_ntz",
}

DATED_NOTES = {
    **_PERSON,
    "folder": "string",
    "file": "string",
    "date": "date",
    "note_text": "string",
}
SYNCED_NOTES = {**JOURNAL_NOTES, "change_id": "bigint"}
# A note last written by a journal directory scan is deleted when its source file is removed.
STORED_NOTES = {**SYNCED_NOTES, "is_scanned": "boolean"}
WATCH_NOTES = {**_DAY, "note_path": "string", "note_text": "string"}
QUARANTINED_NOTES = {**_PERSON, "note_path": "string", **_LOAD_TIMESTAMP}
QUARANTINED_FOOD = {**FOOD_ENTRIES, **_LOAD_TIMESTAMP}

RAW_CHECKINS = {**_NOTE, **_columns_of_type("string", *CHECKIN_KEYS), **_LOAD_TIMESTAMP}
RAW_HEALTH = {**_NOTE, **_columns_of_type("string", *HEALTH_KEYS), **_LOAD_TIMESTAMP}
RAW_SETS = {
    **_NOTE,
    "field_number": "int",
    "exercise": "string",
    "set_number": "int",
    "weight_kg": "double",
    "reps": "int",
    "set_text": "string",
    **_LOAD_TIMESTAMP,
}
RAW_WORKOUTS = {
    **_NOTE,
    "workout_number": "int",
    "workout": "string",
    **_columns_of_type("double", "duration_min", "distance_km", "kcal"),
    "workout_text": "string",
    **_LOAD_TIMESTAMP,
}
RAW_PLAN = {**_PERSON, **_PLAN, **_LOAD_TIMESTAMP}
RAW_GOALS = {**_PERSON, **_GOALS, **_LOAD_TIMESTAMP}
RAW_FOOD = {
    **_DAY,
    "entries": "bigint",
    **_columns_of_type("double", *NUTRIENTS),
    **_LOAD_TIMESTAMP,
}

PLAN_HISTORY = {**_VERSION, **_PLAN}
GOALS_HISTORY = {**_VERSION, **_GOALS}

DAILY_FACTS = {
    **_DAY,
    **_columns_of_type("string", "weekday", "planned_session"),
    "is_planned_training": "boolean",
    "plan_status": "string",
    **_columns_of_type("int", "kcal_target", "protein_target"),
    **_columns_of_type("double", *NUTRIENTS),
    "food_status": "string",
    "hit_protein": "boolean",
    **_columns_of_type("bigint", "exercises", "sets"),
    **_columns_of_type(
        "double", "volume_kg", "energy", "mood", "gut", "sleep_h", "resting_hr"
    ),
    "steps": "int",
    **_columns_of_type(
        "double",
        "cardio_min",
        "cardio_km",
        "workout_kcal",
        "next_energy",
        "next_mood",
        "next_gut",
    ),
}
EXERCISE_SESSIONS = {
    **_DAY,
    "exercise": "string",
    **_columns_of_type("bigint", "sets", "total_reps"),
    **_columns_of_type(
        "double", "volume_kg", "top_weight_kg", "est_1rm_kg", "est_1rm_change_kg"
    ),
    "total_reps_change": "bigint",
}
WEEKLY_TRAINING = {
    **_PERSON,
    "week_start": "date",
    **_columns_of_type(
        "bigint",
        "planned_sessions",
        "done_sessions",
        "skipped_sessions",
        "extra_sessions",
    ),
    **_columns_of_type("double", "adherence", "volume_kg"),
}

CHECK = _columns_of_type(
    "string", "table_name", "column_name", "check_kind", "severity"
)
VIOLATIONS = {**CHECK, **_NOTE, "bad_value": "string", "occurrences": "bigint"}
QUALITY_REPORT = {**CHECK, "failures": "bigint", "status": "string"}

WATCH_DAILY = {
    **_DAY,
    "samples": "bigint",
    "sleep_h": "double",
    **_columns_of_type("bigint", "resting_hr", "steps", "workouts"),
}
SLEEP_SESSIONS = {
    **_PERSON,
    **_columns_of_type("timestamp_ntz", "session_start", "session_end"),
    **_columns_of_type("bigint", "samples", "awake_min", "asleep_min"),
}
FOOD_BUDGET = {
    **_DAY,
    "entries": "bigint",
    **_columns_of_type("double", "kcal", "protein_g"),
    **_columns_of_type("int", "kcal_target", "protein_target"),
    **_columns_of_type("double", "kcal_left", "protein_left"),
    "food_status": "string",
}
# These three schemas add a date column for partitioning. Parquet can also skip pages on dates, unlike timestamp_ntz.
LIVE_SLEEP_SESSIONS = {**SLEEP_SESSIONS, "date": "date"}
LIVE_PLAN_LOADS = {**PLAN_LOADS, "date": "date"}
LIVE_GOAL_LOADS = {**GOAL_LOADS, "date": "date"}
# The stream must retain the unrounded one-rep max estimate because later deltas are computed from it.
LIVE_EXERCISE_SESSIONS = {**EXERCISE_SESSIONS, "unrounded_1rm_kg": "double"}
NOTE_ALERTS = {
    "change_id": "bigint",
    **_PERSON,
    "note_path": "string",
    "saved_at": "timestamp_ntz",
    **_columns_of_type("bigint", "errors", "warnings"),
    "severity": "string",
}
MODEL_SCORES = {
    **_columns_of_type("string", "model", "metric"),
    "held_out_rows": "bigint",
    **_columns_of_type("double", "model_error", "baseline_error", "error_ratio"),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{column}` {sql_type}" for column, sql_type in schema.items())


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast a DataFrame to the schema, filling missing columns with nulls and dropping extra columns."""
    quoted_columns = {column: f"`{column}`" for column in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform(spark.range(0), schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame of strings and numbers, inlined in the query plan to avoid starting a Python worker."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    parsed_records = from_json(lit(records_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed_records))
