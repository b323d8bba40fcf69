"""Extract raw tables from notes. No value is rejected here, so a typo fails a check instead of crashing the job.

A notes table has ``person_id``, ``note_path`` and ``note_text``. Apart from :func:`current_settings`,
these operators process each note independently and require no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, posexplode, when

from daybook import journal
from daybook.functions import markdown, training
from daybook.functions.text import blank_to_null, empty_to_null, normalize_line_endings

NOTE_COLUMNS = ("person_id", "file", "date")

# Maps each unit in a workout line to its output column.
WORKOUT_COLUMNS = {"min": "duration_min", "km": "distance_km", "kcal": "kcal"}

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_FOLDER = "substring_index(note_path, '/', 1)"
_FILE = "substring_index(note_path, '/', -1)"
# Treat year 0 as invalid: Spark accepts it, but it does not exist in the civil calendar.
_DATE = f"if(startswith({_FILE}, '0000'), NULL, try_cast(left({_FILE}, 10) AS date))"


def dated_notes(
    notes: DataFrame, folders: Sequence[str] = journal.DATED_FOLDERS
) -> DataFrame:
    """Return the Markdown notes directly under ``folders`` whose file name starts with a valid date.

    Adds ``folder``, ``file`` and ``date``, and normalizes the line endings in ``note_text`` to LF.
    """
    return notes.filter(
        _has_dated_name(folders) & expr(f"{_DATE} IS NOT NULL")
    ).withColumns(
        {
            "folder": expr(_FOLDER),
            "file": expr(_FILE),
            "date": expr(_DATE),
            "note_text": normalize_line_endings("note_text"),
        }
    )


def find_invalid_date_notes(notes: DataFrame) -> DataFrame:
    """Find notes whose path matches the dated-note pattern but contains an invalid date."""
    return notes.filter(
        _has_dated_name(journal.DATED_FOLDERS) & expr(f"{_DATE} IS NULL")
    )


def note_kind() -> Column:
    """Return the folder for a dated note, the path for a settings note, or null for an ignored file."""
    path = col("note_path")
    is_dated = _has_dated_name(journal.DATED_FOLDERS) & expr(f"{_DATE} IS NOT NULL")
    return when(is_dated, expr(_FOLDER)).when(
        path.isin(journal.PLAN_NOTE, journal.GOALS_NOTE), path
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without re-evaluating the parsing expressions.

    Predicate pushdown moves a plain filter towards the scan and inlines the parsing expression for every
    column reference. Filtering with a generator that emits zero or one row prevents this.
    """
    return rows.withColumn("kept", explode(when(condition, array(lit(True))))).drop(
        "kept"
    )


def front_matter_entries(notes: DataFrame) -> DataFrame:
    """Return one row per note and front-matter key, with the key's last value as a string."""
    note_key = ("person_id", "note_path")
    entries = (
        notes.withColumn("note_text", normalize_line_endings("note_text"))
        .select(*note_key, markdown.front_matter(col("note_text")).alias("block"))
        .select(*note_key, markdown.front_matter_entries("block").alias("entries"))
        .selectExpr("*", "posexplode_outer(entries) AS (place, entry)")
    )
    is_last_for_key = "entry.key IS DISTINCT FROM get(entries, place + 1).key"
    return entries.filter(is_last_for_key).select(
        *note_key,
        col("entry.key").alias("entry_key"),
        blank_to_null("entry.value").alias("entry_value"),
    )


def inline_fields(
    notes: DataFrame, folders: Sequence[str] = journal.DATED_FOLDERS
) -> DataFrame:
    """Return one row per ``- name:: value`` bullet in the dated notes, numbered from 1 within each note."""
    return _extract_inline_fields(notes, folders).select(
        "person_id",
        "folder",
        "file",
        "date",
        "field_number",
        "field_name",
        markdown.field_value("field").alias("field_value"),
    )


def raw_checkins(notes: DataFrame) -> DataFrame:
    """Return one row per day note, with its ratings and manually entered sleep as strings."""
    return _extract_front_matter(notes, journal.DAYS, journal.CHECKIN_KEYS)


def raw_health(notes: DataFrame) -> DataFrame:
    """Return one row per watch note, with its sleep, resting heart rate and steps as strings."""
    return _extract_front_matter(notes, journal.HEALTH, journal.HEALTH_KEYS)


def raw_sets(notes: DataFrame) -> DataFrame:
    """Return one row per set in the gym log, numbered from 1 within each line."""
    tokens = training.extract_set_tokens(markdown.untrimmed_field_value("field"))
    sets = _extract_inline_fields(notes, [journal.WORKOUTS]).select(
        "*", posexplode(tokens).alias("position", "set_text")
    )
    return with_set_numbers(sets).selectExpr(
        *NOTE_COLUMNS,
        "field_number",
        "field_name AS exercise",
        "position + 1 AS set_number",
        "weight_kg",
        "reps",
        "set_text",
    )


def raw_workouts(notes: DataFrame) -> DataFrame:
    """Return one row per workout line in the watch notes, numbered from 1 within each note."""
    lines = inline_fields(notes, [journal.HEALTH]).withColumnsRenamed(
        {
            "field_number": "workout_number",
            "field_name": "workout",
            "field_value": "workout_text",
        }
    )
    return with_workout_numbers(lines).select(
        *NOTE_COLUMNS,
        "workout_number",
        "workout",
        *WORKOUT_COLUMNS.values(),
        "workout_text",
    )


def current_settings(notes: DataFrame) -> DataFrame:
    """Return one row per person with a journal, with their plan and targets as strings (null if unset)."""
    block = markdown.front_matter(normalize_line_endings("note_text"))
    block_columns = (
        when(col("note_path") == path, block).alias(name)
        for name, path in journal.SETTING_NOTES.items()
    )
    value_columns = (
        markdown.front_matter_value(name, key).alias(key)
        for name, keys in journal.SETTINGS.items()
        for key in keys
    )
    settings_notes = notes.filter(
        col("note_path").isin(*journal.SETTING_NOTES.values())
    ).select("person_id", *block_columns)
    settings = settings_notes.groupBy("person_id").agg(
        *(F.max(name).alias(name) for name in journal.SETTINGS)
    )
    # Select only person_id so that listing people with a journal does not scan the note text.
    return (
        notes.select("person_id")
        .distinct()
        .join(settings, "person_id", "left")
        .select("person_id", *value_columns)
    )


def with_set_numbers(rows: DataFrame) -> DataFrame:
    """Parse ``weight_kg`` and ``reps`` from ``set_text``; both are null if it is not a valid set."""
    with_reps = rows.withColumn(
        "reps", empty_to_null(training.extract_set_reps("set_text")).try_cast("int")
    )
    weight = training.extract_set_weight(expr("nvl2(reps, set_text, NULL)"))
    return with_reps.withColumn("weight_kg", empty_to_null(weight).cast("double"))


def with_workout_numbers(rows: DataFrame) -> DataFrame:
    """Parse duration, distance and calories from ``workout_text``; all are null if any part is unrecognized."""
    validated = rows.withColumn(
        "readable",
        when(training.is_readable_workout("workout_text"), col("workout_text")),
    )
    measures = {
        column: empty_to_null(training.extract_workout_amount("readable", unit)).cast(
            "double"
        )
        for unit, column in WORKOUT_COLUMNS.items()
    }
    return validated.withColumns(measures).drop("readable")


def _has_dated_name(folders: Sequence[str]) -> Column:
    # The folder filter is a prefix match, which can be pushed down to Parquet to skip row groups.
    in_folders = expr(
        " OR ".join(f"startswith(note_path, '{folder}/')" for folder in folders)
    )
    return in_folders & col("note_path").rlike(rf"\A[^/]++/{DATE_PATTERN}[^/]*\.md\z")


def _extract_inline_fields(notes: DataFrame, folders: Sequence[str]) -> DataFrame:
    exploded_fields = posexplode(markdown.inline_fields("note_text")).alias(
        "field_number", "field"
    )
    fields = dated_notes(notes, folders).select(
        *NOTE_COLUMNS, "folder", exploded_fields
    )
    return fields.withColumns(
        {
            "field_number": expr("field_number + 1"),
            "field_name": markdown.field_name("field"),
        }
    )


def _extract_front_matter(
    notes: DataFrame, folder: str, keys: Sequence[str]
) -> DataFrame:
    blocks = dated_notes(notes, [folder]).withColumn(
        "block", markdown.front_matter(col("note_text"))
    )
    return blocks.select(
        *NOTE_COLUMNS,
        *(markdown.front_matter_value("block", key).alias(key) for key in keys),
    )
