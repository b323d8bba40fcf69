"""Data quality audits for out-of-range, duplicate and unparseable values, and data missing from a source."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    sha2,
    size,
    unhex,
    when,
)

from daybook import journal
from daybook.functions import markdown
from daybook.functions.text import (
    first_matching_label,
    name_key,
    normalize_line_endings,
)
from daybook.functions.training import (
    extract_decimal_comma_weights,
    is_strength_workout,
)
from daybook.operators import checks, expectations, extract, staging
from daybook.operators.days import PERSON_DAY_KEY, SOURCE_FLAGS, cardio_minutes
from daybook.operators.logbook import from_notes, union_tables
from daybook.skew import skew_join

# The columns that hold logged values in each raw table.
RAW_VALUE_COLUMNS = {
    "checkins": journal.CHECKIN_KEYS,
    "health": journal.HEALTH_KEYS,
    "sets": ("reps",),
    "workouts": tuple(extract.WORKOUT_COLUMNS.values()),
    **journal.SETTINGS,
}


def profile_raw_tables(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return total rows, populated rows and the date range per raw table for each person with a journal."""
    flagged_tables = {
        name: df.withColumn("is_filled", coalesce(*RAW_VALUE_COLUMNS[name]).isNotNull())
        for name, df in raw_tables.items()
    }
    # Everyone with a journal has a plan row. Placeholder rows keep empty tables in the output with zero counts.
    placeholders = raw_tables["plan"].select(
        "person_id", explode(lit(list(raw_tables))).alias("raw_table")
    )
    return (
        union_tables(flagged_tables, "raw_table")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("person_id", "raw_table")
        .agg(
            count("is_filled").alias("row_count"),
            count_if("is_filled").alias("filled_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_range_violations(df: DataFrame, *tables: str) -> DataFrame:
    """Return the out-of-range values in the given staged tables, each with its source note."""
    range_checks = expectations.get_checks_for_tables(tables, expectations.RANGE_CHECKS)
    return checks.find_row_violations(
        df, range_checks, extract.NOTE_COLUMNS
    ).selectExpr(
        "person_id",
        "table_name",
        "column_name",
        "date",
        "file",
        "double(bad_value) AS bad_value",
    )


def find_duplicate_day_notes(notes: DataFrame) -> DataFrame:
    """Find dates with more than one day note or watch note.

    Duplicate dates are detected from paths alone. Only their notes are then sorted and compared, by SHA-256 digest.
    """
    dated_notes = extract.dated_notes(notes, [journal.DAYS, journal.HEALTH])
    key_columns = ["person_id", "folder", "date"]
    duplicate_keys = dated_notes.groupBy(key_columns).count().filter("count > 1")
    digests = dated_notes.select(
        *key_columns, "file", unhex(sha2("note_text", 256)).alias("digest")
    )
    return (
        skew_join(digests, duplicate_keys, key_columns)
        .groupBy(key_columns)
        .agg(
            count("*").alias("notes"),
            count_distinct("digest").alias("distinct_texts"),
            F.min("file").alias("first_file"),
            F.max("file").alias("last_file"),
        )
    )


def repeated_set_keys(sets: DataFrame) -> DataFrame:
    """Find set numbers repeated for the same person, day and exercise, which may indicate duplicate entries."""
    return (
        sets.groupBy(*PERSON_DAY_KEY, "exercise", "set_number")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("file").alias("files"),
            count_distinct("set_text").alias("distinct_texts"),
        )
        .filter("occurrences > 1")
    )


def unparsed_entries(logbook: DataFrame) -> DataFrame:
    """Return sets with null reps and workouts with null duration, with their text. Workouts have set number 0."""
    parse_checks = [
        check for check in expectations.STAGED_CHECKS if check.severity == checks.WARN
    ]
    entry_exprs = (
        *extract.NOTE_COLUMNS,
        "coalesce(field_number, workout_number) AS field_number",
        "coalesce(set_number, 0) AS set_number",
        "coalesce(exercise, workout) AS entry_name",
        "coalesce(set_text, workout_text) AS entry_text",
    )
    entries = logbook.selectExpr(
        *entry_exprs, "table_name", *(check.columns[0] for check in parse_checks)
    )
    columns = ("file", "field_number", "set_number", "date", "entry_name", "entry_text")
    violations = checks.find_row_violations(
        entries, parse_checks, ["person_id", *columns]
    )
    return violations.select("person_id", "table_name", *columns)


def unexpected_values(feed: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Return a feed's unexpected categorical values, with distinct record and person counts for each."""
    feed_checks = expectations.get_checks_for_tables(
        [table_name], expectations.FEED_CHECKS
    )
    return (
        checks.find_row_violations(feed, feed_checks, [id_column, "person_id"])
        .distinct()
        .groupBy("table_name", "column_name", "bad_value")
        .agg(
            count("*").alias("occurrences"), count_distinct("person_id").alias("people")
        )
    )


def find_unparseable_values(notes: DataFrame) -> DataFrame:
    """Find front-matter values that parse to null in staging and therefore bypass the range checks."""
    parsers_by_kind = {
        journal.DAYS: staging.CHECKIN_PARSERS,
        journal.HEALTH: staging.HEALTH_PARSERS,
        journal.GOALS_NOTE: staging.GOAL_PARSERS,
    }
    kind = col("kind")
    classified_notes = notes.withColumn("kind", extract.note_kind()).filter(
        kind.isin(*parsers_by_kind)
    )
    keys = coalesce(
        *(
            when(kind == name, lit(list(parsers)))
            for name, parsers in parsers_by_kind.items()
        )
    )
    entries = (
        classified_notes.withColumn(
            "block", markdown.front_matter(normalize_line_endings("note_text"))
        )
        .withColumn("entry_key", explode(keys))
        .withColumn(
            "entry_value", markdown.front_matter_value("block", col("entry_key"))
        )
    )
    parsed_values = (
        when(
            expr(f"kind = '{name}' AND entry_key = '{key}'"), parse(col("entry_value"))
        )
        for name, parsers in parsers_by_kind.items()
        for key, parse in parsers.items()
    )
    is_unparseable = isnotnull("entry_value") & isnull(coalesce(*parsed_values))
    return extract.filter_without_pushdown(entries, is_unparseable).select(
        "person_id", "note_path", "entry_key", "entry_value"
    )


def find_ignored_files(notes: DataFrame) -> DataFrame:
    """Find files that look like pipeline input but are not read by any job, with the ``reason``."""
    folders = ", ".join(f"'{folder}'" for folder in journal.DATED_FOLDERS)
    is_settings_file = (
        f"lower(name) IN (lower('{journal.PLAN_NOTE}'), lower('{journal.GOALS_NOTE}'))"
    )
    reasons = {
        "misplaced_settings": is_settings_file,
        "wrong_folder": f"lower(folder) NOT IN ({folders.lower()})",
        "folder_case": f"folder NOT IN ({folders})",
        "subfolder": "note_path != concat(folder, '/', name)",
        "wrong_ending": "NOT endswith(name, '.md')",
        "date_not_first": f"name NOT RLIKE '^{extract.DATE_PATTERN}'",
    }
    ignored_files = notes.filter(extract.note_kind().isNull()).selectExpr(
        "person_id",
        "note_path",
        "substring_index(note_path, '/', 1) AS folder",
        "substring_index(note_path, '/', -1) AS name",
    )
    return ignored_files.filter(
        f"name RLIKE '{extract.DATE_PATTERN}' OR {is_settings_file}"
    ).select(
        "person_id",
        "note_path",
        first_matching_label(reasons, "impossible_date").alias("reason"),
    )


def find_misdated_notes(notes: DataFrame, tolerance_days: int = 31) -> DataFrame:
    """Find notes whose file name likely has the wrong year: another year puts the date close to the save date.

    A single misdated note starts the person's calendar years early and fills it with skipped sessions.
    """
    year_offset = "int(round(datediff(saved_on, date) / 365.2425D))"
    return (
        extract.dated_notes(notes)
        .selectExpr("person_id", "note_path", "date", "date(saved_at) AS saved_on")
        .withColumn("likely_date", expr(f"add_months(date, 12 * {year_offset})"))
        .filter(
            f"likely_date != date AND abs(datediff(saved_on, likely_date)) <= {tolerance_days}"
        )
    )


def find_decimal_comma_splits(notes: DataFrame) -> DataFrame:
    """Find gym-log lines where a decimal comma splits a set in two. Both halves parse, so no check fails."""
    lines = extract.inline_fields(notes, [journal.WORKOUTS]).withColumn(
        "weights", extract_decimal_comma_weights("field_value")
    )
    return extract.filter_without_pushdown(lines, size("weights") > 0).select(
        *extract.NOTE_COLUMNS,
        "field_number",
        name_key("field_name").alias("exercise"),
        size("weights").alias("sets"),
        get("weights", 0).alias("first_weight"),
    )


def source_freshness(
    logged_days: DataFrame, people: DataFrame, today: date
) -> DataFrame:
    """Return the latest date with data and the longest gap before it, for each known person and source."""
    stack_args = ", ".join(
        f"'{source}', {flag}" for source, flag in SOURCE_FLAGS.items()
    )
    source_days = (
        logged_days.filter(col("date") <= today)
        .selectExpr(
            *PERSON_DAY_KEY,
            f"stack({len(SOURCE_FLAGS)}, {stack_args}) AS (source, is_logged)",
        )
        .filter("is_logged")
    )
    previous_date = lag("date").over(
        Window.partitionBy("person_id", "source").orderBy("date")
    )
    source_stats = (
        source_days.withColumn(
            "gap", coalesce(datediff("date", previous_date) - 1, lit(0))
        )
        .groupBy("person_id", "source")
        .agg(
            count("*").alias("logged_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            datediff(lit(today), F.max("date")).alias("days_since"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    expected_keys = people.select(
        "person_id", explode(lit(list(SOURCE_FLAGS))).alias("source")
    )
    return expected_keys.join(source_stats, ["person_id", "source"], "left").fillna(
        0, "logged_days"
    )


def watch_note_audit(
    watch_days: DataFrame, health: DataFrame, today: date
) -> DataFrame:
    """Flag past days whose watch note is missing, undercounts steps by over 10%, or predates late samples."""
    note_stats = health.groupBy(PERSON_DAY_KEY).agg(
        count("*").alias("notes"), F.max("steps").alias("note_steps")
    )
    watch_stats = watch_days.filter(col("date") < today).selectExpr(
        *PERSON_DAY_KEY, "steps AS watch_steps", "late_samples"
    )
    verdict_conditions = {
        "missing": "notes = 0",
        "short": "watch_steps IS NOT NULL AND (note_steps IS NULL OR 10D * note_steps < 9D * watch_steps)",
        "late_samples": "late_samples > 0",
    }
    joined = watch_stats.join(note_stats, PERSON_DAY_KEY, "left").fillna(0, "notes")
    return joined.withColumn("verdict", first_matching_label(verdict_conditions, "ok"))


def compare_rewritten_watch_notes(
    old_notes: DataFrame, new_notes: DataFrame
) -> DataFrame:
    """Compare the metrics extracted from each rewritten watch note with those from that day's previous note."""
    replaced_notes = old_notes.join(
        new_notes.select(PERSON_DAY_KEY), PERSON_DAY_KEY, "left_semi"
    )
    combined_notes = union_tables({"old": replaced_notes, "new": new_notes}, "side")
    parsed = from_notes(combined_notes, [journal.HEALTH]).withColumn(
        "cardio_min", cardio_minutes()
    )
    agg_functions = dict.fromkeys(journal.HEALTH_KEYS, "max") | {"cardio_min": "sum"}
    metric_exprs = (
        expr(f"{agg_function}(if(side = '{side}', {metric}, NULL)) AS {side}_{metric}")
        for metric, agg_function in agg_functions.items()
        for side in ("old", "new")
    )
    return parsed.groupBy(PERSON_DAY_KEY).agg(
        expr("bool_or(side = 'old') AS had_note"), *metric_exprs
    )


def reconcile_gym_log_with_watch(logbook: DataFrame) -> DataFrame:
    """Classify each strength training day as recorded in the gym log, on the watch, or both."""
    is_strength = is_strength_workout("workout")
    daily_totals = logbook.groupBy(PERSON_DAY_KEY).agg(
        count("set_text").alias("set_rows"),
        count("reps").alias("logged_sets"),
        count_if(is_strength).alias("watch_sessions"),
        F.sum(when(is_strength, col("duration_min"))).alias("watch_min"),
        bool_or(col("table_name") == staging.HEALTH).alias("has_health_note"),
    )
    agreement = first_matching_label(
        {"watch_only": "set_rows = 0", "log_only": "watch_sessions = 0"}, "both"
    )
    return daily_totals.filter("set_rows > 0 OR watch_sessions > 0").select(
        *PERSON_DAY_KEY,
        agreement.alias("agreement"),
        "logged_sets",
        "watch_sessions",
        "watch_min",
        "has_health_note",
    )
