"""Streaming jobs for note changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from daybook import journal, schemas
from daybook.functions.text import first_matching_label
from daybook.jobs.notes import bootstrap_journals, merge_changes, stored_notes
from daybook.operators import (
    checks,
    expectations,
    extract,
    facts,
    logbook,
    staging,
    sync,
)
from daybook.operators.days import PERSON_DAY_KEY
from daybook.skew import skew_join, deduplicate
from daybook.sources.feeds import Feeds, repartition_for_parsing
from daybook.sources.warehouse import Warehouse
from daybook.streaming.runtime import FileStreamSource, start

_CHANGE_COLUMNS = ("change_id", "person_id", "note_path", "saved_at")


def seed_exercise_sessions(warehouse: Warehouse, feeds: Feeds) -> None:
    """Bootstrap the journals and their progression table, if missing, as the stream's starting point."""
    bootstrap_journals(warehouse, feeds)
    if not (sessions := warehouse.table("live_exercise_sessions")).exists():
        sessions.replace(
            facts.with_progression(
                _compute_exercise_totals(
                    repartition_for_parsing(stored_notes(warehouse))
                )
            )
        )


def start_exercise_sessions(
    inbox: FileStreamSource, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that updates the stored notes and ``live_exercise_sessions``.

    Only gym logs for the days affected by a batch are reparsed. The same people's other sessions are read from
    the table and rewritten only if their progression columns change. Batch jobs also write the notes, so each
    micro-batch acquires the output's lease; if another run holds it, the stream fails and can be restarted.
    """
    notes = warehouse.table("journal_notes")
    sessions = warehouse.table("live_exercise_sessions")

    def apply_changes(changes: DataFrame, label: str) -> None:
        with warehouse.exclusive():
            merge_changes(warehouse, changes)
            if months := notes.partitions_of(_extract_gym_logs(changes)):
                recompute_sessions(
                    _extract_gym_logs(changes).select(PERSON_DAY_KEY).distinct(),
                    months,
                    label,
                )

    def recompute_sessions(
        changed_days: DataFrame, months: set[str], label: str
    ) -> None:
        people = changed_days.select("person_id").distinct()
        month_notes = sync.existing_notes(
            notes.read(people, within=months.__contains__)
        )
        totals = _compute_exercise_totals(
            skew_join(
                _extract_gym_logs(month_notes),
                changed_days,
                PERSON_DAY_KEY,
                "left_semi",
            )
        )
        existing = sessions.read(
            people, within=sessions.partitions_of(people).__contains__
        )
        unchanged = existing.join(changed_days, PERSON_DAY_KEY, "left_anti").select(
            *totals.columns
        )
        sessions.revise(
            existing, facts.with_progression(unchanged.unionByName(totals)), label
        )

    change_stream = inbox.read(warehouse.spark, schemas.NOTE_CHANGES)
    return start(change_stream, inbox, warehouse, "exercise_sessions", apply_changes)


def start_note_alerts(inbox: FileStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that appends exactly one ``note_alerts`` row per save with implausible or unparseable entries."""
    table = warehouse.table("note_alerts")

    def append_alerts(saved_notes: DataFrame, label: str) -> None:
        table.append(note_alerts(saved_notes), label)

    saved_notes = extract.dated_notes(
        sync.existing_notes(inbox.read(warehouse.spark, schemas.NOTE_CHANGES))
    )
    return start(
        deduplicate(saved_notes, "change_id"),
        inbox,
        warehouse,
        "note_alerts",
        append_alerts,
    )


def note_alerts(saved_notes: DataFrame) -> DataFrame:
    """Count errors and warnings for each saved note in isolation, using the same row checks as the daily run."""
    row_checks = [
        check
        for check in expectations.get_checks_for_tables(staging.NOTE_TABLES)
        if check.fails_when
    ]
    return (
        checks.find_row_violations(
            logbook.from_notes(saved_notes), row_checks, _CHANGE_COLUMNS
        )
        .groupBy(*_CHANGE_COLUMNS)
        .agg(
            count_if(col("severity") == checks.ERROR).alias("errors"),
            count_if(col("severity") == checks.WARN).alias("warnings"),
        )
        .withColumn(
            "severity", first_matching_label({checks.ERROR: "errors > 0"}, checks.WARN)
        )
    )


def _extract_gym_logs(notes: DataFrame) -> DataFrame:
    return extract.dated_notes(notes, [journal.WORKOUTS])


def _compute_exercise_totals(notes: DataFrame) -> DataFrame:
    return facts.exercise_totals(staging.stage_sets(extract.raw_sets(notes)))
