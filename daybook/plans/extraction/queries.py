"""Extraction, versioning and staging queries. Persisted tables are written to ``output`` or a scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.clock import RUN_AT
from daybook.jobs import notes, snapshots
from daybook.operators import audits, extract, staging
from daybook.plans.lineage import Lineage
from daybook.sources.feeds import Feeds
from daybook.sources.warehouse import Warehouse


def note_front_matter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the front matter of every file as key-value rows."""
    return extract.front_matter_entries(Lineage(spark, data_dir).notes)


def note_inline_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ``- name:: value`` inline field in the dated notes, in document order."""
    return extract.inline_fields(Lineage(spark, data_dir).notes)


def current_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with their current plan and targets as strings."""
    return Lineage(spark, data_dir).current_settings


def staged_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings and manually entered sleep from each day note."""
    return Lineage(spark, data_dir).checkins


def staged_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sleep, resting heart rate and steps from each watch note."""
    return Lineage(spark, data_dir).health


def staged_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every set in the gym log, including unparseable ones."""
    return Lineage(spark, data_dir).sets


def staged_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workout line in the watch notes, including unparseable ones."""
    return Lineage(spark, data_dir).workouts


def staged_plan(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each plan version by weekday, with its effective date range."""
    return staging.cast_bounds_to_string(
        staging.stage_plan(Lineage(spark, data_dir, run_at).plan_history)
    )


def staged_goals(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the targets of each goals version, with its effective date range."""
    return staging.cast_bounds_to_string(
        staging.stage_goals(Lineage(spark, data_dir, run_at).goals_history)
    )


def plan_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Merge the current plans into the stored history and return every version."""
    return _snapshot(spark, data_dir, "plan", run_at, output)


def goals_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Merge the current targets into the stored history and return every version."""
    return _snapshot(spark, data_dir, "goals", run_at, output)


def note_changes_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the synced changes into the stored notes and return the files that remain."""
    warehouse = Warehouse.at(spark, output)
    notes.sync_journals(warehouse, Feeds(spark, data_dir))
    return notes.stored_notes(warehouse)


def _snapshot(
    spark: SparkSession,
    data_dir: str,
    setting: str,
    run_at: datetime,
    output: str | None,
) -> DataFrame:
    warehouse = Warehouse.at(spark, output)
    tables = Lineage(spark, data_dir)
    snapshots.snapshot_setting(
        warehouse, tables.feeds, setting, tables.current_settings, run_at
    )
    return warehouse.read(f"{setting}_history")
