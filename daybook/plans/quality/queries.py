"""Data quality queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook import journal
from daybook.clock import RUN_AT
from daybook.jobs import build
from daybook.operators import audits, facts, logbook, staging, watch
from daybook.operators.expectations import find_violations, with_file_and_date
from daybook.plans.lineage import Lineage
from daybook.sources.feeds import Feeds
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse


def range_violations(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return staged values outside their plausible range, along with the source note."""
    lineage = Lineage(spark, data_dir, run_at)
    goals_df = with_file_and_date(
        staging.GOALS, staging.stage_goals(lineage.goals_history)
    )
    note_violations_df = audits.find_range_violations(
        lineage.logbook, *staging.NOTE_TABLES
    )
    return note_violations_df.union(
        audits.find_range_violations(goals_df, staging.GOALS)
    )


def duplicate_day_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with duplicate day notes or watch notes, such as copies from a sync conflict."""
    return audits.find_duplicate_day_notes(Lineage(spark, data_dir).notes)


def repeated_set_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets that may have been logged twice."""
    return audits.repeated_set_keys(Lineage(spark, data_dir).sets)


def unparsed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets and workout lines that failed to parse."""
    return audits.unparsed_entries(_read_training_logbook(spark, data_dir))


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the sample and food feeds that the aggregations do not recognize."""
    lineage = Lineage(spark, data_dir)
    sample_violations_df = audits.unexpected_values(
        lineage.samples, "wearable_samples", "sample_id"
    )
    return sample_violations_df.union(
        audits.unexpected_values(lineage.food_entries, "food_entries", "entry_id")
    )


def untyped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-numeric front-matter values that are silently cast to null."""
    return audits.find_unparseable_values(Lineage(spark, data_dir).notes)


def ignored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List skipped files that look like dated or settings notes, with the reason each was skipped."""
    return audits.find_ignored_files(Feeds(spark, data_dir).read("journal_notes"))


def misdated_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes whose filename probably has the wrong year, and suggest the likely date."""
    return audits.find_misdated_notes(Feeds(spark, data_dir).read("journal_notes"))


def split_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gym log lines where a weight with a decimal comma is silently parsed as two sets."""
    return audits.find_decimal_comma_splits(Lineage(spark, data_dir).notes)


def source_freshness(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report when each person's sources last had data, to detect stalled exports or broken integrations."""
    lineage = Lineage(spark, data_dir, run_at)
    return audits.source_freshness(lineage.logged_days, lineage.people, lineage.today)


def watch_note_audit(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Reconcile each past day's watch samples with its note to find days that need re-exporting."""
    lineage = Lineage(spark, data_dir, run_at)
    daily_metrics_df = watch.aggregate_daily_metrics_with_late_counts(
        watch.device_samples(lineage.samples)
    )
    return audits.watch_note_audit(daily_metrics_df, lineage.health, lineage.today)


def gym_log_vs_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gym log with the watch's strength sessions to find unlogged training."""
    return audits.reconcile_gym_log_with_watch(_read_training_logbook(spark, data_dir))


def _read_training_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    return logbook.from_notes(
        Lineage(spark, data_dir).notes, [journal.WORKOUTS, journal.HEALTH]
    )
