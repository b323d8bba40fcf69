"""Wearable sample queries. Exported notes are written to ``output`` or to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import notes
from daybook.operators import audits, devices, watch
from daybook.sources.feeds import Feeds
from daybook.sources.warehouse import Warehouse


def watch_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watch samples into sleep, resting heart rate, steps and workouts per person and day."""
    return watch.aggregate_daily_metrics(
        watch.device_samples(_read_samples(spark, data_dir))
    )


def watch_note_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one watch note per person and day, and return the notes."""
    return notes.export_watch_notes(
        Warehouse.at(spark, output), _read_samples(spark, data_dir)
    )


def watch_reexport(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each day as of the next morning, re-export days with late-arriving samples, and compare the notes."""
    warehouse = Warehouse.at(spark, output)
    samples_df = _read_samples(spark, data_dir)
    initial_notes_df = notes.export_watch_notes(
        warehouse, samples_df.filter(~watch.is_late())
    )
    return audits.compare_rewritten_watch_notes(
        initial_notes_df, notes.export_late_watch_notes(warehouse, samples_df)
    )


def sleep_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize sleep stages from all devices into nights and naps."""
    return devices.sleep_episodes(_read_samples(spark, data_dir))


def steps_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine watch and phone steps into daily totals without double counting."""
    return devices.steps_across_sources(_read_samples(spark, data_dir))


def workout_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heart rate during each watch workout."""
    return devices.workout_heart_rate(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feeds(spark, data_dir).read("wearable_samples")
