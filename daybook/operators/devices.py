"""Interval operations on device samples: sleep sessionization, cross-device steps and workout heart rate."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date, when

from daybook import schemas
from daybook.functions.dates import (
    MICROS_PER_MINUTE,
    epoch_micros,
    from_epoch_micros,
    whole_minutes,
)
from daybook.operators import intervals, watch
from daybook.operators.days import PERSON_DAY_KEY
from daybook.skew import deduplicate

# Session gap: sleep stages at least this far apart belong to different nights or naps.
SLEEP_GAP = timedelta(minutes=30)

_SESSION_SUM_COLUMNS = ("samples", "awake_min", "asleep_min")


def sleep_episodes(samples: DataFrame) -> DataFrame:
    """Sessionize sleep samples from all devices into nights and naps, counting overlapping time once."""
    sleep_samples = samples.filter(
        watch.is_sleep_except(watch.IN_BED, watch.AWAKE) & expr("end_ts > start_ts")
    )
    stages = deduplicate(
        sleep_samples.select("sample_id", "person_id", *intervals.span_bounds()),
        "sample_id",
    )
    episodes = intervals.merge_spans(
        stages.withColumn("samples", lit(1)), SLEEP_GAP, ["samples"]
    )
    return episodes.select(
        "person_id",
        from_epoch_micros("start").alias("episode_start"),
        from_epoch_micros("end").alias("episode_end"),
        to_date(from_epoch_micros("end")).alias("date"),
        "samples",
        (col("covered") / MICROS_PER_MINUTE).alias("asleep_min"),
    )


def single_stage_sessions(samples: DataFrame) -> DataFrame:
    """Return one session per deduplicated watch sleep stage. Supports batch and streaming input."""
    stages = watch.device_samples(samples).filter(
        watch.is_sleep_except(watch.IN_BED) & expr("end_ts > start_ts")
    )
    minutes = whole_minutes("start_ts", "end_ts")
    is_awake = col("sample_label") == watch.AWAKE
    sessions = stages.select(
        "sample_id",
        "person_id",
        col("start_ts").alias("session_start"),
        col("end_ts").alias("session_end"),
        when(is_awake, minutes).otherwise(0).alias("awake_min"),
        when(is_awake, 0).otherwise(minutes).alias("asleep_min"),
    )
    deduplicated = deduplicate(sessions, "sample_id").withColumn("samples", lit(1))
    return schemas.conform(deduplicated, schemas.SLEEP_SESSIONS)


def merge_sleep_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions less than ``SLEEP_GAP`` apart. Incremental and single-batch merges give the same result."""
    spans = sessions.select(
        "person_id",
        *intervals.span_bounds("session_start", "session_end"),
        *_SESSION_SUM_COLUMNS,
    )
    return intervals.merge_spans(spans, SLEEP_GAP, _SESSION_SUM_COLUMNS).select(
        "person_id",
        from_epoch_micros("start").alias("session_start"),
        from_epoch_micros("end").alias("session_end"),
        *_SESSION_SUM_COLUMNS,
    )


def steps_across_sources(samples: DataFrame) -> DataFrame:
    """Sum daily steps from the watch and from phone samples that do not overlap a watch sample."""
    step_samples = samples.filter(
        "sample_type = 'steps' AND source_name IN ('watch', 'phone')"
        " AND sample_value IS NOT NULL AND end_ts >= start_ts"
    ).select(
        "sample_id",
        "person_id",
        *intervals.span_bounds(),
        to_date("end_ts").alias("date"),
        (col("source_name") == watch.WATCH).alias("on_watch"),
        col("sample_value").alias("steps"),
    )
    return (
        intervals.flag_overlapped(
            deduplicate(step_samples, "sample_id"), covers=col("on_watch")
        )
        .groupBy(PERSON_DAY_KEY)
        .agg(
            expr("sum(if(on_watch, steps, 0)) AS watch_steps"),
            expr("sum(if(NOT overlapped, steps, 0)) AS phone_only_steps"),
            expr("sum(if(overlapped, steps, 0)) AS phone_covered_steps"),
        )
        .withColumn("total_steps", expr("watch_steps + phone_only_steps"))
    )


def workout_heart_rate(samples: DataFrame) -> DataFrame:
    """Return the count, mean and maximum of the heart-rate readings during each watch workout."""
    watch_samples = watch.device_samples(samples)
    workouts = watch_samples.filter("sample_type = 'workout'").select(
        "sample_id",
        *PERSON_DAY_KEY,
        col("sample_label").alias("workout"),
        *intervals.span_bounds(),
    )
    readings = watch_samples.filter(
        "sample_type = 'heart_rate' AND sample_value IS NOT NULL"
    ).select(
        "sample_id",
        "person_id",
        epoch_micros("end_ts").alias("at"),
        col("sample_value").alias("value"),
    )
    workout_stats = intervals.summarize_points(
        deduplicate(workouts, "sample_id"),
        deduplicate(readings, "sample_id").drop("sample_id"),
    )
    return workout_stats.selectExpr(
        "sample_id",
        *PERSON_DAY_KEY,
        "workout",
        f"(end - start) / {MICROS_PER_MINUTE} AS duration_min",
        "points AS readings",
        "try_divide(total, points) AS mean_hr",
        "peak AS max_hr",
    )
