"""Aggregate raw wearable samples into daily metrics and render them as watch notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_date,
    translate,
    when,
)

from daybook import journal, schemas
from daybook.functions.dates import epoch_micros, whole_minutes
from daybook.functions.numbers import round_total
from daybook.operators.days import PERSON_DAY_KEY
from daybook.skew import deduplicate

WATCH = "watch"

# Sleep stage labels that do not count as time asleep.
IN_BED = "In Bed"
AWAKE = "Awake"

# Offset from the start of a day to the first export of its note, at 05:30 the next morning.
_EXPORT_DELAY = "INTERVAL '1 05:30' DAY TO MINUTE"


def device_samples(samples: DataFrame, source: str = WATCH) -> DataFrame:
    """Return one device's valid samples, with ``date`` set to the end date so sleep counts toward the wake-up day.

    Other devices are excluded because they record the same sleep and steps. Does not deduplicate.
    """
    valid_samples = samples.filter(
        (col("source_name") == source) & expr("end_ts >= start_ts")
    )
    return valid_samples.withColumn("date", to_date("end_ts"))


def is_sleep_except(*excluded_stages: str) -> Column:
    """Return a predicate matching sleep samples not in ``excluded_stages``, including unlabelled ones."""
    return (col("sample_type") == "sleep") & (
        isnull("sample_label") | ~col("sample_label").isin(*excluded_stages)
    )


def is_late() -> Column:
    """Return a predicate matching samples that synced after their day was first exported."""
    return col("synced_at") > to_date("end_ts").cast("timestamp_ntz") + expr(
        _EXPORT_DELAY
    )


def aggregate_daily_metrics(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the output of :func:`device_samples` into daily sleep, resting heart rate, steps and workouts.

    Groups by person, day and any ``extra_keys``. Supports batch and streaming input.
    """
    grouped = _readings(samples, *map(col, extra_keys)).groupBy(
        *PERSON_DAY_KEY, *extra_keys
    )
    return grouped.agg(*_daily_aggregates()).select(*schemas.WATCH_DAILY, *extra_keys)


def aggregate_daily_metrics_with_late_counts(samples: DataFrame) -> DataFrame:
    """Return the same metrics as :func:`aggregate_daily_metrics`, plus a ``late_samples`` count."""
    readings = _readings(samples, is_late().alias("is_late"))
    return readings.groupBy(PERSON_DAY_KEY).agg(
        *_daily_aggregates(), count_if("is_late").alias("late_samples")
    )


def render_notes(samples: DataFrame, one_pass: bool = False) -> DataFrame:
    """Render one watch note per person and day from :func:`device_samples`, in the format that extraction parses.

    By default, workouts are read in a second, filtered scan. ``one_pass`` produces the same notes by aggregating
    workouts together with the metrics, which shuffles slightly more data but scans the feed only once.
    """
    line = struct("start_ts", "sample_id", _format_workout_line().alias("text"))
    # Collecting requires a sort, so keep most samples out of it; the metrics use a hash aggregation.
    lines = sort_array(collect_set("line")).alias("lines")
    if one_pass:
        metrics = (F.max(key).alias(key) for key in journal.HEALTH_KEYS)
        days = _note_parts(samples, line).groupBy(PERSON_DAY_KEY).agg(*metrics, lines)
    else:
        workouts = samples.filter("sample_type = 'workout'").select(
            *PERSON_DAY_KEY, line.alias("line")
        )
        days = aggregate_daily_metrics(samples).join(
            workouts.groupBy(PERSON_DAY_KEY).agg(lines), PERSON_DAY_KEY, "left"
        )
    days = days.withColumn("sleep_h", col("sleep_h").cast("decimal(20, 1)"))
    entries = (concat_ws(" ", lit(f"{key}:"), key) for key in journal.HEALTH_KEYS)
    return days.select(
        *PERSON_DAY_KEY,
        concat(lit(f"{journal.HEALTH}/"), "date", lit(".md")).alias("note_path"),
        concat_ws("\n", lit("---"), *entries, lit("---"), "lines.text", lit("")).alias(
            "note_text"
        ),
    )


def _note_parts(samples: DataFrame, line: Column) -> DataFrame:
    """Return one row per workout ``line``, plus one row of non-workout metrics per person and day."""
    with_lines = samples.withColumn(
        "line", when(expr("sample_type = 'workout' AND person_id IS NOT NULL"), line)
    )
    # Samples that affect no metric only establish that their day has a note.
    # Set their IDs to null so they are deduplicated before the shuffle.
    affects_metric = is_sleep_except(IN_BED, AWAKE) | col("sample_type").isin(
        "resting_hr", "steps"
    )
    return aggregate_daily_metrics(
        with_lines.withColumn("sample_id", when(affects_metric, col("sample_id"))),
        "line",
    )


def _readings(samples: DataFrame, *extra_columns: Column) -> DataFrame:
    """Deduplicate samples, first projecting only the aggregation inputs to reduce shuffle size."""
    is_resting_rate = expr("sample_type = 'resting_hr' AND sample_value IS NOT NULL")
    readings = samples.select(
        "sample_id",
        *PERSON_DAY_KEY,
        when(is_sleep_except(IN_BED, AWAKE), whole_minutes("start_ts", "end_ts")).alias(
            "asleep_min"
        ),
        expr("if(sample_type = 'steps', sample_value, NULL) AS step_count"),
        when(is_resting_rate, col("sample_value")).alias("resting_rate"),
        when(is_resting_rate, epoch_micros("end_ts")).alias("resting_at"),
        expr("sample_type = 'workout' AS is_workout"),
        *extra_columns,
    )
    return deduplicate(readings, "sample_id")


def _daily_aggregates() -> list[Column]:
    # Encode (time, ID) as one number: ordering by a struct would force a sort aggregation instead of a hash one.
    latest_rate = expr(f"max_by(resting_rate, resting_at * {2**64}BD + sample_id)")
    return [
        count("*").alias("samples"),
        # Round to a tenth of an hour (six minutes) with integer arithmetic so that ties always round up.
        expr("((sum(asleep_min) + 3) div 6) / 10D AS sleep_h"),
        F.round(latest_rate).try_cast("bigint").alias("resting_hr"),
        round_total(F.sum("step_count")).try_cast("bigint").alias("steps"),
        count_if("is_workout").alias("workouts"),
    ]


def _format_workout_line() -> Column:
    def format_metric(column: str, decimals: int, unit: str) -> Column:
        return when(
            isnotnull(column),
            format_string(f"%.{decimals}f {unit}", F.round(column, decimals)),
        )

    # A colon or a line break in the name would end the field early.
    name = coalesce(translate("sample_label", ":\r\n", "   "), lit("Workout"))
    name_and_duration = concat(
        lit("- "), name, lit(":: "), whole_minutes("start_ts", "end_ts"), lit(" min")
    )
    return concat_ws(
        ", ",
        name_and_duration,
        format_metric("distance_km", 2, "km"),
        format_metric("kcal", 0, "kcal"),
    )
