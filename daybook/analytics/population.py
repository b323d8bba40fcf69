"""Population-level metrics: cohort retention, percentiles and active device users."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    percentile_approx,
    struct,
    to_date,
    unix_date,
)

from daybook.functions.dates import month_start, week_start
from daybook.operators.days import SOURCE_FLAGS

NORM_METRICS = [
    "sleep_h",
    "resting_hr",
    "steps",
    "kcal",
    "protein_g",
    "volume_kg",
    "cardio_min",
]
PERCENTILES = (5, 25, 50, 75, 95)
ACTIVITY_WINDOW_DAYS = (1, 7, 28)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2**14 registers give a standard error of 0.8%, so 5% is six standard errors.
_SKETCH_BITS = 14


def logging_retention(logged_days: DataFrame, today: date) -> DataFrame:
    """Compute weekly retention for each starting-week cohort, with active counts overall and by source."""
    count_column_by_flag = {
        flag: f"{flag.removeprefix('has_')}_people" for flag in SOURCE_FLAGS.values()
    }
    count_columns = ["active_people", *count_column_by_flag.values()]
    person_weeks = (
        logged_days.filter(col("date") <= today)
        .groupBy("person_id", week_start("date").alias("week"))
        .agg(*(bool_or(flag).alias(flag) for flag in count_column_by_flag))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("person_id")))
    )
    active_weeks = person_weeks.groupBy("cohort_week", "week").agg(
        count("*").alias("active_people"),
        *(count_if(flag).alias(name) for flag, name in count_column_by_flag.items()),
    )

    # Fill gaps by generating zero-count rows for the inactive weeks after each active week.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    last_day = coalesce(date_sub(lead("week").over(cohort_window), 1), lit(today))
    intervals = active_weeks.withColumns(
        {
            "cohort_people": first("active_people").over(cohort_window),
            "days": datediff(last_day, "week"),
        }
    )
    weeks = intervals.withColumn(
        "step", expr("explode(sequence(0, days div 7))")
    ).selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) div 7 + step) AS week_offset",
        "cohort_people",
        *(f"if(step = 0, {column}, 0) AS {column}" for column in count_columns),
    )
    return weeks.withColumn("retention", expr("active_people / cohort_people"))


def population_percentiles(daily: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each metric's daily values per month using mergeable quantile sketches."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    summaries = (
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("days"),
            percentile_approx(
                col(metric).cast("double"), quantiles, _QUANTILE_ACCURACY
            ).alias("values"),
        )
        for metric in NORM_METRICS
    )
    monthly = daily.groupBy(month_start("date").alias("month_start")).agg(
        array(*summaries).alias("summaries")
    )
    percentile_exprs = (
        f"values[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(PERCENTILES)
    )
    return (
        monthly.select("month_start", inline("summaries"))
        .filter("days > 0")
        .selectExpr("metric", "month_start", "days", *percentile_exprs)
    )


def active_people_estimate(samples: DataFrame) -> DataFrame:
    """Estimate distinct people per sample type over the trailing 1, 7 and 28 days ending on each date.

    A single pass builds a HyperLogLog sketch per type and day; the longer windows union those sketches.
    """
    sketches = samples.groupBy("sample_type", to_date("end_ts").alias("date")).agg(
        hll_sketch_agg("person_id", _SKETCH_BITS).alias("people")
    )
    date_window = Window.partitionBy("sample_type").orderBy(unix_date("date"))
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("people").over(date_window.rangeBetween(1 - days, 0))
        ).alias(f"people_{days}d")
        for days in ACTIVITY_WINDOW_DAYS
    )
    return sketches.select("sample_type", "date", *estimates)
