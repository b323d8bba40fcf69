"""Recovery metrics between consecutive sessions of the same exercise."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lag

from daybook.operators.facts import exercise_window
from daybook.skew import skew_join

_SESSION_COLUMNS = (
    "person_id",
    "exercise",
    "date",
    "previous_date",
    "est_1rm_change_kg",
    "total_reps_change",
)


def recovery_between_sessions(
    sessions: DataFrame, daily: DataFrame, today: date
) -> DataFrame:
    """Aggregate rest, food, training and sleep since the previous session, for each session after an exercise's first.

    The interval is ``[previous_date, date)``. Sleep is attributed to the morning it ends, so its interval is shifted
    one day later. Sessions whose date is missing from the daily table are dropped.
    """
    with_previous = sessions.filter(col("date") <= today).withColumn(
        "previous_date", lag("date").over(exercise_window())
    )
    gap_days = with_previous.select(
        *_SESSION_COLUMNS,
        expr("explode(sequence(0, datediff(date, previous_date))) AS step"),
    )
    days = daily.withColumnRenamed("date", "day")
    joined = skew_join(
        gap_days.withColumn("day", expr("previous_date + step")),
        days,
        ["person_id", "day"],
    )
    gap_filter = "FILTER (WHERE day < date)"
    agg_exprs = (
        f"count_if(plan_status IN ('rest', 'skipped')) {gap_filter} AS rest_days",
        f"count(kcal) {gap_filter} AS food_days",
        f"count_if(food_status = 'under') {gap_filter} AS under_days",
        f"count_if(hit_protein) {gap_filter} AS protein_hit_days",
        f"sum(volume_kg) {gap_filter} AS gap_volume_kg",
        f"sum(cardio_min) {gap_filter} AS gap_cardio_min",
        "avg(sleep_h) FILTER (WHERE day > previous_date) AS mean_sleep_h",
        "bool_or(day = date) AS has_day",
    )
    return (
        joined.groupBy(*_SESSION_COLUMNS)
        .agg(*map(expr, agg_exprs))
        .filter("has_day")
        .drop("has_day")
    )
