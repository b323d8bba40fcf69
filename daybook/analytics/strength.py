"""Strength progression: personal records, trends and leaderboards."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    regr_slope,
    row_number,
)

from daybook.functions.dates import month_start
from daybook.functions.numbers import zero_if_tiny
from daybook.functions.training import one_rep_max
from daybook.operators import extract, staging
from daybook.operators.expectations import VALID_RANGES
from daybook.operators.facts import exercise_window
from daybook.skew import skew_join
from daybook.sources.scratch import materialize


def filter_plausible_weighted_sets(sets: DataFrame) -> DataFrame:
    """Keep sets with a positive weight and in-range values, so typos do not distort comparisons between people."""
    range_checks = (
        f"{column} BETWEEN {low} AND {high}"
        for column, (low, high) in VALID_RANGES[staging.SETS].items()
    )
    return extract.filter_without_pushdown(
        sets, expr(" AND ".join(["weight_kg > 0", *range_checks]))
    )


def personal_records(sessions: DataFrame, today: date) -> DataFrame:
    """Return sessions that beat a person's best estimated one-rep max for an exercise; the first always counts."""
    records = _with_previous_best(sessions, today).filter("is_record")
    return records.select(
        "person_id",
        "exercise",
        "date",
        "est_1rm_kg",
        row_number().over(exercise_window()).alias("record_number"),
        "previous_best_kg",
        datediff("date", lag("date").over(exercise_window())).alias(
            "days_since_previous"
        ),
        lead("date").over(exercise_window()).isNull().alias("is_current"),
    )


def strength_trends(
    sessions: DataFrame, today: date, min_sessions: int = 3
) -> DataFrame:
    """Compute the least-squares weekly gain and the session count since the last record, per person and exercise."""
    numbered = _with_previous_best(sessions, today).withColumn(
        "number", row_number().over(exercise_window())
    )
    trends = numbered.groupBy("person_id", "exercise").agg(
        count("*").alias("sessions"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        max_by("est_1rm_kg", "date").alias("latest_kg"),
        F.max("est_1rm_kg").alias("best_kg"),
        expr("max(if(is_record, date, NULL)) AS best_date"),
        expr("count(*) - max(if(is_record, number, NULL)) AS sessions_since_best"),
        zero_if_tiny(7 * regr_slope("est_1rm_kg", datediff("date", lit(today)))).alias(
            "kg_per_week"
        ),
    )
    return trends.filter(col("sessions") >= min_sessions)


def exercise_leaderboard(
    sets: DataFrame, today: date, top_n: int = 10, min_lifters: int = 3
) -> DataFrame:
    """Rank the strongest people per exercise and month; ties share a rank and are all kept.

    Each task keeps only its local top N before the ranking shuffle, so popular exercises do not cause skew.
    """
    group_keys = ["exercise", "month_start"]
    valid_sets = filter_plausible_weighted_sets(sets.filter(col("date") <= today))
    daily = valid_sets.groupBy("exercise", "person_id", "date").agg(
        F.round(F.max(one_rep_max()), 6).alias("kg")
    )
    monthly = daily.groupBy(
        "exercise", month_start("date").alias("month_start"), "person_id"
    ).agg(
        F.max("kg").alias("best_1rm_kg"), expr("min_by(date, (-kg, date)) AS best_date")
    )
    monthly_bests = materialize(monthly, "monthly-bests")
    rank = F.rank().over(Window.partitionBy(group_keys).orderBy(desc("best_1rm_kg")))
    leaders = monthly_bests.withColumn("place", rank).filter(col("place") <= top_n)
    lifter_counts = (
        monthly_bests.groupBy(group_keys)
        .agg(count("*").alias("lifters"))
        .filter(col("lifters") >= min_lifters)
    )
    return skew_join(leaders, lifter_counts, group_keys).select(
        *group_keys, "person_id", "place", "best_1rm_kg", "best_date", "lifters"
    )


def _with_previous_best(sessions: DataFrame, today: date) -> DataFrame:
    weighted_sessions = sessions.filter(
        isnotnull("est_1rm_kg") & (col("date") <= today)
    )
    previous_best = F.max("est_1rm_kg").over(
        exercise_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return weighted_sessions.withColumn("previous_best_kg", previous_best).withColumn(
        "is_record", expr("previous_best_kg IS NULL OR est_1rm_kg > previous_best_kg")
    )
