"""Training plan adherence metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from daybook.functions.training import is_training_session
from daybook.journal import WEEKDAYS
from daybook.operators.facts import session_counts
from daybook.operators.history import drop_empty_versions
from daybook.operators.timeline import daily_window


def adherence_streaks(days: DataFrame) -> DataFrame:
    """Return streaks of planned sessions completed without a skip; ``broken_on`` is null for an ongoing streak."""
    skipped_on = expr("if(plan_status = 'skipped', date, NULL)")
    done_on = expr("if(plan_status = 'done', date, NULL)")
    # Gaps and islands: the count of earlier skips groups each streak with the skip that ends it.
    earlier_skips = count(skipped_on).over(
        daily_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        days.filter("plan_status IN ('done', 'skipped')")
        .withColumn("earlier_skips", earlier_skips)
        .groupBy("person_id", "earlier_skips")
        .agg(
            F.min(done_on).alias("first_date"),
            F.max(done_on).alias("last_date"),
            count(done_on).alias("sessions"),
            F.max(skipped_on).alias("broken_on"),
        )
        .filter("sessions > 0")
        .drop("earlier_skips")
    )


def adherence_by_plan_version(days: DataFrame) -> DataFrame:
    """Aggregate adherence and volume per person and plan version.

    ``days`` must carry the effective ``plan`` resolved from the version history, so that its ``observed_at``
    marks the start of the version.
    """
    versions = days.groupBy("person_id", "plan").agg(
        count("*").alias("days"),
        *session_counts(),
        F.sum("volume_kg").alias("volume_kg")
    )
    return drop_empty_versions(versions.select("*", "plan.*"), WEEKDAYS).select(
        "person_id",
        col("observed_at").alias("version_from"),
        sum(map(_training_day_flag, WEEKDAYS))
        .cast("bigint")
        .alias("training_days_per_week"),
        "days",
        "done_sessions",
        "skipped_sessions",
        "extra_sessions",
        expr(
            "try_divide(done_sessions, done_sessions + skipped_sessions) AS adherence"
        ),
        "volume_kg",
    )


def _training_day_flag(weekday: str) -> Column:
    return when(is_training_session(col(weekday)), 1).otherwise(0)
