"""Build the three fact tables and derive each day's plan and food status."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, try_divide

from daybook import schemas
from daybook.functions.dates import week_start
from daybook.functions.text import first_matching_label
from daybook.functions.training import is_training_session
from daybook.journal import WEEKDAYS
from daybook.operators import timeline
from daybook.operators.days import PERSON_DAY_KEY, aggregate_sets

PLAN_STATUSES = ("done", "planned", "skipped", "extra", "rest")
FOOD_STATUSES = ("not_logged", "no_target", "incomplete", "under", "on_target", "over")

# Calorie intake thresholds for the food status, as a percentage of the daily target.
INCOMPLETE_PERCENT = 50
UNDER_PERCENT = 90
OVER_PERCENT = 110


def with_planned_session(days: DataFrame) -> DataFrame:
    """Add each day's session from the effective ``plan``. A day without an entry is not a training day."""
    session = expr(
        f"elt(weekday(date) + 1, {', '.join(f'plan.{weekday}' for weekday in WEEKDAYS)})"
    )
    is_training = coalesce(is_training_session(session), lit(False))
    return days.withColumns(
        {"planned_session": session, "is_planned_training": is_training}
    )


def with_plan_status(days: DataFrame, today: date) -> DataFrame:
    """Add ``plan_status`` by comparing the plan with the gym log.

    A session not yet logged today is planned rather than skipped. Cardio never counts as a session.
    """
    not_done_status = f"if(date < DATE '{today}', 'skipped', 'planned')"
    training_day_status = f"if(has_sets, 'done', {not_done_status})"
    rest_day_status = "if(has_sets, 'extra', 'rest')"
    return days.withColumn(
        "plan_status",
        expr(f"if(is_planned_training, {training_day_status}, {rest_day_status})"),
    )


def with_targets(days: DataFrame) -> DataFrame:
    """Add each day's nutrition targets from the effective ``goals``.

    The plan determines whether training or rest targets apply, so a missed session is not also a missed food goal.
    """
    targets = {
        f"{nutrient}_target": expr(
            f"if(is_planned_training, goals.{nutrient}_training, goals.{nutrient}_rest)"
        )
        for nutrient in ("kcal", "protein")
    }
    return days.withColumns(targets)


def with_food_status(days: DataFrame) -> DataFrame:
    """Compare calorie and protein intake with the day's targets. The first matching rule sets the status."""

    def percent_of_target(percent: int) -> str:
        # Divide last to get the double nearest to the exact decimal; 0.9 * target can add rounding error.
        return f"bigint(kcal_target) * {percent} / 100D"

    rules = {
        "not_logged": "kcal IS NULL",
        "no_target": "kcal_target IS NULL",
        "incomplete": f"kcal < {percent_of_target(INCOMPLETE_PERCENT)}",
        "over": f"kcal > {percent_of_target(OVER_PERCENT)}",
        "under": f"kcal < {percent_of_target(UNDER_PERCENT)}",
    }
    return days.withColumns(
        {
            "food_status": first_matching_label(rules, "on_target"),
            "hit_protein": expr("protein_g >= protein_target"),
        }
    )


def build_training_status(
    calendar_df: DataFrame, periods: DataFrame, today: date
) -> DataFrame:
    """Add the plan status to each calendar day, using the plan effective on that date."""
    return with_plan_status(
        with_planned_session(timeline.with_settings(calendar_df, periods)), today
    )


def build_daily_status(
    calendar_df: DataFrame, periods: DataFrame, today: date
) -> DataFrame:
    """Add the plan and food status to each calendar day, using the settings effective on that date."""
    return with_food_status(
        with_targets(build_training_status(calendar_df, periods, today))
    )


def daily_facts(logged_days: DataFrame, periods: DataFrame, today: date) -> DataFrame:
    """Build the daily fact table, excluding people with duplicate notes."""
    calendar_df = timeline.exclude_people_with_duplicate_notes(
        timeline.calendar(logged_days, today)
    )
    return build_daily_status(calendar_df, periods, today).selectExpr(
        *schemas.DAILY_FACTS
    )


def session_counts() -> list[Column]:
    """Return aggregate expressions that count done, skipped and extra sessions."""
    statuses = ("done", "skipped", "extra")
    return [
        expr(f"count_if(plan_status = '{status}') AS {status}_sessions")
        for status in statuses
    ]


def weekly_training(daily: DataFrame) -> DataFrame:
    """Aggregate sessions, adherence and volume per person and week. Pending sessions do not affect adherence."""
    weeks = daily.groupBy("person_id", week_start("date").alias("week_start")).agg(
        *session_counts(), F.sum("volume_kg").alias("volume_kg")
    )
    return (
        weeks.withColumn("planned_sessions", expr("done_sessions + skipped_sessions"))
        .withColumn(
            "adherence", F.round(try_divide("done_sessions", "planned_sessions"), 2)
        )
        .select(*schemas.WEEKLY_TRAINING)
    )


def exercise_window() -> WindowSpec:
    """Return a window per person and exercise, ordered by date. There is at most one session per date."""
    return Window.partitionBy("person_id", "exercise").orderBy("date")


def exercise_totals(sets: DataFrame) -> DataFrame:
    """Aggregate the parseable sets per person, day and exercise."""
    # Unparseable sets have null reps and weight. Filter after aggregating so each set is parsed only once.
    total_columns = (
        "sets",
        "total_reps",
        "volume_kg",
        "top_weight_kg",
        "unrounded_1rm_kg",
    )
    return (
        aggregate_sets(sets)
        .filter("sets > 0")
        .select(*PERSON_DAY_KEY, "exercise", *total_columns)
    )


def with_progression(totals: DataFrame) -> DataFrame:
    """Add the estimated one-rep max and the changes since the previous session, regardless of the time gap."""

    def change_from_previous(column: str) -> Column:
        return col(column) - lag(column).over(exercise_window())

    return totals.withColumns(
        {
            "est_1rm_kg": F.round("unrounded_1rm_kg", 6),
            "est_1rm_change_kg": F.round(change_from_previous("unrounded_1rm_kg"), 6),
            "total_reps_change": change_from_previous("total_reps"),
        }
    )


def exercise_sessions(sets: DataFrame) -> DataFrame:
    """Build the progression table, with one row per person, day and exercise."""
    return with_progression(exercise_totals(sets)).select(*schemas.EXERCISE_SESSIONS)
