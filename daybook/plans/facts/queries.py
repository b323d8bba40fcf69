"""Daily table queries. The three fact tables are validated and written to ``output`` or to scratch storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.clock import RUN_AT
from daybook.jobs.build import publish_checked
from daybook.journal import RATINGS
from daybook.operators import days, facts
from daybook.operators.days import PERSON_DAY_KEY, SOURCE_FLAGS
from daybook.operators.timeline import NEXT_RATINGS, exclude_people_with_duplicate_notes
from daybook.plans.lineage import Lineage
from daybook.schemas import NUTRIENTS
from daybook.sources.warehouse import Warehouse


def daily_facts(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Publish one row per person and calendar day with plan, targets, food, training, sleep and ratings."""
    return publish_checked(
        Warehouse.at(spark, output),
        "daily_facts",
        Lineage(spark, data_dir, run_at).daily_facts,
    )


def exercise_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per person, day and exercise with volume, top weight, one-rep max and progression."""
    sessions_df = Lineage(spark, data_dir).exercise_sessions
    return publish_checked(
        Warehouse.at(spark, output), "exercise_sessions", sessions_df
    )


def weekly_training(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Publish one row per person and week with planned sessions, completed sessions and volume."""
    weekly_df = facts.weekly_training(
        exclude_people_with_duplicate_notes(
            Lineage(spark, data_dir, run_at).planned_days
        )
    )
    return publish_checked(Warehouse.at(spark, output), "weekly_training", weekly_df)


def calendar_spine(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return a date spine from each person's first logged day to today, flagging the sources with data each day."""
    return Lineage(spark, data_dir, run_at).calendar.select(
        *PERSON_DAY_KEY, "weekday", *SOURCE_FLAGS.values()
    )


def daily_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the gym log into daily exercise counts, set counts and volume."""
    return days.daily_strength(Lineage(spark, data_dir).sets)


def daily_cardio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cardio minutes, distance and calories burned for each day with a watch workout."""
    return days.daily_cardio(Lineage(spark, data_dir).workouts)


def daily_plan_status(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each day's training status against the plan in effect on that date."""
    status_df = Lineage(spark, data_dir, run_at).planned_days
    return status_df.select(
        *PERSON_DAY_KEY,
        "weekday",
        "planned_session",
        "is_planned_training",
        "plan_status"
    )


def daily_nutrition_status(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each day's nutrition status against the targets in effect on that date."""
    status_df = Lineage(spark, data_dir, run_at).judged_days
    return status_df.select(
        *PERSON_DAY_KEY,
        "kcal_target",
        "protein_target",
        *NUTRIENTS,
        "food_status",
        "hit_protein"
    )


def daily_wellbeing(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return daily ratings, sleep and watch metrics, along with the next morning's ratings."""
    df = Lineage(spark, data_dir, run_at).wellbeing
    return df.select(
        *PERSON_DAY_KEY,
        *RATINGS,
        "sleep_h",
        "sleep_source",
        "resting_hr",
        "steps",
        *NEXT_RATINGS
    )
