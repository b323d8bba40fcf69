"""Training analytics queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import (
    adherence,
    exercise_names,
    load,
    recovery,
    strength,
    strength_index,
)
from daybook.clock import RUN_AT
from daybook.operators import facts, history, timeline
from daybook.plans.lineage import Lineage


def personal_records(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Find sessions in which a person exceeded their previous best estimated one-rep max."""
    return strength.personal_records(
        Lineage(spark, data_dir).exercise_sessions, run_at.date()
    )


def strength_trends(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Compute each lift's rate of improvement and plateau duration."""
    return strength.strength_trends(
        Lineage(spark, data_dir).exercise_sessions, run_at.date()
    )


def recovery_between_sessions(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each lift's performance change with the rest, food, training and sleep since its previous session."""
    lineage = Lineage(spark, data_dir, run_at)
    return recovery.recovery_between_sessions(
        lineage.exercise_sessions, lineage.daily_facts, lineage.today
    )


def exercise_leaderboard(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Rank the ten strongest people for each common exercise and month."""
    return strength.exercise_leaderboard(Lineage(spark, data_dir).sets, run_at.date())


def exercise_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each exercise name to its canonical spelling."""
    return exercise_names.exercise_name_groups(Lineage(spark, data_dir).sets)


def lifter_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each person's strength on a common scale, regardless of which exercises they perform."""
    return strength_index.lifter_strength_index(Lineage(spark, data_dir).sets)


def adherence_streaks(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Find streaks of consecutive planned sessions completed without a skip."""
    return adherence.adherence_streaks(Lineage(spark, data_dir, run_at).planned_days)


def adherence_by_plan_version(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Compute adherence and volume for each version of a person's plan."""
    lineage = Lineage(spark, data_dir, run_at)
    versions = timeline.settings_periods(
        history.as_observations(lineage.plan_history), merge_equal=False
    )
    return adherence.adherence_by_plan_version(
        facts.build_training_status(lineage.wellbeing, versions, lineage.today)
    )


def rolling_training_load(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Compare each day's trailing one-week training load with its trailing four-week load."""
    return load.rolling_training_load(Lineage(spark, data_dir, run_at).wellbeing)


def fitness_fatigue(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Model fitness (slow decay) and fatigue (fast decay) from lifted volume."""
    return load.fitness_fatigue(Lineage(spark, data_dir, run_at).calendar)
