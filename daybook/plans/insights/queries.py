"""Nutrition, wellbeing and population queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybook.analytics import meals, nutrition, population, wellbeing
from daybook.clock import RUN_AT
from daybook.plans.lineage import Lineage


def weekly_nutrition(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Compute each person's weekly adherence to their nutrition targets."""
    return nutrition.weekly_nutrition(Lineage(spark, data_dir, run_at).judged_days)


def frequent_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foods that account for at least 1% of a month's entries."""
    return nutrition.frequent_foods(Lineage(spark, data_dir).named_food)


def meal_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of foods that frequently occur in the same meal."""
    return meals.meal_combinations(Lineage(spark, data_dir).named_food)


def food_gut_effects(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Compare next-morning gut ratings for each food with the baseline of the people who ate it."""
    lineage = Lineage(spark, data_dir, run_at)
    return nutrition.food_gut_effects(lineage.wellbeing, lineage.named_food)


def next_day_by_status(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Summarize next-morning ratings by training and nutrition status."""
    return wellbeing.next_day_by_status(Lineage(spark, data_dir, run_at).daily_facts)


def outcome_correlations(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Correlate each person's food, training, steps and sleep with their next-morning ratings."""
    return wellbeing.outcome_correlations(Lineage(spark, data_dir, run_at).wellbeing)


def resting_hr_alerts(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Find days when resting heart rate spiked above the person's recent baseline."""
    return wellbeing.resting_hr_alerts(Lineage(spark, data_dir, run_at).daily_facts)


def logging_retention(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Compute logging retention by start-week cohort and weeks elapsed."""
    return population.logging_retention(
        Lineage(spark, data_dir).logged_days, run_at.date()
    )


def population_percentiles(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Compute monthly population percentiles for peer comparison."""
    return population.population_percentiles(Lineage(spark, data_dir, run_at).wellbeing)


def active_people_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of people sending each sample type by day, week and four-week window."""
    return population.active_people_estimate(Lineage(spark, data_dir).samples)
