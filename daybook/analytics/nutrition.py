"""Nutrition analytics: intake against targets, frequent foods and next-morning gut ratings by food."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr

from daybook.functions.dates import month_start, week_start
from daybook.functions.numbers import zero_if_tiny
from daybook.operators.days import PERSON_DAY_KEY
from daybook.operators.expectations import null_if_out_of_range
from daybook.skew import skew_join, deduplicate

_HAS_TARGET_STATUS = "food_status IN ('under', 'on_target', 'over')"


def weekly_nutrition(days: DataFrame) -> DataFrame:
    """Count days by food status per person and week. Means exclude incomplete days, which would bias them low."""
    statuses = ("incomplete", "under", "on_target", "over")
    return days.groupBy("person_id", week_start("date").alias("week_start")).agg(
        count("*").alias("days"),
        count("kcal").alias("logged_days"),
        *(
            expr(f"count_if(food_status = '{status}') AS {status}_days")
            for status in statuses
        ),
        count_if("hit_protein").alias("protein_hit_days"),
        *(
            expr(f"avg(if({_HAS_TARGET_STATUS}, {name}, NULL)) AS mean_{name}")
            for name in ("kcal", "kcal_target", "protein_g")
        ),
    )


def frequent_foods(entries: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the foods that make up at least ``min_percent`` percent of a month's named entries.

    Deduplication already requires a shuffle, after which exact counts cost no more than a sketch.
    """
    deduplicated = deduplicate(
        entries.select("entry_id", month_start("date").alias("month_start"), "food"),
        "entry_id",
    )
    food_counts = deduplicated.groupBy("month_start", "food").agg(
        count("*").alias("entries")
    )
    monthly_totals = food_counts.groupBy("month_start").agg(
        F.sum("entries").alias("month_entries")
    )
    return skew_join(food_counts, monthly_totals, ["month_start"]).filter(
        100 * col("entries") >= min_percent * col("month_entries")
    )


def food_gut_effects(
    wellbeing: DataFrame, entries: DataFrame, min_days: int = 5
) -> DataFrame:
    """Compute each food's mean next-morning gut rating and its mean deviation from each person's own average."""
    rated_days = (
        wellbeing.select(
            *PERSON_DAY_KEY,
            null_if_out_of_range("next_gut", like="gut").alias("next_gut"),
        )
        .filter("next_gut IS NOT NULL")
        .withColumn(
            "shift",
            col("next_gut") - avg("next_gut").over(Window.partitionBy("person_id")),
        )
    )
    daily_foods = entries.select(*PERSON_DAY_KEY, "food").distinct()
    effects = (
        daily_foods.join(rated_days, PERSON_DAY_KEY)
        .groupBy("food")
        .agg(
            count("*").alias("days"),
            count_distinct("person_id").alias("people"),
            avg("next_gut").alias("mean_next_gut"),
            zero_if_tiny(avg("shift")).alias("mean_shift"),
        )
    )
    return effects.filter(col("days") >= min_days)
