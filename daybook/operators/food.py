"""Filter and aggregate food diary entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from daybook.functions.numbers import round_total
from daybook.functions.text import name_key
from daybook.schemas import NUTRIENTS
from daybook.skew import skew_join, deduplicate


def daily_food(entries: DataFrame, people: DataFrame) -> DataFrame:
    """Return entry counts and nutrient totals per person and day, from the date each account was linked."""
    return filter_since_linked(aggregate_daily_totals(entries), people)


def aggregate_daily_totals(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and aggregate them per person and entry date. Supports batch and streaming input."""
    dated_entries = entries.selectExpr(
        "entry_id", "person_id", "entry_date AS date", *NUTRIENTS
    ).filter("date IS NOT NULL")
    return (
        deduplicate(dated_entries, "entry_id")
        .groupBy("person_id", "date")
        .agg(
            count("*").alias("entries"),
            *(round_total(F.sum(name), 2).alias(name) for name in NUTRIENTS)
        )
    )


def filter_since_linked(df: DataFrame, people: DataFrame) -> DataFrame:
    """Keep rows whose ``date`` is on or after the person's ``food_since``."""
    # Avoid a semi-join: the optimizer would push it below the daily aggregation, where person_id can be skewed.
    joined = skew_join(df, people.select("person_id", "food_since"), ["person_id"])
    return joined.filter("date >= food_since").select(*df.columns)


def named_entries(entries: DataFrame, people: DataFrame) -> DataFrame:
    """Return entries that have a food name, from the date each account was linked.

    Normalises ``food`` and ``meal``. Does not deduplicate.
    """
    normalised = entries.select(
        "entry_id",
        "person_id",
        col("entry_date").alias("date"),
        name_key("meal").alias("meal"),
        name_key("food_name").alias("food"),
    )
    return filter_since_linked(normalised.filter("food != ''"), people)
