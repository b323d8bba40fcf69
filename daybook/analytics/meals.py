"""Frequent itemset mining for pairs and triples of foods eaten in the same meal.

Uses level-wise Apriori counting (Agrawal and Srikant, 1994): an itemset can only be frequent if all its subsets
are. Only frequent foods are combined, and at the default support there are at most 1,000 times as many of them
as foods in an average meal. This bounds the work per meal without capping the number of foods it can list.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    try_divide,
)

from daybook.skew import skew_join
from daybook.sources.scratch import materialize

_MEAL_KEY = ["person_id", "date", "meal"]


def meal_combinations(
    entries: DataFrame, min_meals: int = 3, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the food pairs and triples that meet the minimum support; ``food_3`` is an empty string for pairs."""
    meal_items = materialize(
        entries.filter("meal != ''").select(*_MEAL_KEY, "food").distinct(), "sittings"
    )
    total_meals = meal_items.select(_MEAL_KEY).distinct().count()
    min_support = max(min_meals, math.ceil(min_share * total_meals))

    suffixes = materialize(
        _build_item_suffixes(meal_items, min_support), "sitting-tails"
    )
    pairs = materialize(
        _find_frequent_extensions(suffixes, ["food_1"], "food_2", min_support),
        "food-pairs",
    )
    triples = _find_frequent_extensions(
        _build_pair_suffixes(suffixes, pairs),
        ["food_1", "food_2"],
        "food_3",
        min_support,
    )
    return triples.unionByName(pairs.withColumn("food_3", lit(""))).withColumn(
        "share", try_divide("sittings", lit(total_meals))
    )


def _build_item_suffixes(meal_items: DataFrame, min_support: int) -> DataFrame:
    """Count meals by frequent food and suffix (the meal's frequent foods that sort after it)."""
    frequent_items = (
        meal_items.groupBy("food")
        .count()
        .filter(col("count") >= min_support)
        .select("food")
    )
    sorted_items = sort_array(collect_list("food"))
    baskets = (
        skew_join(meal_items, frequent_items, ["food"])
        .groupBy(_MEAL_KEY)
        .agg(sorted_items.alias("tail"))
    )
    return (
        _explode_suffixes(baskets, "food_1")
        .groupBy("food_1", "tail")
        .agg(count("*").alias("sittings"))
    )


def _build_pair_suffixes(suffixes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each frequent pair in a meal with its suffix, pruned to foods that form a frequent pair with both."""
    extensions = pairs.groupBy(col("food_1").alias("food")).agg(
        collect_list("food_2").alias("partners")
    )

    def prune_suffixes(df: DataFrame, item_column: str) -> DataFrame:
        joined = skew_join(
            df, extensions.withColumnRenamed("food", item_column), [item_column]
        )
        return joined.withColumn(
            "tail", sort_array(array_intersect("tail", "partners"))
        ).drop("partners")

    return prune_suffixes(
        _explode_suffixes(prune_suffixes(suffixes, "food_1"), "food_2"), "food_2"
    )


def _explode_suffixes(df: DataFrame, item_column: str) -> DataFrame:
    """Explode all but the last item of ``tail`` into rows, replacing ``tail`` with the suffix after each item."""
    exploded = df.selectExpr(
        "*",
        f"posexplode(slice(tail, 1, greatest(size(tail) - 1, 0))) AS (position, {item_column})",
    )
    return exploded.withColumn(
        "tail", expr("slice(tail, position + 2, size(tail))")
    ).drop("position")


def _find_frequent_extensions(
    suffixes: DataFrame, prefix_columns: list[str], item_column: str, min_support: int
) -> DataFrame:
    candidates = suffixes.select(
        *prefix_columns, explode("tail").alias(item_column), "sittings"
    )
    return (
        candidates.groupBy(*prefix_columns, item_column)
        .agg(F.sum("sittings").alias("sittings"))
        .filter(col("sittings") >= min_support)
    )
