"""Streaming job for food entries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from daybook import schemas
from daybook.operators import facts, food, timeline
from daybook.sources.warehouse import Warehouse
from daybook.streaming.runtime import FileStreamSource, start


def start_food_budget(
    inbox: FileStreamSource,
    warehouse: Warehouse,
    people: DataFrame,
    periods: DataFrame,
    until: date = date.max,
) -> StreamingQuery:
    """Start a stream that upserts each day's intake and remaining budget into ``live_food_budget``.

    ``periods`` comes from :func:`~daybook.operators.timeline.settings_periods`, so a back-dated entry is
    compared with the targets in effect on its date. Every batch reads it, so it should be a stored table.
    """
    table = warehouse.table("live_food_budget")

    def upsert_budget(totals: DataFrame, label: str) -> None:
        batch_periods = periods.join(
            totals.select("person_id").distinct(), "person_id", "left_semi"
        )
        table.upsert(
            food_budget(food.filter_since_linked(totals, people), batch_periods), label
        )

    entries = inbox.read(warehouse.spark, schemas.FOOD_ENTRIES).filter(
        col("entry_date") <= until
    )
    return start(
        food.aggregate_daily_totals(entries),
        inbox,
        warehouse,
        "food_budget",
        upsert_budget,
    )


def food_budget(daily_totals: DataFrame, periods: DataFrame) -> DataFrame:
    """Add targets, status, and remaining calories and protein to daily food totals."""
    return (
        timeline.with_settings(daily_totals, periods)
        .transform(facts.with_planned_session)
        .transform(facts.with_targets)
        .transform(facts.with_food_status)
        .withColumn("kcal_left", expr("round(kcal_target - kcal, 2)"))
        .withColumn("protein_left", expr("round(protein_target - protein_g, 2)"))
        .select(*schemas.FOOD_BUDGET)
    )
