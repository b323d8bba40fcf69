"""Refresh only the daily fact table, bypassing the raw tables and input quality gate of a full run."""

from datetime import datetime

from pyspark.sql import DataFrame

from daybook.jobs import snapshots
from daybook.jobs.build import publish_checked
from daybook.jobs.concurrency import for_each
from daybook.journal import DAYS, HEALTH, SETTINGS, WORKOUTS
from daybook.operators import days, extract, facts, food, history, logbook, timeline
from daybook.sources.feeds import Feeds, repartition_for_parsing
from daybook.sources.scratch import materialized
from daybook.sources.warehouse import Warehouse


def load_imported_food(feeds: Feeds) -> DataFrame:
    """Load food totals per person and day from the feeds, for use in a refresh."""
    return food.daily_food(
        feeds.read_optional("food_entries"), feeds.read_optional("people")
    )


def refresh_daily_facts(
    warehouse: Warehouse,
    feeds: Feeds,
    notes_df: DataFrame,
    run_at: datetime,
    daily_food_df: DataFrame | None = None,
) -> DataFrame:
    """Update the history tables from the given notes, then replace and return ``daily_facts``.

    This is a full rebuild, because a later run date adds days for everyone and notes of any age may change.
    Refreshes of the same feeds can reuse a materialized result of :func:`load_imported_food` as ``daily_food_df``.
    """
    with materialized(
        warehouse.spark, extract.current_settings(notes_df), "settings"
    ) as settings_df:
        for_each(
            warehouse.spark,
            SETTINGS,
            lambda name: snapshots.snapshot_setting(
                warehouse, feeds, name, settings_df, run_at
            ),
        )
    history_dfs = (
        history.as_observations(warehouse.read(f"{name}_history")) for name in SETTINGS
    )
    daily_food_df = (
        load_imported_food(feeds) if daily_food_df is None else daily_food_df
    )
    repartitioned_df = repartition_for_parsing(notes_df)
    # Only the gym log has to be grouped by exercise before it is grouped by day.
    sets_df = logbook.from_notes(repartitioned_df, [WORKOUTS])
    other_entries_df = logbook.from_notes(repartitioned_df, [DAYS, HEALTH])
    logged_days_df = days.logged_days(other_entries_df, daily_food_df, sets_df)
    daily_df = facts.daily_facts(
        logged_days_df, timeline.settings_periods(*history_dfs), run_at.date()
    )
    return publish_checked(warehouse, "daily_facts", daily_df)
