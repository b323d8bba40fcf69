"""Maintain the plan and goal history tables, the only tables that cannot be rebuilt from the journals."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.journal import SETTINGS
from daybook.operators import history
from daybook.sources.feeds import Feeds
from daybook.sources.warehouse import Warehouse


class StaleRunError(ValueError):
    """Raised when the run timestamp is earlier than a stored run or version."""


def snapshot_setting(
    warehouse: Warehouse,
    feeds: Feeds,
    setting: str,
    current_df: DataFrame,
    run_at: datetime,
) -> None:
    """Merge the current plan or goals into the history table, upserting only changed versions.

    The first snapshot backfills the history from any earlier loads in the feeds.
    """
    table = warehouse.table(f"{setting}_history")
    columns = SETTINGS[setting]
    if table.exists():
        check_run_not_stale(warehouse, setting, run_at)
    else:
        table.replace(
            history.build_history(
                history.get_prior_observations(feeds.loads(setting), run_at), columns
            )
        )
    table.upsert(
        history.get_changed_versions(table.read(), current_df, columns, run_at)
    )


def check_run_not_stale(warehouse: Warehouse, setting: str, run_at: datetime) -> None:
    """Raise :class:`StaleRunError` if the history table has a version that starts after ``run_at``."""
    latest_version_from = (
        warehouse.read(f"{setting}_history").agg(F.max("version_from")).first()[0]
    )
    if latest_version_from is not None and latest_version_from > run_at:
        raise StaleRunError(
            f"the run time {run_at} is older than the newest {setting} version, from {latest_version_from}"
        )
