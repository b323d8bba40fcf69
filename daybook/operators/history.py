"""Version history (slowly changing dimension, type 2) of per-person settings.

An *observation* is a snapshot from one run: ``person_id``, ``observed_at`` and the tracked columns. A *version*
is valid from ``version_from`` up to ``version_to``, which is null while it is open. Values are compared as
exact strings with null-safe equality.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    nullif,
    struct,
    to_date,
)

from daybook.functions.dates import (
    epoch_micros,
    duration_to_micros,
    time_bucket_start,
    timestamp_ntz_literal,
)

# Sentinel dates for validity ranges with no lower or upper bound.
EARLIEST_DAY = "1900-01-01"
LATEST_DAY = "9999-12-31"


def get_prior_observations(loads: DataFrame, run_at: datetime) -> DataFrame:
    """Return the rows loaded before ``run_at`` as observations."""
    return loads.filter(
        col("loaded_at") < timestamp_ntz_literal(run_at)
    ).withColumnRenamed("loaded_at", "observed_at")


def get_current_observations(settings: DataFrame, run_at: datetime) -> DataFrame:
    """Return the current settings as observations at ``run_at``."""
    return settings.withColumn("observed_at", timestamp_ntz_literal(run_at))


def as_observations(history: DataFrame) -> DataFrame:
    """Return the observation that opened each version. Replaying them rebuilds the same history."""
    return history.drop("version_to").withColumnRenamed("version_from", "observed_at")


def build_history(
    observations: DataFrame,
    columns: Sequence[str],
    period: timedelta = timedelta(days=1),
) -> DataFrame:
    """Build the SCD type 2 history from observations, which may be duplicated or out of order.

    To avoid sorting all of a person's observations in one task, versions are first built within each ``period``.
    Only a period's first and last versions can depend on adjacent periods, so only those are merged per person.
    """
    deduplicated = observations.select("person_id", "observed_at", *columns).distinct()
    bucketed = deduplicated.select(
        "person_id",
        col("observed_at").alias("version_from"),
        time_bucket_start(
            epoch_micros("observed_at"), duration_to_micros(period)
        ).alias("period"),
        struct(*columns).alias("state"),
    )
    return _merge_period_versions(_build_period_versions(bucketed)).select(
        "person_id", "version_from", "version_to", "state.*"
    )


def get_changed_versions(
    history: DataFrame, settings: DataFrame, columns: Sequence[str], run_at: datetime
) -> DataFrame:
    """Return the versions closed or opened by applying ``settings`` at ``run_at``.

    People whose settings are unchanged, or who are absent from ``settings``, produce no rows.
    """
    stored = history.filter("version_to IS NULL").select(
        "person_id", "version_from", struct(*columns).alias("stored")
    )
    current = get_current_observations(settings, run_at).select(
        "person_id", "observed_at", struct(*columns).alias("seen")
    )
    changed = current.join(stored, "person_id", "left").filter(
        "seen IS DISTINCT FROM stored"
    )
    versions = changed.selectExpr(
        "person_id",
        "stack(2, version_from, observed_at, stored, observed_at, NULL, seen) AS (version_from, version_to, state)",
    )
    valid_versions = versions.filter("version_to IS NULL OR version_from < version_to")
    return valid_versions.select("person_id", "version_from", "version_to", "state.*")


def drop_empty_versions(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop versions in which the note was missing or blank, without filling the resulting gaps."""
    return history.filter(coalesce(*columns).isNotNull())


def build_validity_ranges(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-empty versions with their effective date range ``[valid_from, valid_to)``.

    Each person's earliest version is backdated so that it also applies to days logged before it.
    """
    start = col("version_from")
    # Only a day's first version can be the earliest; the others each get their own partition in the second window.
    later_version_start = nullif(
        start, F.min(start).over(Window.partitionBy("person_id", to_date(start)))
    )
    is_earliest = isnull("later") & (
        start == F.min(start).over(Window.partitionBy("person_id", "later"))
    )
    versions = drop_empty_versions(history, columns).withColumn(
        "later", later_version_start
    )
    return versions.withColumn("is_earliest", is_earliest).selectExpr(
        *history.columns,
        f"if(is_earliest, DATE '{EARLIEST_DAY}', date(version_from)) AS valid_from",
        f"coalesce(date(version_to), DATE '{LATEST_DAY}') AS valid_to",
    )


def _build_period_versions(bucketed: DataFrame) -> DataFrame:
    """Build versions independently within each period, leaving the period's last version open."""
    period_window = Window.partitionBy("person_id", "period").orderBy("version_from")
    changes = bucketed.withColumn("before", lag("state").over(period_window)).filter(
        "state IS DISTINCT FROM before"
    )
    return changes.select(
        "person_id",
        "version_from",
        lead("version_from").over(period_window).alias("version_to"),
        "state",
        isnull("before").alias("opens_period"),
    )


def _merge_period_versions(versions: DataFrame) -> DataFrame:
    """Merge consecutive equal versions across period boundaries and close open versions at the next change."""
    # Interior versions are already final, so key each by its own start to give it a separate window partition.
    interior_key = expr("if(opens_period OR version_to IS NULL, NULL, version_from)")
    boundary_window = Window.partitionBy("person_id", "inner").orderBy("version_from")
    flagged = versions.withColumn("inner", interior_key).withColumn(
        "continues",
        col("opens_period")
        & col("state").eqNullSafe(lag("state").over(boundary_window)),
    )
    next_change = lead(expr("if(continues, version_to, version_from)")).over(
        boundary_window
    )
    return (
        flagged.filter("NOT continues OR version_to IS NOT NULL")
        .withColumn("version_to", coalesce("version_to", next_change))
        .filter("NOT continues")
    )
