"""Build a gap-filled calendar per person, with next-day ratings and the settings effective on each date.

Inputs are first reduced to at most one row per person and day, so the work per person is bounded by the
number of days regardless of how much they log. The calendar and the settings are both partitioned by person,
so joining them requires no additional shuffle.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    lead,
    row_number,
    struct,
)

from daybook.functions.dates import weekday_name
from daybook.functions.text import name_key
from daybook.journal import RATINGS, SETTINGS, WEEKDAYS
from daybook.operators import staging
from daybook.operators.days import PERSON_DAY_KEY, SOURCE_FLAGS
from daybook.operators.history import EARLIEST_DAY, LATEST_DAY

NEXT_RATINGS = tuple(f"next_{rating}" for rating in RATINGS)

# Column parsers for each setting.
_SETTING_PARSERS = {
    "plan": dict.fromkeys(WEEKDAYS, name_key),
    "goals": staging.GOAL_PARSERS,
}


def daily_window() -> WindowSpec:
    """Return a window partitioned by person and ordered by date."""
    return Window.partitionBy("person_id").orderBy("date")


def calendar(logged_days: DataFrame, today: date) -> DataFrame:
    """Return one row per day from each person's first logged day through ``today``.

    Gaps after a logged day are filled with rows that have false source flags and null measures.
    Adds ``weekday``, the next calendar day's ratings, and ``is_ambiguous``, which is true on all rows
    of a person who has duplicate notes for any date.
    """
    window = daily_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_with_next = logged_days.withColumns(
        {
            "is_ambiguous": F.max("has_rival_notes").over(unbounded_window),
            **{
                f"next_{column}": lead(column).over(window)
                for column in ("date", *RATINGS)
            },
        }
    )
    end_date = f"DATE '{today}'"
    days = days_with_next.filter(f"date <= {end_date}").selectExpr(
        "*",
        f"explode(sequence(0, datediff(least(next_date - 1, {end_date}), date))) AS step",
    )
    flags = SOURCE_FLAGS.values()
    measures = [
        column
        for column in logged_days.columns
        if column not in (*PERSON_DAY_KEY, *flags)
    ]
    is_next_day_logged = (
        f"datediff(next_date, date) = step + 1 AND next_date <= {end_date}"
    )
    return days.selectExpr(
        "person_id",
        "date + step AS date",
        "is_ambiguous",
        *(f"step = 0 AND {flag} AS {flag}" for flag in flags),
        *(f"if(step = 0, {measure}, NULL) AS {measure}" for measure in measures),
        *(
            f"if({is_next_day_logged}, {rating}, NULL) AS {rating}"
            for rating in NEXT_RATINGS
        ),
    ).withColumn("weekday", weekday_name("date"))


def exclude_people_with_duplicate_notes(days: DataFrame) -> DataFrame:
    """Exclude people with duplicate notes for any date, since the correct note cannot be determined."""
    return days.filter("NOT is_ambiguous")


def settings_periods(
    *observation_logs: DataFrame, merge_equal: bool = True
) -> DataFrame:
    """Return each person's ``plan`` and ``goals`` with their effective date ranges ``[valid_from, valid_to)``.

    Each log contains observations of the plan, the goals or both. A day's latest observation is effective from
    that day, and a person's first non-empty observation is backdated to cover earlier days. Duplicate and
    unchanged observations do not alter the effective settings, so raw loads and a stored history produce the
    same statuses. If ``merge_equal`` is false, every observed day starts a period, even if nothing changed.
    """
    packed = map(_pack_settings, observation_logs)
    observations = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), packed
    )
    setting_names = [name for name in SETTINGS if name in observations.columns]
    window = daily_window()

    # observed_at is the first field of each settings struct, so the running maximum is the latest observation.
    period_starts = _get_effective_observations(observations, setting_names).select(
        *PERSON_DAY_KEY,
        *(F.max(name).over(window).alias(name) for name in setting_names),
    )
    if merge_equal:
        raw_values = expr(
            f"array({', '.join(f'{name}.{column}' for name in setting_names for column in SETTINGS[name])})"
        )
        period_starts = period_starts.withColumn(
            "unchanged", raw_values.eqNullSafe(lag(raw_values).over(window))
        ).filter("NOT unchanged")
    return period_starts.select(
        "person_id",
        expr("date AS valid_from"),
        coalesce(lead("date").over(window), expr(f"DATE '{LATEST_DAY}'")).alias(
            "valid_to"
        ),
        *(_parse_setting(name).alias(name) for name in setting_names),
    )


def with_settings(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the settings effective on each day, if any, using a point-in-time join."""
    join_condition = expr(
        "person_id = owner AND valid_from <= date AND date < valid_to"
    )
    joined = days.join(
        periods.withColumnRenamed("person_id", "owner"), join_condition, "left"
    )
    return joined.drop("owner", "valid_from", "valid_to")


def _pack_settings(observations: DataFrame) -> DataFrame:
    available_settings = {
        name: columns
        for name, columns in SETTINGS.items()
        if set(columns) <= set(observations.columns)
    }
    structs = (
        f"struct(observed_at, {', '.join(columns)}) AS {name}"
        for name, columns in available_settings.items()
    )
    return observations.selectExpr("person_id", "observed_at", *structs)


def _get_effective_observations(
    observations: DataFrame, setting_names: list[str]
) -> DataFrame:
    """Return each setting's latest observation per day, plus its first non-empty one backdated to ``EARLIEST_DAY``."""
    earliest_date = f"DATE '{EARLIEST_DAY}'"
    recency = f"observed_at - TIMESTAMP_NTZ '{EARLIEST_DAY}'"

    def build_aggregates(name: str) -> list[Column]:
        first_non_null = (
            f"coalesce({', '.join(f'{name}.{column}' for column in SETTINGS[name])})"
        )
        first_observation = (
            f"min_by({name}, nvl2({first_non_null}, recency, NULL)) AS first_{name}"
        )
        return [
            expr(f"max_by({name}, nvl2({name}, recency, NULL)) AS {name}"),
            expr(first_observation),
        ]

    with_recency = observations.selectExpr(
        "person_id",
        *setting_names,
        f"{recency} AS recency",
        "date(observed_at) AS date",
    )
    days = with_recency.groupBy(PERSON_DAY_KEY).agg(
        *(agg for name in setting_names for agg in build_aggregates(name))
    )
    window = daily_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_observations = {
        f"first_{name}": first(f"first_{name}", ignorenulls=True).over(unbounded_window)
        for name in setting_names
    }
    daily_row = f"struct(date, {', '.join(setting_names)})"
    backdated_row = f"struct({earliest_date} AS date, {', '.join(f'first_{name} AS {name}' for name in setting_names)})"
    return days.withColumns(
        first_observations | {"place": row_number().over(window)}
    ).selectExpr(
        "person_id",
        f"inline(if(place = 1, array({backdated_row}, {daily_row}), array({daily_row})))",
    )


def _parse_setting(setting: str) -> Column:
    values = (
        parse(col(f"{setting}.{key}")).alias(key)
        for key, parse in _SETTING_PARSERS[setting].items()
    )
    return struct(f"{setting}.observed_at", *values)
