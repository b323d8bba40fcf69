"""Build the fact tables from the stored raw and history tables, gated by data quality checks.

Each fact table follows write-audit-publish: it is written as a draft, validated, and only then published.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from daybook import journal, schemas
from daybook.jobs.concurrency import for_each
from daybook.operators import (
    checks,
    days,
    expectations,
    facts,
    history,
    logbook,
    staging,
    timeline,
)
from daybook.skew import skew_join
from daybook.sources.scratch import materialized
from daybook.sources.tables import PendingWrite
from daybook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The upstream staging tables of each fact table.
FACT_INPUTS = {
    "daily_facts": staging.ALL_TABLES,
    "exercise_sessions": (staging.SETS,),
    "weekly_training": staging.ALL_TABLES,
}


class QualityGate(StrEnum):
    """The scope of updates blocked by an error in a staging table."""

    PERSON = "person"
    """Block the affected person's rows in downstream fact tables, retaining their last published rows."""

    TABLE = "table"
    """Block each downstream fact table entirely."""


class FailedChecksError(RuntimeError):
    """Raised when a table cannot be published because it fails its data quality checks."""


@dataclass(frozen=True)
class BuildResult:
    """A build's quality report rows and the names of the fact tables it published."""

    report: Sequence[Row]
    published: frozenset[str]

    @property
    def failed(self) -> bool:
        """Whether any check reported an error."""
        return any(check.status == checks.ERROR for check in self.report)

    def input_checks(self, fact_table: str, status: str) -> int:
        """Count the checks on a fact table's inputs that have the given status."""
        return sum(
            check.table_name in FACT_INPUTS[fact_table] and check.status == status
            for check in self.report
        )


class StoredInputs:
    """Staging tables derived from a warehouse's raw and history tables, optionally excluding some people."""

    def __init__(
        self, warehouse: Warehouse, excluded_people_df: DataFrame | None = None
    ):
        def read_table(name: str) -> DataFrame:
            df = warehouse.read(name)
            return (
                df
                if excluded_people_df is None
                else skew_join(df, excluded_people_df, ["person_id"], "left_anti")
            )

        self._food_days = read_table("raw_food")
        self._histories = {
            setting: read_table(f"{setting}_history") for setting in journal.SETTINGS
        }
        self.staged = {
            staging.CHECKINS: staging.stage_checkins(read_table("raw_checkins")),
            staging.HEALTH: staging.stage_health(read_table("raw_health")),
            staging.SETS: staging.stage_sets(read_table("raw_sets")),
            staging.WORKOUTS: staging.stage_workouts(read_table("raw_workouts")),
            staging.PLAN: staging.stage_plan(self._histories["plan"]),
            staging.GOALS: staging.stage_goals(self._histories["goals"]),
        }

    def set_totals(self) -> DataFrame:
        """Aggregate sets by person, day and exercise, as input to ``daily_facts`` and ``exercise_sessions``."""
        return days.aggregate_sets(self.staged[staging.SETS])

    def daily_facts(self, set_totals_df: DataFrame, today: date) -> DataFrame:
        """Build the daily fact table, evaluating each day against the stored plan and goal histories."""
        settings_df = timeline.settings_periods(
            *map(history.as_observations, self._histories.values())
        )
        entries_df = logbook.union_tables(
            {
                name: self.staged[name]
                for name in staging.NOTE_TABLES
                if name != staging.SETS
            }
        )
        logged_days_df = days.logged_days(entries_df, self._food_days, set_totals_df)
        return facts.daily_facts(logged_days_df, settings_df, today)

    def exercise_sessions(self, set_totals_df: DataFrame) -> DataFrame:
        """Build the exercise progression fact table."""
        return facts.exercise_sessions(set_totals_df)


def build(
    warehouse: Warehouse,
    today: date,
    gate: QualityGate,
    excluded_people_df: DataFrame | None = None,
) -> BuildResult:
    """Validate the inputs, rebuild the facts that pass the quality gate, and store the report and violations.

    The staging tables remain registered as temporary views; other sessions can use :mod:`daybook.jobs.catalog`.
    """
    inputs = StoredInputs(warehouse, excluded_people_df)
    for name, df in inputs.staged.items():
        df.createOrReplaceTempView(name)

    # Violations are sparse; without rebalancing, every scan task would write a tiny file.
    violations_df = expectations.find_violations(inputs.staged).hint("rebalance")
    with materialized(
        warehouse.spark, violations_df, "offences"
    ) as input_violations_df:
        drafts = _write_fact_drafts(
            warehouse,
            inputs,
            today,
            gate,
            input_violations_df.filter(col("severity") == checks.ERROR),
        )
        draft_violation_dfs = (
            expectations.find_violations({name: draft.rows})
            for name, draft in drafts.items()
        )
        warehouse.table("offences").replace(
            reduce(DataFrame.union, draft_violation_dfs, input_violations_df)
        )

    report = store_report(
        warehouse, warehouse.read("offences"), [*staging.ALL_TABLES, *drafts]
    )
    result = BuildResult(report, _publish_passing(warehouse, drafts, report))
    if result.failed:
        log.error("the build failed; the table offences lists what to fix")
    return result


def publish_checked(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Replace a fact table if the new rows pass its quality checks, and return the stored rows."""
    table = warehouse.table(name)
    draft = table.draft(df)
    if not expectations.find_violations({name: draft.rows}).isEmpty():
        raise FailedChecksError(
            f"{name} fails its checks; the rejected rows are in version {draft.version}"
        )
    table.publish(draft)
    return draft.rows


def store_report(
    warehouse: Warehouse, violations_df: DataFrame, table_names: Sequence[str]
) -> list[Row]:
    """Store the quality report for the given tables and return one row per check."""
    report = checks.report(
        violations_df, expectations.get_checks_for_tables(table_names)
    ).collect()
    warehouse.table("quality_report").replace(
        schemas.create_literal_df(warehouse.spark, report, schemas.QUALITY_REPORT)
    )
    for check in sorted(check for check in report if check.failures):
        level = logging.ERROR if check.status == checks.ERROR else logging.WARNING
        log.log(
            level,
            "%(table_name)s.%(column_name)s fails %(check_kind)s %(failures)d times",
            check.asDict(),
        )
    return report


def _write_fact_drafts(
    warehouse: Warehouse,
    inputs: StoredInputs,
    today: date,
    gate: QualityGate,
    errors_df: DataFrame,
) -> dict[str, PendingWrite]:
    """Write drafts of the fact tables that the quality gate does not block."""

    def get_input_errors(name: str) -> DataFrame:
        return errors_df.filter(col("table_name").isin(*FACT_INPUTS[name]))

    def write_draft(name: str) -> PendingWrite:
        table = warehouse.table(name)
        rebuilt_df = (
            inputs.daily_facts(set_totals_df, today)
            if name == "daily_facts"
            else inputs.exercise_sessions(set_totals_df)
        )
        return table.draft(
            _merge_with_published_rows(get_input_errors(name), rebuilt_df, table.read())
            if gate == QualityGate.PERSON
            else rebuilt_df
        )

    table_names = [
        name
        for name in ("daily_facts", "exercise_sessions")
        if gate != QualityGate.TABLE or get_input_errors(name).isEmpty()
    ]
    if not table_names:
        return {}
    with materialized(
        warehouse.spark, inputs.set_totals(), "set-totals"
    ) as set_totals_df:
        drafts = for_each(warehouse.spark, table_names, write_draft)
    # Derive the weekly table from the daily draft so that both block the same people and stay consistent.
    if "daily_facts" in drafts:
        weekly_df = facts.weekly_training(drafts["daily_facts"].rows)
        drafts["weekly_training"] = warehouse.table("weekly_training").draft(weekly_df)
    return drafts


def _merge_with_published_rows(
    errors_df: DataFrame, rebuilt_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Union rebuilt rows for people without errors with previously published rows for people with errors."""
    blocked_people_df = errors_df.select("person_id").distinct()
    retained_df = skew_join(published_df, blocked_people_df, ["person_id"], "left_semi")
    return skew_join(
        rebuilt_df, blocked_people_df, ["person_id"], "left_anti"
    ).unionByName(retained_df)


def _publish_passing(
    warehouse: Warehouse, drafts: Mapping[str, PendingWrite], report: Sequence[Row]
) -> frozenset[str]:
    """Publish the drafts that pass their quality checks and return their table names."""
    failed_tables = {
        check.table_name for check in report if check.status == checks.ERROR
    }
    if "daily_facts" in failed_tables:
        failed_tables.add("weekly_training")
    passing_tables = frozenset(drafts.keys() - failed_tables)
    for name in FACT_INPUTS:
        if name in passing_tables:
            warehouse.table(name).publish(drafts[name])
            log.info("published %d rows of %s", drafts[name].row_count, name)
        else:
            log.error("%s is blocked and keeps its earlier content", name)
    return passing_tables
