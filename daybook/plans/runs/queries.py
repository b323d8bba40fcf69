"""Queries that run the full pipeline, write to ``output`` or to scratch storage, and report on the stored tables."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from daybook.clock import RUN_AT
from daybook.functions.dates import timestamp_ntz_literal
from daybook.functions.text import first_matching_label
from daybook.jobs import build, catalog, notes, refresh
from daybook.jobs.daily import DailyRun
from daybook.journal import SETTINGS
from daybook.operators import checks, expectations, facts, logbook
from daybook.operators.days import PERSON_DAY_KEY
from daybook.plans.lineage import Lineage
from daybook.schemas import JOURNAL_NOTES, create_literal_df
from daybook.sources.feeds import Feeds
from daybook.sources.scratch import materialize, materialized
from daybook.sources.warehouse import Warehouse

_RUN_FEEDS = ("people", "journal_notes", "food_entries", "plan_loads", "goal_loads")

_BUILD_OUTCOMES_SCHEMA = {
    "build_number": "int",
    "fact_table": "string",
    "failed_checks": "bigint",
    "warned_checks": "bigint",
    "status": "string",
    "stored_rows": "bigint",
}

# The watch exports half an hour before the run.
_EXPORT_LEAD = timedelta(minutes=30)

# Tables included in the erasure report, keyed by the name of the query that produces them.
_ERASURE_TABLES = {
    "plan_snapshot": "plan_history",
    "goals_snapshot": "goals_history",
    **{name: name for name in build.FACT_INPUTS},
}
_ERASURE_REPORT_SCHEMA = {
    "table_name": "string",
    **dict.fromkeys(
        (
            "rows_before",
            "erased_rows",
            "erased_people",
            "rows_after",
            "rows_after_rerun",
        ),
        "bigint",
    ),
}


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Run the daily pipeline and summarize data quality and published output per person."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    DailyRun(feeds, warehouse, run_at).run()
    violations_df = warehouse.read("offences")
    tables_to_count = {
        "errors": violations_df.filter(col("severity") == checks.ERROR),
        "warnings": violations_df.filter(col("severity") == checks.WARN),
        **_published(warehouse),
    }
    volume_df = (
        warehouse.read("weekly_training")
        .groupBy("person_id")
        .agg(F.sum("volume_kg").alias("volume_kg"))
    )
    status = first_matching_label(
        {checks.ERROR: "errors > 0", checks.WARN: "warnings > 0"}, "pass"
    )
    return (
        _count_rows_per_person(feeds, tables_to_count)
        .join(volume_df, "person_id", "left")
        .select("person_id", status.alias("status"), *tables_to_count, "volume_kg")
    )


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Simulate recovery: stop between the plan and goals history steps, resume, rerun, and count the stored rows."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    DailyRun(feeds, warehouse, run_at).run(last_step="plan")
    DailyRun(feeds, warehouse, run_at).run()
    DailyRun(feeds, warehouse, run_at).run()
    versions = {}
    for setting in SETTINGS:
        history = warehouse.read(f"{setting}_history")
        versions |= {
            f"{setting}_versions": history,
            f"open_{setting}_versions": history.filter("version_to IS NULL"),
        }
    return _count_rows_per_person(feeds, versions | _published(warehouse))


def gated_build(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Build twice with the table-level quality gate: first excluding people with errors, then including everyone."""
    warehouse = Warehouse.at(spark, output)
    DailyRun(Feeds(spark, data_dir), warehouse, run_at).run(last_step="goals")
    errors = expectations.find_violations(build.StoredInputs(warehouse).staged).filter(
        col("severity") == checks.ERROR
    )
    people_with_errors_df = materialize(
        errors.select("person_id").distinct(), "offenders"
    )
    outcomes = []
    for build_number, excluded_people_df in enumerate(
        [people_with_errors_df, None], start=1
    ):
        result = build.build(
            warehouse, run_at.date(), build.QualityGate.TABLE, excluded_people_df
        )
        outcomes += [
            (
                build_number,
                table_name,
                result.input_checks(table_name, checks.ERROR),
                result.input_checks(table_name, checks.WARN),
                "published" if table_name in result.published else "blocked",
                warehouse.read(table_name).count(),
            )
            for table_name in build.FACT_INPUTS
        ]
    return create_literal_df(spark, outcomes, _BUILD_OUTCOMES_SCHEMA)


def published_catalog(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    output: str | None = None,
) -> DataFrame:
    """Run the daily pipeline, register only its output in a new session, and profile each table's columns."""
    warehouse = Warehouse.at(spark, output)
    DailyRun(Feeds(spark, data_dir), warehouse, run_at).run()
    session = spark.newSession()
    catalog.register_views(Warehouse(session, warehouse.root))
    return catalog.profile_tables(
        {name: session.table(name) for name in catalog.TABLE_NAMES}
    )


def _published(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "daily_rows": warehouse.read("daily_facts"),
        "session_rows": warehouse.read("exercise_sessions"),
        "weekly_rows": warehouse.read("weekly_training"),
    }


def _count_rows_per_person(feeds: Feeds, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table for every person who appears in any of the run's feeds."""
    person_dfs = (
        feeds.read_optional(feed).selectExpr("person_id", "NULL AS counted_as")
        for feed in _RUN_FEEDS
    )
    labelled_dfs = (
        df.selectExpr("person_id", f"'{name}' AS counted_as")
        for name, df in tables.items()
    )
    count_exprs = (
        expr(f"count_if(counted_as = '{name}') AS {name}") for name in tables
    )
    return (
        reduce(DataFrame.union, [*labelled_dfs, *person_dfs])
        .groupBy("person_id")
        .agg(*count_exprs)
    )
