"""Expose a warehouse's staging and fact tables as SQL views in any session that can access it."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from daybook.jobs.build import FACT_INPUTS, StoredInputs
from daybook.operators import staging
from daybook.sources.warehouse import Warehouse

TABLE_NAMES = (*staging.ALL_TABLES, "food_import", *FACT_INPUTS)

_NUMBER_TYPES = ("int", "bigint", "double")


def load_published_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load the latest committed version of each table. Staging tables are typed views of the stored raw tables."""
    staging_tables = StoredInputs(warehouse).staged
    return {
        **staging_tables,
        **{
            name: staging.cast_bounds_to_string(staging_tables[name])
            for name in (staging.PLAN, staging.GOALS)
        },
        "food_import": warehouse.read("raw_food").drop("_loaded_at"),
        **{name: warehouse.read(name) for name in FACT_INPUTS},
    }


def register_views(warehouse: Warehouse) -> None:
    """Register the current version of each table as a temporary view in the warehouse's session."""
    for name, df in load_published_tables(warehouse).items():
        df.createOrReplaceTempView(name)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement, refreshing the views first so that long-running sessions read the latest data."""
    register_views(warehouse)
    return warehouse.spark.sql(statement)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its non-null row and person counts and its numeric range."""
    return reduce(
        DataFrame.union, (_profile_columns(name, df) for name, df in tables.items())
    )


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Profile all columns, pre-aggregating by person to get exact distinct person counts in a single pass."""
    person_agg_exprs = ["count(*) AS all_rows"]
    profile_exprs = []
    for index, (column, dtype) in enumerate(df.dtypes):
        numeric_expr = (
            f"double(`{column}`)" if dtype in _NUMBER_TYPES else "double(NULL)"
        )
        person_agg_exprs.append(f"count(`{column}`) AS n{index}")
        person_agg_exprs += [
            f"min({numeric_expr}) AS low{index}",
            f"max({numeric_expr}) AS high{index}",
        ]
        profile_exprs.append(
            f"""struct('{table_name}' AS table_name, '{column}' AS column_name, '{dtype}' AS column_type,
                coalesce(sum(all_rows), 0) AS row_count, coalesce(sum(n{index}), 0) AS filled_rows,
                count_if(n{index} > 0) AS people, min(low{index}) AS min_value, max(high{index}) AS max_value)"""
        )
    person_stats_df = df.groupBy("person_id").agg(*map(expr, person_agg_exprs))
    return person_stats_df.selectExpr(
        f"array({', '.join(profile_exprs)}) AS profiles"
    ).select(inline("profiles"))
