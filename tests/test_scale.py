"""Tests for the physical plan properties that determine scalability on a cluster."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from daybook.operators import watch
from daybook.plans.catalogue import discover_queries
from daybook.plans.forecasts import queries as forecasts
from daybook.plans.lineage import Lineage
from daybook.skew import skew_join
from daybook.sources.feeds import PARSE_PARTITIONS_KEY, Feeds, repartition_for_parsing
from tests.support import assert_same_rows, get_dataset_dir

QUERIES = discover_queries()

# These queries run Spark jobs before returning, so their final plan covers little of the work.
QUERIES_WITH_OUTPUT = {
    name
    for name, query in QUERIES.items()
    if "output" in inspect.signature(query).parameters
}
STAGED_QUERIES = QUERIES_WITH_OUTPUT | {
    "exercise_leaderboard",
    "exercise_name_groups",
    "lifter_strength_index",
    "meal_combinations",
    "habit_segments",
}
# Exclude the models, which write one row of scores, and the three scenarios that only repeat the daily run.
PERSISTING_QUERIES = {
    name for name in QUERIES_WITH_OUTPUT if not hasattr(forecasts, name)
} - {
    "daily_run_restart",
    "published_catalog",
    "gated_build",
}


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large inputs, with auto-broadcast disabled and a 16 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(
            writer._df._sc._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_operators(operator, plan):
    return len(re.findall(rf"(?m)^\(\d+\) {operator}", plan))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STAGED_QUERIES))
def test_query_plans_avoid_unscalable_operators(large, capsys, name):
    plan = get_query_plan(QUERIES[name](large, get_dataset_dir("sf0.001")), capsys)
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize("name", sorted(PERSISTING_QUERIES))
def test_intermediate_write_plans_avoid_unscalable_operators(
    large, written_plans, name
):
    QUERIES[name](large, get_dataset_dir("sf0.001"))
    assert written_plans
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|Broadcast|SinglePartition",
        "".join(written_plans),
    )


def test_daily_facts_scans_all_notes_once_and_pushes_down_settings_filter(
    large, capsys
):
    plan = get_query_plan(
        Lineage(large, get_dataset_dir("sf0.001")).daily_facts, capsys
    )
    assert plan.count("note_text:string>") == 2
    assert (
        "In(note_path, [Goals.md,Plan.md])" in plan
        and "ReadSchema: struct<person_id:bigint>" in plan
    )
    assert count_plan_operators("SortMergeJoin", plan) == 3
    assert count_plan_operators("Exchange", plan) <= 12


@pytest.mark.parametrize(
    "name", ["rolling_training_load", "outcome_correlations", "population_percentiles"]
)
def test_analyses_do_not_scan_unused_settings_feeds(large, capsys, name):
    assert "_loads" not in get_query_plan(
        QUERIES[name](large, get_dataset_dir("sf0.001")), capsys
    )


def test_watch_notes_collect_only_workouts(large, capsys):
    plan = get_query_plan(
        watch.render_notes(
            watch.device_samples(Lineage(large, get_dataset_dir("sf0.001")).samples)
        ),
        capsys,
    )
    assert "EqualTo(sample_type,workout)" in plan
    assert re.findall(r"Functions \[(\d+)\]: .*collect_", plan) == ["1", "1"]


def test_scans_use_predicate_pushdown_and_column_pruning(large, capsys):
    sets_plan = get_query_plan(
        QUERIES["staged_sets"](large, get_dataset_dir("sf0.001")), capsys
    )
    assert (
        "StringStartsWith(note_path,Workouts/)" in sets_plan
        and "saved_at" not in sets_plan
    )
    episodes_plan = get_query_plan(
        QUERIES["sleep_episodes"](large, get_dataset_dir("sf0.001")), capsys
    )
    assert (
        "EqualTo(sample_type,sleep)" in episodes_plan
        and "synced_at" not in episodes_plan
    )


def test_leaderboard_applies_group_limit_before_ranking_shuffle(spark, capsys):
    plan = get_query_plan(
        QUERIES["exercise_leaderboard"](spark, get_dataset_dir("sf0.001")), capsys
    )
    assert count_plan_operators("WindowGroupLimit", plan) == 2


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(large, capsys):
    key_expr = "if(id % 3 = 0, 0, id % 1000) AS key"
    skewed_df = large.range(300_000, numPartitions=16).selectExpr(
        key_expr, "xxhash64(id) AS x"
    )
    joined_df = skew_join(
        skewed_df, skewed_df.groupBy("key").agg(F.max("x").alias("top")), ["key"]
    )
    below_max_df = joined_df.groupBy("key").agg(count_if(col("x") < col("top")))
    assert sum(count for _, count in below_max_df.collect()) == 300_000 - 1000
    assert "skew=true" in get_query_plan(below_max_df, capsys)


def test_result_is_recomputed_after_shuffle_output_loss(spark):
    index_df = QUERIES["lifter_strength_index"](spark, get_dataset_dir("sf0.001"))
    expected = index_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(index_df.collect(), expected)
    assert spark._jsc.getPersistentRDDs().isEmpty()


def test_notes_are_repartitioned_for_parsing_only_when_configured(spark):
    session = spark.newSession()
    notes_df = Feeds(session, get_dataset_dir("sf0.001")).read("journal_notes")
    assert repartition_for_parsing(notes_df) is notes_df
    session.conf.set(PARSE_PARTITIONS_KEY, "5")
    assert repartition_for_parsing(notes_df).rdd.getNumPartitions() == 5
