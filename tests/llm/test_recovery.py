"""Test that operators return the same rows after executor loss makes their shuffle output unavailable."""

import pytest
from pyspark.sql import DataFrameWriter

from daybook.llm import queries
from tests.support import get_dataset_dir


def lose_shuffle_output(spark):
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.url_verdicts,
        queries.near_duplicate_classes,
        queries.stored_tokens,
        queries.repeated_passages,
        queries.benchmark_leaks,
    ],
)
def test_recovers_from_shuffle_loss_after_each_write_and_after_collect(
    spark, monkeypatch, query
):
    expected = sorted(map(repr, query(spark, get_dataset_dir("sf0.001")).collect()))
    original_write = DataFrameWriter.parquet

    def write_and_drop_shuffle_output(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        lose_shuffle_output(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_shuffle_output)
    result_df = query(spark, get_dataset_dir("sf0.001"))
    assert expected and sorted(map(repr, result_df.collect())) == expected
    lose_shuffle_output(spark)
    assert sorted(map(repr, result_df.collect())) == expected
