"""Scratch space on shared storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.folders import TemporaryFolder


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return TemporaryFolder(spark, _get_checkpoint_root(spark), f"daybook-{purpose}")


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics. Set
    ``partition_by`` to a low-cardinality string column to enable partition pruning on it.
    """
    return _write_and_read(
        rows.sparkSession,
        rows,
        create_scratch_folder(rows.sparkSession, purpose),
        partition_by,
    )


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, purpose: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the data back in ``spark`` and delete it when the block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield _write_and_read(spark, rows, folder, partition_by)
    finally:
        folder.remove()


def _write_and_read(
    spark: SparkSession,
    df: DataFrame,
    folder: TemporaryFolder,
    partition_by: str | None,
) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()
