"""SparkSession configuration for Daybook jobs. The library also works with externally created sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Daily rows compress to a few bytes but are expensive to process, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs share parsing and aggregation stages. Compile each once, regardless of its position in the query plan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # AQE regenerates the full plan description on every re-plan, and the verbose format is slow for deep plans.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression is a third of the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed input bytes per shuffle partition. Parsed rows are several times larger.
_INPUT_BYTES_PER_PARTITION = 256 * 1024 * 1024


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("daybook").config(
        map={**SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_conf(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return config that scales the shuffle partition count to the input size. AQE coalesces small partitions."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_PARTITION
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
