"""Corpus table access and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)

# Both settings limit executor off-heap memory usage.
SMALL_BATCH_CONFIG = {
    # By default Spark sends Python up to 10,000 full texts per batch, and each side holds several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A vectored read loads all texts in a row group at once, into a buffer that the reader thread then retains.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def use_small_batches(spark: SparkSession) -> None:
    """Configure the session to process text in batches of a few megabytes, without overriding existing settings."""
    for key, value in SMALL_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet: ``documents``, ``labels``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast from any integer type to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized ``text``."""
    return docs.select(document_id(), sanitized_text())


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout split. False if its id is null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def broadcast_if_small(keys: DataFrame, max_rows: int = 4_000_000) -> DataFrame:
    """Add a broadcast hint to ``keys`` if it has at most ``max_rows`` rows.

    ``keys`` should be materialized and have only a few numeric columns. Spark's auto-broadcast threshold considers
    only the small side of a join. When the other side is the full corpus text, a much larger broadcast is still
    cheaper than a shuffle. Above ``max_rows``, the join falls back to a shuffle.
    """
    return broadcast(keys) if keys.count() <= max_rows else keys


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_rows`` documents, sampled by id hash.

    Null labels and documents with conflicting labels are ignored. The row limit allows the labels to be broadcast,
    which avoids shuffling the text.
    """
    non_null = labels.select(
        document_id(), col(label_col).cast("boolean").alias("label")
    ).dropna()
    label_ranges = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sample = (
        label_ranges.filter("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return select_texts(docs).join(broadcast(sample.drop("highest")), "doc_id")
