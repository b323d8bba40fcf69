"""Shared streaming utilities for reading file sources and starting checkpointed queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.schemas import Schema, to_ddl
from daybook.session import session_defaults
from daybook.sources.scratch import materialized
from daybook.sources.warehouse import Warehouse

# Deduplication state grows with the stream, so keep it on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Takes a micro-batch and a label that stays the same if the batch is replayed after a crash.
BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A directory tree of incoming Parquet files and its read options.

    With ``poll_every``, the stream runs until stopped; otherwise it processes the available files and terminates.
    """

    path: str
    files_per_batch: int | None = None
    poll_every: timedelta | None = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read incoming files as a streaming DataFrame with the given schema."""
        reader = spark.readStream.schema(to_ddl(schema)).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


def start(
    df: DataFrame,
    inbox: FileStreamSource,
    warehouse: Warehouse,
    name: str,
    write_batch: BatchWriter,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    The checkpoint is stored in the warehouse with the tables, so they are retained and restored together. Each batch
    is materialized exactly once, which commits the stream's state however often ``write_batch`` reads it. It is read
    back outside the stream's session, because that session disables adaptive execution and cannot split skewed joins.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(warehouse.spark, batch_df, "batch") as materialized_df:
            write_batch(materialized_df, f"{name}-{batch_id}")

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .foreachBatch(process_batch)
    )
    if inbox.poll_every:
        writer = writer.trigger(
            processingTime=f"{inbox.poll_every.total_seconds()} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    # The query copies the session configuration when it starts.
    with session_defaults(warehouse.spark, _ROCKSDB_STATE_STORE_CONF):
        return writer.start()
