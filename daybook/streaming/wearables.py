"""Streaming jobs for wearable samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from daybook import schemas
from daybook.operators import devices, watch
from daybook.skew import skew_join
from daybook.sources.warehouse import Warehouse
from daybook.streaming.runtime import FileStreamSource, start


def start_watch_daily(inbox: FileStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that upserts only updated days into ``live_watch_daily``. Unrounded totals are kept in state."""
    daily_df = watch.aggregate_daily_metrics(
        watch.device_samples(inbox.read(warehouse.spark, schemas.WEARABLE_SAMPLES))
    )
    return start(
        daily_df,
        inbox,
        warehouse,
        "watch_daily",
        warehouse.table("live_watch_daily").upsert,
    )


def start_sleep_sessions(
    inbox: FileStreamSource, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that updates ``live_sleep_sessions``. A new stage starts a session, extends one or merges two."""
    table = warehouse.table("live_sleep_sessions")

    def merge_batch(stages: DataFrame, label: str) -> None:
        cutoffs = stages.groupBy("person_id").agg(
            (F.min("session_start") - devices.SLEEP_GAP).alias("reach")
        )
        # Merging sums minutes and is not idempotent, so replayed batches must be skipped.
        if table.has_label(label) or not (
            months := table.partitions_of(cutoffs.selectExpr("date(reach) AS date"))
        ):
            return
        recent = table.read(
            cutoffs.select("person_id"), within=lambda month: month >= min(months)
        )
        affected = skew_join(recent, cutoffs, ["person_id"]).filter(
            "session_end > reach"
        )
        merged = devices.merge_sleep_sessions(
            affected.select(*stages.columns).union(stages)
        )
        table.revise(affected, merged.withColumn("date", to_date("session_end")), label)

    stages = devices.single_stage_sessions(
        inbox.read(warehouse.spark, schemas.WEARABLE_SAMPLES)
    )
    return start(stages, inbox, warehouse, "sleep_sessions", merge_batch)
