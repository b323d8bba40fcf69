"""Streaming jobs for plan and goal loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from daybook.journal import SETTINGS
from daybook.operators import history
from daybook.skew import skew_join
from daybook.sources.feeds import FEED_SCHEMAS, LOAD_FEEDS
from daybook.sources.warehouse import Warehouse
from daybook.streaming.runtime import FileStreamSource, start


def start_history(
    setting: str, inbox: FileStreamSource, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that maintains the SCD Type 2 history of the ``plan`` or ``goals`` setting.

    A person's history is rebuilt only from their earliest new load onwards. The loads are also stored, because one
    that originally changed nothing starts a new version if a different, late-arriving load precedes it.
    """
    loads = warehouse.table(f"live_{setting}_loads")
    versions = warehouse.table(f"live_{setting}_history")

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        dated_loads = batch_df.withColumn("date", to_date("loaded_at"))
        if not (months := loads.partitions_of(dated_loads)):
            return
        loads.upsert(dated_loads.distinct(), label)
        cutoffs = batch_df.groupBy("person_id").agg(F.min("loaded_at").alias("since"))
        people = cutoffs.select("person_id")
        existing = versions.read(
            people, within=versions.partitions_of(batch_df).__contains__
        )
        affected = skew_join(existing, cutoffs, ["person_id"]).filter(
            "nvl(version_to >= since, true)"
        )
        prior_observations = history.as_observations(
            affected.filter("version_from < since")
        )
        recent_loads = loads.read(
            people, within=lambda month: month >= min(months)
        ).drop("date")
        loads_to_replay = skew_join(recent_loads, cutoffs, ["person_id"]).filter(
            "loaded_at >= since"
        )
        observations = prior_observations.unionByName(
            loads_to_replay.withColumnRenamed("loaded_at", "observed_at")
        )
        versions.revise(
            affected, history.build_history(observations, SETTINGS[setting]), label
        )

    load_stream = inbox.read(warehouse.spark, FEED_SCHEMAS[LOAD_FEEDS[setting]])
    return start(load_stream, inbox, warehouse, f"{setting}_history", merge_batch)
