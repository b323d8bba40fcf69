"""Input feeds: Parquet tables named ``<feed>.parquet`` in a single directory, read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.sources.folders import Folder

FEED_SCHEMAS = {
    "people": schemas.PEOPLE,
    "journal_notes": schemas.JOURNAL_NOTES,
    "note_changes": schemas.NOTE_CHANGES,
    "plan_loads": schemas.PLAN_LOADS,
    "goal_loads": schemas.GOAL_LOADS,
    "food_entries": schemas.FOOD_ENTRIES,
    "wearable_samples": schemas.WEARABLE_SAMPLES,
}

# Maps each setting to the feed that holds its snapshots from previous runs.
LOAD_FEEDS = {"plan": "plan_loads", "goals": "goal_loads"}

PARSE_PARTITIONS_KEY = "spark.daybook.parsePartitions"


class Feeds:
    """Reader for the feeds in an input directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir.rstrip("/")

    def has(self, feed: str) -> bool:
        """Return whether the feed exists."""
        return Folder(self.spark, self._path(feed)).exists()

    def read(self, feed: str) -> DataFrame:
        """Read a required feed."""
        return self.spark.read.schema(schemas.to_ddl(FEED_SCHEMAS[feed])).parquet(
            self._path(feed)
        )

    def read_optional(self, feed: str) -> DataFrame:
        """Read a feed, or return an empty DataFrame with its schema if the feed is missing."""
        return (
            self.read(feed)
            if self.has(feed)
            else schemas.create_empty_df(self.spark, FEED_SCHEMAS[feed])
        )

    def loads(self, setting: str) -> DataFrame:
        """Read ``plan`` or ``goals`` snapshots from previous runs. Empty on a new installation, which has no feed."""
        return self.read_optional(LOAD_FEEDS[setting])

    def _path(self, feed: str) -> str:
        return f"{self._data_dir}/{feed}.parquet"


def repartition_for_parsing(notes_df: DataFrame) -> DataFrame:
    """Repartition notes into ``spark.daybook.parsePartitions`` partitions, if configured.

    Parsing is far more expensive than reading, and each Parquet row group is read by a single task. The setting
    therefore only helps when the feed has fewer row groups than there are cores.
    """
    num_partitions = notes_df.sparkSession.conf.get(PARSE_PARTITIONS_KEY, None)
    return (
        notes_df.repartition(int(num_partitions), "person_id", "note_path")
        if num_partitions
        else notes_df
    )
