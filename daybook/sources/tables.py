"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes partial writes to readers and loses the old data if the job
fails. Instead, every write goes to a new numbered folder and is then published with an empty marker file::

    versions/00000007-full/     full snapshot
    versions/00000008-patch/    only the rows inserted, updated or deleted since the previous version
    versions/00000031-fold/     compaction of the partitions affected by patches
    published/00000007-full@<label>

Files are immutable, so a DataFrame always reflects the version it was read from. A table supports one writer
at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, lit, struct

from daybook.schemas import Schema, conform, to_ddl, create_empty_df
from daybook.skew import skew_join
from daybook.sources.folders import Folder

_FULL, _PATCH, _FOLD = "full", "patch", "fold"
_PATCH_COLUMNS = {"_version": "bigint", "_deleted": "boolean"}
_PART = "part"


class TableLayout(NamedTuple):
    """A table's schema and storage layout.

    ``key`` is the primary key for row-level updates. ``partition`` is a SQL expression over the key that yields a
    bounded number of path-safe values. Each file is sorted by ``sort_by`` to enable data skipping on that column.
    """

    schema: Schema
    key: tuple[str, ...] = ()
    partition: str | None = None
    sort_by: str | None = None
    max_patches: int = 24


@dataclass(frozen=True)
class PendingWrite:
    """A staged version that has been written but is not yet visible to readers."""

    version: str
    rows: DataFrame
    row_count: int


class StoredTable:
    """A table with a declared schema that supports overwrites, appends and, if it has a key, row-level patches.

    The cost of a patch is proportional to the rows it changes. After ``max_patches`` patches, the affected
    partitions are compacted to keep reads cheap. A ``label`` identifies the micro-batch behind a write, so that a
    restarted job can tell which batches are already committed.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.schema = layout.schema
        self.key = list(layout.key)
        self._layout = layout
        self._versions = Folder(spark, f"{path}/versions")
        self._markers = Folder(spark, f"{path}/published")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._markers.names())

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been published."""
        return any(marker.endswith(f"@{label}") for marker in self._markers.names())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            value
            for (value,) in df.selectExpr(f"string({self._layout.partition})")
            .distinct()
            .collect()
        }

    def read(
        self,
        matching: DataFrame | None = None,
        within: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read the published rows, optionally semi-joined to the key columns in ``matching``.

        ``within`` is a predicate on partition values; partitions that fail it are pruned.
        """
        return (
            self._latest_rows(self._pieces(within), matching)
            .filter("_deleted IS NOT TRUE")
            .select(*self.schema)
        )

    def draft(self, df: DataFrame) -> PendingWrite:
        """Stage a full snapshot without publishing it, so that it can be validated first."""
        version = f"{self._next_number():08d}-{_FULL}"
        row_count = self._write(self._admitted(df), version)
        return PendingWrite(
            version, self._scan([version]).select(*self.schema), row_count
        )

    def publish(self, pending: PendingWrite, label: str = "") -> None:
        """Commit a staged snapshot as the table's current version."""
        self._publish(pending.version, label)

    def replace(self, df: DataFrame, label: str = "") -> int:
        """Overwrite the table and return the new row count."""
        pending = self.draft(df)
        self.publish(pending, label)
        return pending.row_count

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping the write if this label has already been published."""
        if not self.has_label(label):
            self._patch(df.withColumn("_deleted", lit(False)), label)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert rows, replacing existing rows with the same key. Keys must be unique in ``df``."""
        if not self.key:
            raise ValueError(f"{self.path} has no key")
        self._patch(df.withColumn("_deleted", lit(False)), label)

    def revise(self, old_df: DataFrame, new_df: DataFrame, label: str = "") -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the inserts, updates and deletes."""
        value_columns = [column for column in self.schema if column not in self.key]
        before = old_df.select(*self.key, struct(*value_columns).alias("before"))
        after = conform(new_df, self.schema).select(
            *self.key, struct(*value_columns).alias("after")
        )
        changes = before.join(after, self.key, "full").filter(
            "before IS DISTINCT FROM after"
        )
        self._patch(
            changes.selectExpr(*self.key, "after.*", "after IS NULL AS _deleted"), label
        )

    def superseded_paths(self) -> list[str]:
        """List obsolete folders, and markers older than the latest full snapshot, for a retention policy."""
        published = self._published()
        active_dirs = set(self._pieces())
        base_version = min(published, default="")
        unused = [name for name in self._versions.names() if name < base_version]
        unused += [
            subdir
            for version in published
            for subdir in self._pieces_of(version)
            if subdir not in active_dirs
        ]
        markers = [
            f"{self.path}/published/{name}"
            for name in self._markers.names()
            if name < base_version
        ]
        return [*map(self._folder, unused), *markers]

    def _patch(self, changes: DataFrame, label: str) -> None:
        if not self.exists():
            self.replace(changes.filter("NOT _deleted"), label)
            return
        version_number = self._next_number()
        patch_version = f"{version_number:08d}-{_PATCH}"
        compacted_version = f"{version_number + 1:08d}-{_FOLD}"
        self._write(
            self._admitted(changes).withColumn("_version", lit(version_number)),
            patch_version,
        )
        self._publish(patch_version, label)
        if (
            len(patches := _get_uncompacted_versions(self._published()))
            >= self._layout.max_patches
        ):
            partitions = {
                _parse_partition_value(subdir)
                for version in patches
                for subdir in self._pieces_of(version)
            }
            df = self._latest_rows(self._pieces(partitions.__contains__))
            # Retain tombstones for one compaction, so that an emptied partition still has a folder.
            self._write(
                df.filter("_deleted IS NOT TRUE OR _version IS NOT NULL").drop(
                    "_version"
                ),
                compacted_version,
            )
            self._publish(compacted_version, label)

    def _latest_rows(
        self, subdirs: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(subdirs)
        if matching is not None:
            df = skew_join(df, matching, matching.columns, "left_semi")
        if not self.key or not (
            patches := [subdir for subdir in subdirs if f"-{_PATCH}" in subdir]
        ):
            return df
        key_conditions = [f"stored.{column} = later.{column}" for column in self.key]
        is_superseded = " AND ".join(
            [*key_conditions, "coalesce(stored._version, 0) < later._version"]
        )
        return df.alias("stored").join(
            self._scan(patches).alias("later"), expr(is_superseded), "left_anti"
        )

    def _published(self) -> list[str]:
        """List the published versions from the latest full snapshot onwards."""
        published = [marker.partition("@")[0] for marker in self._markers.names()]
        latest_full = max(
            (version for version in published if version.endswith(_FULL)), default=""
        )
        return [version for version in published if version >= latest_full]

    def _pieces(self, within: Callable[[str], bool] | None = None) -> list[str]:
        """List the active folders: each partition's latest snapshot or compaction, plus uncompacted patches."""
        published = self._published()
        bases = (
            subdir
            for version in published
            if not version.endswith(_PATCH)
            for subdir in self._pieces_of(version)
        )
        patches = (
            subdir
            for version in _get_uncompacted_versions(published)
            for subdir in self._pieces_of(version)
        )
        subdirs = [
            *{_parse_partition_value(subdir): subdir for subdir in bases}.values(),
            *patches,
        ]
        return [
            subdir
            for subdir in subdirs
            if within is None or within(_parse_partition_value(subdir))
        ]

    def _pieces_of(self, version: str) -> list[str]:
        if not self._layout.partition:
            return [version]
        names = Folder(self.spark, self._folder(version)).names()
        return [f"{version}/{name}" for name in names if name.startswith(f"{_PART}=")]

    def _next_number(self) -> int:
        """Return the next version number, counting unpublished folders so that a failed write's is never reused."""
        return 1 + max(
            (int(version.partition("-")[0]) for version in self._versions.names()),
            default=0,
        )

    def _admitted(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, version: str) -> int:
        df = conform(
            df,
            (
                self.schema
                if version.endswith(_FULL)
                else {**self.schema, **_PATCH_COLUMNS}
            ),
        )
        partition_by, metrics = [], Observation()
        if self._layout.partition:
            df = df.withColumn(_PART, expr(self._layout.partition)).hint(
                "rebalance", _PART
            )
            partition_by = [_PART]
        if self._layout.sort_by:
            df = df.sortWithinPartitions(*partition_by, self._layout.sort_by)
        df.observe(metrics, count("*").alias("rows")).write.parquet(
            self._folder(version), partitionBy=partition_by
        )
        return metrics.get["rows"]

    def _publish(self, version: str, label: str) -> None:
        self._markers.touch(f"{version}@{label}")

    def _scan(self, subdirs: list[str]) -> DataFrame:
        schema = {**self.schema, **_PATCH_COLUMNS}
        if not subdirs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *map(self._folder, subdirs), recursiveFileLookup=True
        )

    def _folder(self, subdir: str) -> str:
        return f"{self.path}/versions/{subdir}"


def _parse_partition_value(subdir: str) -> str:
    return subdir.partition("=")[2]


def _get_uncompacted_versions(published: list[str]) -> list[str]:
    latest_base = max(
        (version for version in published if not version.endswith(_PATCH)), default=""
    )
    return [version for version in published if version > latest_base]
