"""The catalogue of stored tables under one output folder."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daybook import journal, schemas
from daybook.skew import skew_join
from daybook.sources.folders import OwnedFolder
from daybook.sources.lease import LEASE_DURATION, Lease, sole_writer
from daybook.sources.scratch import create_scratch_folder
from daybook.sources.tables import TableLayout, StoredTable

ERASED_PEOPLE = "erased_people"

# Limit the ids in an IN filter, because the list is sent to every task as part of the plan.
_MAX_LISTED_IDS = 10_000

_PERSON_DAY_KEY = ("person_id", "date")
_FILE_KEY = ("person_id", "note_path")
_VERSION_KEY = ("person_id", "version_from")

# Partition expressions. Out-of-range dates are clamped to bound the partition count and keep names sorting by time.
_MONTH_PARTITION_TEMPLATE = "date_format(least(greatest(date({}), DATE '2000-01-01'), DATE '2099-12-31'), 'yyyy-MM')"
_MONTH_PARTITION = _MONTH_PARTITION_TEMPLATE.format("date")
_PERSON_BUCKET = "pmod(xxhash64(person_id), 16)"
_DATED_PREFIX = f"^({'|'.join(journal.DATED_FOLDERS)})/20[0-9][0-9]-[01][0-9]"
_FOLDER_MONTH_PARTITION = f"""coalesce(
    replace(regexp_substr(note_path, '{_DATED_PREFIX}'), '/', '-'),
    if(startswith(note_path, '{journal.DASHBOARDS}/'), '{journal.DASHBOARDS}', 'other'))"""

TABLE_LAYOUTS = {
    "journal_notes": TableLayout(
        schemas.STORED_NOTES, _FILE_KEY, _FOLDER_MONTH_PARTITION, "note_path"
    ),
    "dated_notes": TableLayout(schemas.DATED_NOTES),
    "watch_notes": TableLayout(
        schemas.WATCH_NOTES, _PERSON_DAY_KEY, _MONTH_PARTITION, "date"
    ),
    "set_aside_notes": TableLayout(schemas.QUARANTINED_NOTES),
    "set_aside_food": TableLayout(schemas.QUARANTINED_FOOD),
    "raw_checkins": TableLayout(schemas.RAW_CHECKINS),
    "raw_health": TableLayout(schemas.RAW_HEALTH),
    "raw_sets": TableLayout(schemas.RAW_SETS),
    "raw_workouts": TableLayout(schemas.RAW_WORKOUTS),
    "raw_plan": TableLayout(schemas.RAW_PLAN),
    "raw_goals": TableLayout(schemas.RAW_GOALS),
    "raw_food": TableLayout(schemas.RAW_FOOD),
    "plan_history": TableLayout(schemas.PLAN_HISTORY, _VERSION_KEY),
    "goals_history": TableLayout(schemas.GOALS_HISTORY, _VERSION_KEY),
    "daily_facts": TableLayout(schemas.DAILY_FACTS),
    "exercise_sessions": TableLayout(schemas.EXERCISE_SESSIONS),
    "weekly_training": TableLayout(schemas.WEEKLY_TRAINING),
    "offences": TableLayout(schemas.VIOLATIONS),
    "quality_report": TableLayout(schemas.QUALITY_REPORT),
    "model_scores": TableLayout(schemas.MODEL_SCORES, ("model",)),
    "live_watch_daily": TableLayout(
        schemas.WATCH_DAILY, _PERSON_DAY_KEY, _MONTH_PARTITION
    ),
    "live_sleep_sessions": TableLayout(
        schemas.LIVE_SLEEP_SESSIONS,
        (*_PERSON_DAY_KEY, "session_start"),
        _MONTH_PARTITION,
        "date",
    ),
    "live_food_budget": TableLayout(
        schemas.FOOD_BUDGET, _PERSON_DAY_KEY, _MONTH_PARTITION
    ),
    "live_plan_loads": TableLayout(
        schemas.LIVE_PLAN_LOADS,
        (*_PERSON_DAY_KEY, "loaded_at"),
        _MONTH_PARTITION,
        "date",
    ),
    "live_plan_history": TableLayout(
        schemas.PLAN_HISTORY, _VERSION_KEY, _PERSON_BUCKET
    ),
    "live_goals_loads": TableLayout(
        schemas.LIVE_GOAL_LOADS,
        (*_PERSON_DAY_KEY, "loaded_at"),
        _MONTH_PARTITION,
        "date",
    ),
    "live_goals_history": TableLayout(
        schemas.GOALS_HISTORY, _VERSION_KEY, _PERSON_BUCKET
    ),
    "live_exercise_sessions": TableLayout(
        schemas.LIVE_EXERCISE_SESSIONS, (*_PERSON_DAY_KEY, "exercise"), _PERSON_BUCKET
    ),
    "note_alerts": TableLayout(
        schemas.NOTE_ALERTS, partition=_MONTH_PARTITION_TEMPLATE.format("saved_at")
    ),
    ERASED_PEOPLE: TableLayout({"person_id": "bigint"}, ("person_id",)),
}


class Warehouse:
    """The tables that the jobs store under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lease: Lease | None = None
        self.own_folders: dict[str, OwnedFolder] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, or create an empty one in scratch space if no root is given."""
        return cls(spark, root or create_scratch_folder(spark, "warehouse").path)

    def table(self, name: str) -> "WarehouseTable":
        """Return the named table from the catalogue."""
        return WarehouseTable(self, name)

    def read(self, name: str) -> DataFrame:
        """Read a table's published rows, or return an empty DataFrame if it has not been written yet."""
        return self.table(name).read()

    def holds_erased_people(self, names: Collection[str]) -> dict[str, bool]:
        """Return, per table, whether a published file contains rows of erased people, including superseded rows.

        All tables are scanned in one pass, reading only ``person_id``.
        """
        if not (existing := [name for name in names if self.table(name).exists()]):
            return dict.fromkeys(names, False)
        erased = self.read(ERASED_PEOPLE)
        id_dfs = (
            self.table(name).stored_ids().selectExpr(f"'{name}' AS name", "person_id")
            for name in existing
        )
        stored_ids = _prefilter_by_people(
            erased, reduce(DataFrame.union, id_dfs)
        ).distinct()
        matches = {
            name
            for (name,) in skew_join(stored_ids, erased, ["person_id"])
            .select("name")
            .distinct()
            .collect()
        }
        return {name: name in matches for name in names}

    @contextmanager
    def exclusive(self, term: timedelta = LEASE_DURATION) -> Iterator[None]:
        """Hold the write lease for the duration of the block. Publishing fails once the lease has expired."""
        with sole_writer(self.spark, self.root, term) as self.lease:
            try:
                yield
            finally:
                self.lease = None


class WarehouseTable(StoredTable):
    """A table that enforces its warehouse's lease and filters erased people out of every job's writes."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(
            warehouse.spark, f"{warehouse.root}/{name}", TABLE_LAYOUTS[name]
        )
        self._warehouse = warehouse
        self._is_personal = "person_id" in self.schema and name != ERASED_PEOPLE

    def stored_ids(self) -> DataFrame:
        """Return the ``person_id`` of every row in the published files, including rows superseded by a patch."""
        return self._scan(self._published()).select("person_id")

    def discard_earlier_versions(self) -> list[str]:
        """Delete unused versions written by this warehouse instance and return the paths of the other unused ones."""
        unused_paths = map(
            self._folder, sorted(set(self._versions.names()) - set(self._published()))
        )
        folders = {
            path: self._warehouse.own_folders.pop(path, None) for path in unused_paths
        }
        for folder in filter(None, folders.values()):
            folder.remove()
        return [path for path, folder in folders.items() if folder is None]

    def _admitted(self, df: DataFrame) -> DataFrame:
        if (
            self._is_personal
            and (erased := self._warehouse.table(ERASED_PEOPLE)).exists()
        ):
            return skew_join(
                df, erased.read(), ["person_id"], "left_anti", nulls_match=False
            )
        return df

    def _write(self, df: DataFrame, version: str) -> int:
        self._warehouse.own_folders[self._folder(version)] = OwnedFolder(
            self.spark, self._folder(version)
        )
        return super()._write(df, version)

    def _publish(self, version: str, label: str) -> None:
        if self._warehouse.lease:
            self._warehouse.lease.verify()
        super()._publish(version, label)


def _prefilter_by_people(people: DataFrame, df: DataFrame) -> DataFrame:
    """Return a superset of these people's rows. With few enough ids, an IN filter lets Parquet skip row groups."""
    ids = [str(person_id) for (person_id,) in people.dropna().take(_MAX_LISTED_IDS + 1)]
    return (
        df.filter(f"person_id IN ({', '.join(ids)})")
        if 0 < len(ids) <= _MAX_LISTED_IDS
        else df
    )
