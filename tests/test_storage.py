"""Tests for stored tables, the output writer lease and scratch storage."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from daybook.sources.folders import Folder
from daybook.sources.lease import OutputBusyError, sole_writer
from daybook.sources.scratch import materialized, create_scratch_folder
from daybook.sources.tables import TableLayout, StoredTable
from tests.support import frame, rows

SCHEMA = {"id": "bigint", "value": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), TableLayout(SCHEMA, key=("id",), max_patches=3)
    )


@pytest.fixture
def records(spark):
    return lambda *data: frame(spark, data, SCHEMA)


def test_table_has_declared_schema_before_and_after_empty_write(table, records):
    assert not table.exists()
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.replace(records()) == 0
    assert table.exists()
    assert table.read().dtypes == list(SCHEMA.items())


def test_write_conforms_rows_to_declared_schema(spark, table):
    assert (
        table.replace(frame(spark, [("dropped", 7)], {"extra": "string", "id": "int"}))
        == 1
    )
    assert rows(table.read()) == [(7, None)]


def test_reads_have_snapshot_isolation(table, records):
    table.replace(records((1, "old")))
    snapshot_df = table.read()
    table.replace(records((2, "new")))
    assert (rows(snapshot_df), rows(table.read())) == ([(1, "old")], [(2, "new")])


def test_draft_is_not_visible_until_published(table, records):
    table.replace(records((1, "old")))
    draft = table.draft(records((1, "new")))
    assert rows(table.read()) == [(1, "old")]
    table.publish(draft)
    assert rows(table.read()) == [(1, "new")]


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_failed_write_leaves_table_readable_and_writable(spark, table, records, write):
    table.replace(records((1, "old")))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id", "if(id < 60, 'x', raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert rows(table.read()) == [(1, "old")]
    table.upsert(records((2, "next")))
    assert rows(table.read()) == [(1, "old"), (2, "next")]


def test_patches_insert_update_delete_and_reinsert_rows(table, records):
    table.upsert(records((1, "a"), (2, "b"), (3, "c"), (4, "d")))
    table.revise(table.read().filter("id < 4"), records((1, "a"), (2, None), (5, "e")))
    assert rows(table.read()) == [(1, "a"), (2, None), (4, "d"), (5, "e")]
    table.upsert(records((3, "back")), label="batch-1")
    assert rows(table.read(matching=records((2, ""), (3, "")).select("id"))) == [
        (2, None),
        (3, "back"),
    ]
    assert table.has_label("batch-1")
    assert not table.has_label("atch-1")


def test_revise_writes_only_changed_rows(spark, table, records):
    table.replace(records((1, "same"), (2, "old")))
    table.revise(table.read(), records((1, "same"), (2, "new")))
    assert rows(spark.read.parquet(f"{table.path}/versions/*-patch"), "id") == [(2,)]


def test_patches_are_compacted_into_one_version(table, records):
    for i in range(4):
        table.upsert(records((0, str(i)), (i + 1, "new")))
    assert not any(
        "patch" in Path(file).parent.name for file in table.read().inputFiles()
    )
    assert rows(table.read()) == [(0, "3"), *((i, "new") for i in range(1, 5))]
    version_paths = {str(path) for path in Path(table.path).glob("versions/0*")}
    assert {
        Path(path).name for path in version_paths - set(table.superseded_paths())
    } == {"00000005-fold"}


def test_compaction_rewrites_only_patched_partitions(spark, tmp_path, records):
    table = StoredTable(
        spark,
        str(tmp_path),
        TableLayout(SCHEMA, ("id",), partition="id div 10", max_patches=2),
    )
    table.replace(records((1, "untouched"), (11, "old"), (12, "stays"), (21, "goes")))
    unchanged_files = table.read(within="0".__eq__).inputFiles()
    table.upsert(records((11, "new"), (31, "added")))
    table.revise(table.read(within="2".__eq__), records())

    assert rows(table.read()) == [
        (1, "untouched"),
        (11, "new"),
        (12, "stays"),
        (31, "added"),
    ]
    assert [
        file for file in table.read().inputFiles() if "-fold/" not in file
    ] == unchanged_files
    assert table.partitions_of(records((5, ""), (35, ""))) == {"0", "3"}
    table.upsert(records((22, "later")))
    table.upsert(records((31, "again")))
    assert rows(table.read(within=lambda partition: partition >= "2")) == [
        (22, "later"),
        (31, "again"),
    ]


def test_append_is_idempotent_per_label_and_reads_need_no_join(
    spark, tmp_path, records
):
    table = StoredTable(spark, str(tmp_path), TableLayout(SCHEMA))
    for label in ("first", "second", "second"):
        table.append(records((1, "same")), label)
    assert rows(table.read()) == [(1, "same")] * 2
    assert "Join" not in table.read()._jdf.queryExecution().toString()


def test_publish_fails_after_lease_expires(warehouse, monkeypatch):
    table = warehouse.table("raw_food")
    with warehouse.exclusive(term=timedelta(seconds=1)):
        with monkeypatch.context() as patch:
            patch.setattr(warehouse.lease, "renew", lambda: None)
            time.sleep(1.3)
        time.sleep(0.5)
        with pytest.raises(OutputBusyError, match="lapsed"):
            table.replace(table.read())
    assert not table.exists()


def test_lease_is_exclusive_and_released_on_failure(spark, tmp_path):
    with pytest.raises(OutputBusyError), sole_writer(spark, str(tmp_path)), sole_writer(
        spark, str(tmp_path)
    ):
        pytest.fail("two writers at once")
    with sole_writer(spark, str(tmp_path)):
        pass


def test_orphaned_lease_expires_and_is_not_deleted(spark, tmp_path):
    heartbeat_file = tmp_path / "leases" / "run-killed" / "alive"
    heartbeat_file.parent.mkdir(parents=True)
    heartbeat_file.touch()
    with pytest.raises(OutputBusyError), sole_writer(spark, str(tmp_path)):
        pytest.fail("the lease was still fresh")
    os.utime(heartbeat_file, (0, time.time() - 3600))
    with sole_writer(spark, str(tmp_path)):
        assert heartbeat_file.exists()


def test_lease_is_renewed_during_long_run(spark, tmp_path):
    lease_duration = timedelta(seconds=2)
    with sole_writer(spark, str(tmp_path), lease_duration):
        time.sleep(2.5)
        with pytest.raises(OutputBusyError), sole_writer(
            spark, str(tmp_path), lease_duration
        ):
            pytest.fail("the lease was not renewed")


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.name in Folder(spark, checkpoint_dir).names()


def test_materialized_files_are_deleted_on_context_exit(spark, records):
    with materialized(spark, records((1, "a")), "test") as materialized_df:
        assert rows(materialized_df) == [(1, "a")]
        files = materialized_df.inputFiles()
    assert not any(Folder(spark, file).exists() for file in files)
