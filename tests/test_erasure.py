"""Tests for erasing personal data from the warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook import schemas
from daybook.cli import main
from daybook.clock import RUN_AT
from daybook.sources.warehouse import ERASED_PEOPLE
from tests.support import frame, rows


def read_stored_person_ids(warehouse):
    files = (
        file
        for file in Path(warehouse.root).rglob("*.parquet")
        if ERASED_PEOPLE not in file.parts
    )
    tables = (
        table
        for table in map(pq.read_table, files)
        if "person_id" in table.column_names
    )
    return {
        person_id for table in tables for person_id in table["person_id"].to_pylist()
    }


@pytest.fixture
def versions(spark):
    return frame(
        spark,
        [{"person_id": person_id, "version_from": RUN_AT} for person_id in (1, 2)],
        schemas.PLAN_HISTORY,
    )


def test_versions_written_by_another_process_are_listed_but_not_deleted(
    warehouse, versions, tmp_path, capsys
):
    warehouse.table("plan_history").replace(versions)
    versions.filter("person_id = 2").write.parquet(str(tmp_path / "people"))
    assert (
        main(
            ["erase", "--output", warehouse.root, "--people", str(tmp_path / "people")]
        )
        == 1
    )
    assert capsys.readouterr().out.split() == [
        f"{warehouse.root}/plan_history/versions/00000001-full"
    ]
    assert (
        rows(warehouse.read("plan_history"), "person_id"),
        read_stored_person_ids(warehouse),
    ) == ([(1,)], {1, 2})
