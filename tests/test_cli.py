"""Tests for the CLI commands that support the daily run."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from daybook.cli import main
from tests.support import get_dataset_dir, make_note, rows, write_feeds

RUN_AT_ARGS = ("--run-at", "2026-03-03T06:00")


def test_end_to_end_run_writes_dashboards_to_journal_folders(warehouse, tmp_path):
    journal_dir = tmp_path / "journals" / "1"
    (journal_dir / "Workouts").mkdir(parents=True)
    (journal_dir / "Workouts" / "2026-03-02.md").write_text("- Squat:: 60x5")
    noon = datetime(2026, 3, 2, 12)
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        journal_notes=None,
        wearable_samples=[
            (1, 1, "watch", "steps", None, noon, noon, 8450.0, None, None, noon)
        ],
        note_changes=[(1, 1, "Workouts/2026-03-03.md", noon, "- Squat:: 70x5", noon)],
    )
    input_args = ("--input", feeds_dir)
    output_args = ("--output", warehouse.root)
    journal_args = ("--journals", str(journal_dir.parent))

    assert (
        main(
            [
                "export-watch",
                *input_args,
                *output_args,
                *journal_args,
                "--day",
                "2026-03-02",
            ]
        )
        == 0
    )
    assert main(["scan", *output_args, *journal_args]) == 0
    assert main(["sync", *input_args, *output_args]) == 0
    assert main(["run", *input_args, *output_args, *RUN_AT_ARGS, "--stored-notes"]) == 0
    assert (
        main(["dashboards", *input_args, *output_args, *journal_args, *RUN_AT_ARGS])
        == 0
    )

    assert rows(warehouse.read("daily_facts"), "weekday", "volume_kg", "steps") == [
        ("monday", 300, 8450),
        ("tuesday", 350, None),
    ]
    assert "| 2026-03-02 | – | extra | 300 |" in (
        journal_dir / "Dashboards/Days/2026-03.md"
    ).read_text(encoding="utf-8")


def test_exported_watch_note_is_loaded_by_next_run_and_queryable_by_table_name(
    spark, warehouse, tmp_path
):
    noon = datetime(2026, 3, 2, 12)
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        journal_notes=[
            make_note(
                "Health/2026-03-02.md", "- Run:: 30 min", saved_at=datetime(2030, 1, 1)
            )
        ],
        wearable_samples=[
            (1, 1, "watch", "steps", None, noon, noon, 5000.0, None, None, noon)
        ],
        people=None,
    )
    common_args = ("--input", feeds_dir, "--output", warehouse.root, *RUN_AT_ARGS)
    assert (
        main(["export-watch", *common_args])
        == main(["export-watch", *common_args])
        == 0
    )
    assert (
        main(["run", *common_args, "--stored-notes"]) == 0
    ), "without people, the food is skipped"

    statement = "SELECT d.steps, cardio_min FROM daily_facts d JOIN staged_health USING (person_id, date)"
    assert (
        main(
            [
                "sql",
                statement,
                "--output",
                warehouse.root,
                "--save",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [(5000, None)]


def test_query_uses_run_timestamp_and_does_not_overwrite_output(spark, tmp_path):
    command = [
        "query",
        "calendar_spine",
        "--input",
        get_dataset_dir("sf0.001"),
        *RUN_AT_ARGS,
        "--save",
        str(tmp_path / "spine"),
    ]
    assert main(command) == 0
    assert str(rows(spark.read.parquet(command[-1]), "date")[-1][0]) == "2026-03-03"
    assert main(command) == 1


@pytest.mark.parametrize(
    ("name", "feed", "table"),
    [
        ("food-budget", "food_entries", "live_food_budget"),
        ("note-alerts", "note_changes", "note_alerts"),
    ],
)
def test_stream_processes_available_data_and_terminates(
    spark, warehouse, tmp_path, name, feed, table
):
    spark.read.parquet(f"{get_dataset_dir('sf0.01')}/{feed}.parquet").write.parquet(
        str(tmp_path / "inbox")
    )
    options = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--input",
        get_dataset_dir("sf0.01"),
        "--output",
        warehouse.root,
    ]
    assert main(["stream", name, *options]) == 0
    assert not warehouse.read(table).isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        "run --input in --output out --run-at 2026-03-03T06:00+01:00",
        "stream food-budget --inbox in --output out",
        "query no_such_query --input in",
    ],
)
def test_rejects_invalid_arguments_before_running(command):
    with pytest.raises(SystemExit):
        main(command.split())
