"""End-to-end tests for the daily run, invoked through the CLI."""

from datetime import date, datetime
from pathlib import Path

import pytest

from daybook.cli import main
from daybook.operators import facts
from daybook.sources.tables import StoredTable
from tests.support import make_front_matter, make_note, rows, write_feeds

MONDAY = datetime(2026, 3, 2, 6)
TUESDAY = datetime(2026, 3, 3, 6)


def journals(weight=60, invalid_notes=()):
    """Build notes for three people who squat on Monday. Each has an unparseable set, which only causes a warning."""
    notes = [
        make_note(path, text, person_id)
        for person_id in (1, 2, 3)
        for path, text in {
            "Workouts/2026-03-02.md": f"- Squat:: {weight}x5, oops",
            "Plan.md": make_front_matter(monday=f"legs {weight}"),
        }.items()
    ]
    return [*notes, *invalid_notes]


INVALID_NOTES = [
    make_note("Days/2026-03-02.md", make_front_matter(mood=7), 2),
    make_note("Workouts/2026-03-03.md", "- Squat:: 900x5", 3),
]


@pytest.fixture
def run(warehouse, tmp_path):
    """Provide a function that writes the given feeds, runs the pipeline and returns the exit code."""

    def run_pipeline(run_at, *options, **feeds):
        feeds_dir = write_feeds(
            tmp_path / f"feeds-{len(list(tmp_path.iterdir()))}", **feeds
        )
        return main(
            [
                "run",
                "--input",
                feeds_dir,
                "--output",
                warehouse.root,
                "--run-at",
                run_at.isoformat(),
                *options,
            ]
        )

    return run_pipeline


def get_file_mtimes(warehouse):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(warehouse.root).rglob("*")
        if file.is_file()
    }


def read_monday_volumes(warehouse, table):
    return dict(
        rows(
            warehouse.read(table).filter("volume_kg IS NOT NULL"),
            "person_id",
            "volume_kg",
        )
    )


def test_person_with_errors_retains_last_published_rows(warehouse, run):
    assert (
        run(
            MONDAY,
            journal_notes=journals(),
            food_entries=None,
            plan_loads=None,
            goal_loads=None,
        )
        == 0
    )
    assert warehouse.table("raw_food").exists()
    assert run(TUESDAY, journal_notes=journals(70, INVALID_NOTES)) == 1

    assert read_monday_volumes(warehouse, "daily_facts") == {1: 350, 2: 300, 3: 300}
    assert read_monday_volumes(warehouse, "weekly_training") == {1: 350, 2: 300, 3: 300}
    assert read_monday_volumes(warehouse, "exercise_sessions") == {
        1: 350,
        2: 350,
        3: 300,
    }
    assert (
        warehouse.read("plan_history").count() == 6
    ), "histories go on for people with errors too"
    assert rows(
        warehouse.read("offences").filter("severity = 'error'"),
        "person_id",
        "file",
        "bad_value",
    ) == [
        (2, "2026-03-02.md", "7.0"),
        (3, "2026-03-03.md", "900.0"),
    ]


def test_table_gate_blocks_only_tables_downstream_of_error(warehouse, run):
    assert run(MONDAY, "--gate", "table", journal_notes=journals()) == 0
    assert (
        run(TUESDAY, "--gate", "table", journal_notes=journals(70, INVALID_NOTES[:1]))
        == 1
    )
    assert read_monday_volumes(warehouse, "daily_facts") == dict.fromkeys(
        (1, 2, 3), 300
    )
    assert read_monday_volumes(warehouse, "exercise_sessions") == dict.fromkeys(
        (1, 2, 3), 350
    )


def test_restart_completes_run_after_history_write_failure(warehouse, run, monkeypatch):
    assert run(MONDAY, "--last-step", "goals", journal_notes=journals()) == 0
    goals_before = rows(warehouse.read("goals_history"))
    tuesday_notes = [
        *journals(70),
        make_note("Goals.md", make_front_matter(kcal_rest=2000)),
    ]
    original_upsert = StoredTable.upsert

    def fail_goals_upsert(table, changes_df):
        failing_df = changes_df.filter("assert_true(person_id IS NULL) IS NULL")
        original_upsert(
            table, failing_df if table.path.endswith("goals_history") else changes_df
        )

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "upsert", fail_goals_upsert)
        assert run(TUESDAY, journal_notes=tuesday_notes) == 1
    assert rows(warehouse.read("goals_history")) == goals_before
    assert not warehouse.table("daily_facts").exists()

    assert (
        run(TUESDAY, journal_notes=None) == 0
    ), "the restart works from what is stored"
    assert [
        warehouse.read(table).count()
        for table in ("plan_history", "goals_history", "daily_facts")
    ] == [6, 4, 6]


def test_failed_daily_facts_checks_block_daily_and_weekly_tables(
    warehouse, run, monkeypatch
):
    original_daily_facts = facts.daily_facts
    monkeypatch.setattr(
        facts,
        "daily_facts",
        lambda *inputs: original_daily_facts(*inputs).replace("done", "finished"),
    )
    assert run(MONDAY, journal_notes=journals()) == 1
    published = [
        warehouse.table(name).exists()
        for name in ("daily_facts", "weekly_training", "exercise_sessions")
    ]
    assert published == [False, False, True]
