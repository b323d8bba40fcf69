"""Tests that jobs run each expensive step once without changing the results. All test data is synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from daybook import schemas
from daybook.jobs import build, notes, refresh
from daybook.operators import days, facts, history, logbook, timeline
from daybook.sources.feeds import Feeds
from tests.support import (
    assert_same_rows,
    frame,
    make_front_matter,
    make_note,
    rows,
    write_feeds,
)

DAY = date(2026, 3, 2)
NOON = datetime(2026, 3, 2, 12)


@pytest.fixture
def steps(monkeypatch):
    """Capture the physical plan lines of every Parquet write during the test."""
    plan_lines = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plan_lines.extend(
            writer._df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plan_lines


def filter_matching_lines(pattern, lines):
    return [line for line in lines if re.search(pattern, line)]


def test_build_aggregates_sets_once_for_both_fact_tables(spark, warehouse, steps):
    lifts = [(1, "Squat", 60.0, 5)] * 2 + [
        (1, "Row", None, None),
        (1, None, None, 8),
        (None, "Squat", 10.0, 1),
    ]
    sets = [
        dict(
            zip(("person_id", "exercise", "weight_kg", "reps"), lift, strict=True),
            date=DAY,
        )
        for lift in lifts
    ]
    warehouse.table("raw_sets").replace(frame(spark, sets, schemas.RAW_SETS))

    build.build(warehouse, DAY, build.QualityGate.PERSON)

    assert rows(
        warehouse.read("daily_facts"), "person_id", "exercises", "sets", "volume_kg"
    ) == [
        (1, 2, 3, 600),
        (None, 1, 1, 10),
    ]
    assert rows(
        warehouse.read("exercise_sessions"),
        "person_id",
        "exercise",
        "sets",
        "total_reps",
    ) == [
        (1, "squat", 2, 10),
        (1, None, 1, 8),
        (None, "squat", 1, 1),
    ]
    assert len(filter_matching_lines(r"partial_count\(reps", steps)) == 1


@pytest.fixture
def odd_feeds(tmp_path):
    """Write journal and food feeds with duplicate rows, missing people, null note text and unparseable lines."""
    workout_note = make_note(f"Workouts/{DAY}.md", "- Squat:: 60x5, oops\n- Row:: oops")
    journal_notes = [
        *[workout_note] * 2,
        workout_note | {"person_id": None},
        make_note(
            f"Workouts/{DAY} again.md", f"{make_front_matter(mood=1)}- squat:: 10x1"
        ),
        make_note(
            f"Days/{DAY}.md", f"{make_front_matter(mood=4, sleep_h=7)}- Squat:: 1x1"
        ),
        make_note(
            f"Health/{DAY}.md", f"{make_front_matter(steps=900)}- Run:: 30 min, 5 km"
        ),
        *(
            make_note(f"{folder}/{DAY}.md", None, 2)
            for folder in ("Days", "Workouts", "Health")
        ),
        *(
            make_note(f"{folder}/{DAY}.md", "", 3)
            for folder in ("Days", "Workouts", "Health")
        ),
        make_note(None, "lost"),
    ]
    meal = {"entry_id": 1, "person_id": 1, "entry_date": DAY, "kcal": 500.0}
    food_entries = [
        meal,
        meal,
        meal | {"entry_id": None},
        meal | {"entry_date": None},
        meal | {"person_id": None},
    ]
    return write_feeds(
        tmp_path / "feeds",
        journal_notes=journal_notes,
        food_entries=food_entries,
        people=[(1, None, DAY)],
    )


def test_refresh_groups_only_sets_by_exercise(spark, warehouse, odd_feeds, steps):
    feeds = Feeds(spark, odd_feeds)
    daily_df = refresh.refresh_daily_facts(
        warehouse, feeds, feeds.read("journal_notes"), NOON
    )

    single_pass_df = days.logged_days(
        logbook.from_notes(feeds.read("journal_notes")),
        refresh.load_imported_food(feeds),
    )
    observation_dfs = (
        history.as_observations(warehouse.read(name))
        for name in ("plan_history", "goals_history")
    )
    assert_same_rows(
        rows(daily_df),
        rows(
            facts.daily_facts(
                single_pass_df, timeline.settings_periods(*observation_dfs), DAY
            )
        ),
    )
    exercise_aggregates = filter_matching_lines(
        r"HashAggregate\(keys=\[[^\]]*exercise.*partial_", steps
    )
    assert exercise_aggregates and not filter_matching_lines(
        "mood|distance_km", exercise_aggregates
    )


def test_export_scans_samples_once(spark, warehouse, tmp_path, steps):
    def make_sample(sample_id, person_id, sample_type, **overrides):
        defaults = {
            "start_ts": NOON,
            "end_ts": NOON + timedelta(minutes=30),
            "source_name": "watch",
        }
        return {
            "sample_id": sample_id,
            "person_id": person_id,
            "sample_type": sample_type,
            **defaults,
            **overrides,
        }

    samples = [
        make_sample(1, 1, "steps", sample_value=10.0),
        make_sample(1, 1, "steps", sample_value=5.0),
        make_sample(2, 1, "steps", sample_value=5.0),
        make_sample(None, 1, "sleep"),
        make_sample(3, 1, "workout", sample_label="Run"),
        make_sample(4, 1, "workout", sample_label="Run"),
        make_sample(5, 2, "workout"),
        make_sample(6, 3, "heart_rate", sample_value=80.0),
        make_sample(7, 4, None),
        make_sample(8, None, "resting_hr", sample_value=60.0),
        make_sample(9, None, "workout"),
    ]
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", wearable_samples=samples * 2))

    exported_df = notes.export_watch_notes(warehouse, feeds.read("wearable_samples"))

    empty_front_matter = "---\nsleep_h:\nresting_hr:\nsteps:\n---\n"
    assert rows(exported_df, "person_id", "note_text") == [
        (
            1,
            "---\nsleep_h: 0.5\nresting_hr:\nsteps: 20\n---\n- Run:: 30 min\n- Run:: 30 min\n",
        ),
        (2, f"{empty_front_matter}- Workout:: 30 min\n"),
        (3, empty_front_matter),
        (4, empty_front_matter),
        (None, "---\nsleep_h:\nresting_hr: 60\nsteps:\n---\n"),
    ]
    assert len(filter_matching_lines(r"FileScan parquet \[sample_id", steps)) == 1
