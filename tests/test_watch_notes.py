"""Tests for exporting watch samples to notes and parsing the exported notes."""

from datetime import date, datetime, timedelta
from itertools import count

from daybook import schemas
from daybook.jobs import notes
from daybook.operators import extract, staging, watch
from daybook.plans.lineage import Lineage
from daybook.plans.wearables import queries
from tests.support import assert_same_rows, get_dataset_dir, frame, rows

# DST starts at 02:00 on this date in the session time zone; sample timestamps are timezone-naive and unaffected.
DAY = date(2026, 3, 29)
MIDNIGHT = datetime(2026, 3, 29)

_ids = count()


def sample(sample_type, start_min, end_min, **overrides):
    start, end = (
        MIDNIGHT + timedelta(minutes=minutes) for minutes in (start_min, end_min)
    )
    defaults = {
        "sample_id": next(_ids),
        "person_id": 1,
        "source_name": "watch",
        "sample_type": sample_type,
    }
    return {**defaults, "start_ts": start, "end_ts": end, "synced_at": end, **overrides}


def test_renders_expected_note_text(spark):
    run_sample = sample(
        "workout",
        600,
        641.9,
        sample_label="Run: hills\n",
        distance_km=1.005,
        kcal=454.5,
    )
    samples = [
        sample("sleep", -60, 150.9, sample_label="Core"),
        sample("sleep", 150, 363),
        sample("sleep", -90, 400, sample_label="In Bed"),
        sample("sleep", 0, 400, source_name="phone"),
        sample("sleep", 500, 400),
        sample("resting_hr", 480, 480, sample_value=70.0),
        sample("resting_hr", 480, 480, sample_value=57.5),
        sample("resting_hr", 490, 490),
        run_sample,
        run_sample,
        sample("workout", 420, 450),
        sample("steps", 1400, 1440, sample_value=99.5),
    ]
    notes_df = watch.render_notes(
        watch.device_samples(frame(spark, samples, schemas.WEARABLE_SAMPLES))
    )
    assert dict(rows(notes_df, "note_path", "note_text")) == {
        "Health/2026-03-29.md": (
            "---\nsleep_h: 7.1\nresting_hr: 58\nsteps:\n---\n"
            "- Workout:: 30 min\n"
            "- Run  hills :: 41 min, 1.01 km, 455 kcal\n"
        ),
        "Health/2026-03-30.md": "---\nsleep_h:\nresting_hr:\nsteps: 100\n---\n",
    }


def test_export_and_extract_round_trip(spark):
    samples_df = watch.device_samples(
        Lineage(spark, get_dataset_dir("sf0.001")).samples
    )
    notes_df = watch.render_notes(samples_df)
    columns = ("person_id", "date", "sleep_h", "resting_hr", "steps")
    daily_df = watch.aggregate_daily_metrics(samples_df)
    assert rows(staging.stage_health(extract.raw_health(notes_df)), *columns) == rows(
        daily_df, *columns
    )
    counts_df = (
        extract.raw_workouts(notes_df)
        .filter("duration_min IS NOT NULL")
        .groupBy("person_id", "date")
        .count()
    )
    assert rows(counts_df) == rows(
        daily_df.filter("workouts > 0"), "person_id", "date", "workouts"
    )


def test_reexport_overwrites_only_target_date(spark, warehouse):
    def make_steps_df(value, *person_minute_pairs):
        records = [
            sample("steps", minute, minute, sample_value=value, person_id=person)
            for person, minute in person_minute_pairs
        ]
        return frame(spark, records, schemas.WEARABLE_SAMPLES)

    notes.export_watch_notes(warehouse, make_steps_df(1.0, (1, -5), (1, 5), (2, 5)))
    notes.export_watch_notes(warehouse, make_steps_df(2.0, (1, -5), (1, 5)), DAY)

    stored_df = staging.stage_health(extract.raw_health(warehouse.read("watch_notes")))
    assert rows(stored_df, "person_id", "date", "steps") == [
        (1, DAY - timedelta(1), 1),
        (1, DAY, 2),
    ]


def test_reexport_of_late_arriving_data_matches_full_export(spark, warehouse):
    assert not queries.watch_reexport(
        spark, get_dataset_dir("sf0.001"), warehouse.root
    ).isEmpty()
    assert_same_rows(
        rows(warehouse.read("watch_notes")),
        rows(queries.watch_note_export(spark, get_dataset_dir("sf0.001"))),
    )
