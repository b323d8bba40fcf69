"""Tests that streaming output matches batch output despite out-of-order data, duplicates, restarts and a crash."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybook import schemas
from daybook.jobs.notes import stored_notes
from daybook.journal import SETTINGS
from daybook.operators import devices, extract, facts, history, staging, watch
from daybook.plans.extraction.queries import note_changes_merge
from daybook.plans.lineage import Lineage
from daybook.sources.feeds import LOAD_FEEDS
from daybook.sources.folders import Folder
from daybook.sources.lease import sole_writer
from daybook.sources.warehouse import TABLE_LAYOUTS
from daybook.streaming import food, notes, settings, wearables
from daybook.streaming.runtime import FileStreamSource
from tests.messy import write_messy_feeds
from tests.support import (
    SAVED_AT,
    make_arrow_table,
    assert_same_rows,
    make_front_matter,
    rows,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_messy_feeds(tmp_path_factory.mktemp("messy"), seed=2)


@pytest.fixture
def tables(spark, data_dir):
    return Lineage(spark, data_dir)


@pytest.fixture
def thirds(data_dir):
    def split_feed(feed):
        feed_table = pq.read_table(f"{data_dir}/{feed}.parquet")
        batch_size = feed_table.num_rows // 3 + 1
        return [
            feed_table.slice(offset, batch_size)
            for offset in range(0, feed_table.num_rows, batch_size)
        ]

    return split_feed


@pytest.fixture
def stream(warehouse, tmp_path, monkeypatch):
    """Return a helper that streams three micro-batches, with a patch limit low enough to trigger compaction.

    The query crashes after publishing the second batch but before Spark commits it, and is then restarted.
    """
    original_touch = Folder.touch
    for name, layout in TABLE_LAYOUTS.items():
        monkeypatch.setitem(TABLE_LAYOUTS, name, layout._replace(max_patches=2))

    def run_stream(start_query, batches, table_name):
        def crash_after_publishing(folder, name):
            original_touch(folder, name)
            if name.endswith("-1") and f"/{table_name}/" in folder.arrow_uri:
                raise RuntimeError("power cut")

        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source = FileStreamSource(str(input_dir), files_per_batch=1)
        for batch_id in (0, 1):
            pq.write_table(batches[batch_id], input_dir / f"{batch_id}.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Folder, "touch", crash_after_publishing)
            start_query(source, warehouse).awaitTermination()
        pq.write_table(batches[2], input_dir / "2.parquet")
        start_query(source, warehouse).awaitTermination()
        return warehouse.read(table_name)

    return run_stream


def test_watch_daily(stream, thirds, tables):
    actual_df = stream(
        wearables.start_watch_daily, thirds("wearable_samples"), "live_watch_daily"
    )
    assert_same_rows(
        rows(actual_df),
        rows(watch.aggregate_daily_metrics(watch.device_samples(tables.samples))),
    )


def test_compaction_skips_unchanged_month_partitions(stream):
    timestamps = [
        datetime(2026, 1, 5),
        datetime(2026, 3, 5),
        datetime(2026, 3, 5),
        datetime(2026, 3, 6),
    ]
    samples = [
        (i, 1, "watch", "steps", None, ts, ts, 10.0, None, None, ts)
        for i, ts in enumerate(timestamps)
    ]
    batches = [
        make_arrow_table(batch, schemas.WEARABLE_SAMPLES)
        for batch in (samples[:2], samples[2:3], samples[3:])
    ]
    actual_df = stream(wearables.start_watch_daily, batches, "live_watch_daily")
    assert [steps for _, steps in rows(actual_df, "date", "steps")] == [10, 20, 10]
    partition_dirs = {
        "/".join(file.split("/")[-3:-1]).partition("-")[2]
        for file in actual_df.inputFiles()
    }
    assert partition_dirs == {
        "full/part=2026-01",
        "fold/part=2026-03",
        "patch/part=2026-03",
    }


def test_notes_stream_does_not_write_while_another_run_holds_lease(
    spark, thirds, warehouse, tmp_path
):
    (tmp_path / "inbox").mkdir()
    pq.write_table(thirds("note_changes")[0], tmp_path / "inbox" / "0.parquet")
    with sole_writer(spark, warehouse.root), pytest.raises(
        StreamingQueryException, match="another run"
    ):
        notes.start_exercise_sessions(
            FileStreamSource(str(tmp_path / "inbox")), warehouse
        ).awaitTermination()
    assert not warehouse.table("journal_notes").exists()


def test_sleep_sessions(stream, thirds, tables):
    actual_df = stream(
        wearables.start_sleep_sessions,
        thirds("wearable_samples"),
        "live_sleep_sessions",
    )
    expected_df = devices.merge_sleep_sessions(
        devices.single_stage_sessions(tables.samples)
    )
    assert_same_rows(rows(actual_df, *schemas.SLEEP_SESSIONS), rows(expected_df))


def test_food_budget(stream, thirds, tables):
    tables.materialize("settings_periods")
    start_query = partial(
        food.start_food_budget,
        people=tables.people,
        periods=tables.settings_periods,
        until=tables.today,
    )
    actual_df = stream(start_query, thirds("food_entries"), "live_food_budget")
    columns = (
        "person_id",
        "date",
        "kcal",
        "protein_g",
        "kcal_target",
        "protein_target",
        "food_status",
    )
    assert_same_rows(
        rows(actual_df, *columns), rows(tables.judged_days.filter("has_food"), *columns)
    )


@pytest.mark.parametrize("setting", SETTINGS)
def test_history(stream, thirds, tables, setting):
    actual_df = stream(
        partial(settings.start_history, setting),
        thirds(LOAD_FEEDS[setting]),
        f"live_{setting}_history",
    )
    loads_df = tables.feeds.loads(setting).withColumnRenamed("loaded_at", "observed_at")
    assert_same_rows(
        rows(actual_df), rows(history.build_history(loads_df, SETTINGS[setting]))
    )


def test_exercise_sessions(spark, stream, thirds, tables, warehouse, data_dir):
    notes.seed_exercise_sessions(warehouse, tables.feeds)
    actual_df = stream(
        notes.start_exercise_sessions, thirds("note_changes"), "live_exercise_sessions"
    )
    merged_df = note_changes_merge(spark, data_dir)
    assert_same_rows(rows(stored_notes(warehouse)), rows(merged_df))
    expected_df = facts.exercise_sessions(
        staging.stage_sets(extract.raw_sets(merged_df))
    )
    assert_same_rows(rows(actual_df, *schemas.EXERCISE_SESSIONS), rows(expected_df))


def test_note_alerts(stream):
    # The invalid notes are synthetic test data.
    texts = {
        "Days/2026-03-01.md": make_front_matter(energy=0, mood=9, gut="junk"),
        "Workouts/2026-03-01.md": "- Squat:: 900x500, oops",
        "Health/2026-03-01.md": "- Run:: 6 km",
        "Health/2026-03-02.md": make_front_matter(steps=8000),
        "Health/2026-03-03.md": None,
        "Goals.md": make_front_matter(kcal_rest=1),
    }
    changes = [
        (change_id, 1, path, SAVED_AT, text, SAVED_AT)
        for change_id, (path, text) in enumerate(texts.items())
    ]
    batches = [
        make_arrow_table(batch, schemas.NOTE_CHANGES)
        for batch in (changes[:1] * 2, changes[:2], changes)
    ]
    actual_df = stream(notes.start_note_alerts, batches, "note_alerts")
    assert rows(actual_df, "change_id", "errors", "warnings", "severity") == [
        (0, 2, 0, "error"),
        (1, 2, 1, "error"),
        (2, 0, 1, "warn"),
    ]
