"""Tests for the SCD Type 2 histories of plans and goals."""

import random
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest

from daybook import schemas
from daybook.jobs import snapshots
from daybook.operators import history, staging
from daybook.sources.feeds import Feeds
from tests.support import assert_same_rows, frame, rows, write_feeds

OBSERVATIONS_SCHEMA = {
    "person_id": "bigint",
    "observed_at": "timestamp_ntz",
    "value": "string",
}
START = datetime(2026, 3, 27, 6)


def compute_expected_versions(observations):
    for person_id, person_observations in groupby(
        sorted(set(observations), key=lambda o: o[:2]), key=lambda o: o[0]
    ):
        change_points = [
            next(group)[1:]
            for _, group in groupby(person_observations, key=lambda o: o[2])
        ]
        for (start, value), (end, _) in pairwise([*change_points, (None, None)]):
            yield person_id, start, end, value


@pytest.mark.parametrize(
    "period", [timedelta(hours=1), timedelta(hours=5), timedelta(days=30)]
)
def test_build_history_matches_sequential_processing(spark, period):
    rng = random.Random(1)
    observations = [
        (
            person_id,
            START + timedelta(minutes=20 * step),
            rng.choices(["a", "A", None], [person_id, 1, 1])[0],
        )
        for person_id in range(1, 40)
        for step in rng.sample(range(300), rng.choice([1, 10, 200]))
    ]
    observations += rng.choices(observations, k=200)
    history_df = history.build_history(
        frame(spark, observations, OBSERVATIONS_SCHEMA), ["value"], period
    )
    assert_same_rows(rows(history_df), compute_expected_versions(observations))


@pytest.fixture
def take_snapshot(spark, warehouse, tmp_path):
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", goal_loads=None))

    def snapshot_goals(day_offset: int, kcal_by_person: dict) -> list[tuple]:
        current_goals = [
            {"person_id": person_id, "kcal_rest": kcal}
            for person_id, kcal in kcal_by_person.items()
        ]
        run_at = START + timedelta(day_offset)
        snapshots.snapshot_setting(
            warehouse,
            feeds,
            "goals",
            frame(spark, current_goals, schemas.RAW_GOALS),
            run_at,
        )
        return rows(
            warehouse.read("goals_history"),
            "person_id",
            "version_from",
            "version_to",
            "kcal_rest",
        )

    return snapshot_goals


def test_incremental_snapshots_match_full_replay(take_snapshot):
    runs = [
        {1: "2650", 2: None},
        {1: "2650.0", 2: None, 3: "1"},
        {1: "2650", 2: "9"},
        {1: "2650", 2: None},
    ]
    for day_offset, kcal_by_person in enumerate(runs):
        stored_rows = take_snapshot(day_offset, kcal_by_person)
    observations = [
        (person_id, START + timedelta(day), kcal)
        for day, run in enumerate(runs)
        for person_id, kcal in run.items()
    ]
    assert_same_rows(stored_rows, compute_expected_versions(observations))


def test_snapshot_is_idempotent_and_rejects_stale_runs(take_snapshot):
    take_snapshot(0, {1: "2000"})
    assert take_snapshot(2, {1: "2100"}) == take_snapshot(2, {1: "2100"})
    with pytest.raises(snapshots.StaleRunError):
        take_snapshot(1, {1: "2200"})


def test_changed_values_at_same_run_timestamp_overwrite_open_version(take_snapshot):
    take_snapshot(0, {1: "2000"})
    assert take_snapshot(0, {1: "2100"}) == [(1, START, None, "2100")]


def test_first_non_blank_version_is_backdated_and_blank_versions_leave_gaps(spark):
    start_times = [START + timedelta(hours=hours) for hours in (0, 24, 25, 48, 72)]
    kcal_values = [None, "2650.5", "tbd", None, "-0.5"]
    versions = [
        {"person_id": 1, "version_from": start, "version_to": end, "kcal_rest": kcal}
        for (start, end), kcal in zip(
            pairwise([*start_times, None]), kcal_values, strict=True
        )
    ]
    staged_df = staging.stage_goals(frame(spark, versions, schemas.GOALS_HISTORY))
    assert rows(staged_df, "valid_from", "valid_to", "kcal_rest") == [
        (date(1900, 1, 1), date(2026, 3, 28), 2651),
        (date(2026, 3, 28), date(2026, 3, 29), None),
        (date(2026, 3, 30), date(9999, 12, 31), -1),
    ]
