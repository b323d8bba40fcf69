"""Tests for the fact tables against one week of hand-computed results."""

from datetime import date, datetime

import pytest

from daybook import schemas
from daybook.operators import facts
from daybook.plans.lineage import Lineage
from tests.support import (
    assert_same_rows,
    frame,
    make_front_matter,
    make_note,
    rows,
    write_feeds,
)

NEXT_MONDAY = datetime(2024, 1, 8, 6)


def january(day: int) -> date:
    return date(2024, 1, day)


def write_week_feeds(output_dir, extra_notes=()):
    """Write one week of feeds. The plan is first set on the 3rd; goals are set on the 2nd and cleared on the 7th."""
    plan = {"monday": "push", "wednesday": "pull", "friday": "legs", "sunday": "rest"}
    goals = {
        "kcal_training": "2800",
        "protein_training": "160",
        "kcal_rest": "2400",
        "protein_rest": "140",
    }
    intake_by_day = {
        1: (2520, 160),
        2: (1200, 90),
        3: (1399, 70),
        4: (2641, 150),
        5: (3080, 159),
        7: (2000, 100),
    }

    def make_load_record(day, values=()):
        return {"person_id": 1, "loaded_at": datetime(2024, 1, day, 6), **dict(values)}

    return write_feeds(
        output_dir,
        people=[(1, None, january(1))],
        journal_notes=[
            make_note("Plan.md", make_front_matter(**plan)),
            make_note("Workouts/2024-01-01.md", "- Bench:: 60x10, 60x8"),
            make_note("Workouts/2024-01-04.md", "- Bench:: 75x6\n- Pull-ups:: 10, 8"),
            make_note("Workouts/2024-01-05.md", "- Squat:: 4x6@70"),
            *(
                make_note(f"Days/{january(day)}.md", make_front_matter(energy=energy))
                for day, energy in {1: 3, 2: 4, 4: 2, 7: 5}.items()
            ),
            *extra_notes,
        ],
        plan_loads=[make_load_record(1), make_load_record(3, plan)],
        goal_loads=[make_load_record(2, goals), make_load_record(7)],
        food_entries=[
            {
                "entry_id": day,
                "person_id": 1,
                "entry_date": january(day),
                "kcal": kcal,
                "protein_g": protein,
            }
            for day, (kcal, protein) in intake_by_day.items()
        ],
    )


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    return Lineage(
        spark, write_week_feeds(tmp_path_factory.mktemp("week")), NEXT_MONDAY
    )


def test_daily_facts(week):
    columns = (
        "date",
        "plan_status",
        "kcal_target",
        "food_status",
        "hit_protein",
        "sets",
        "volume_kg",
        "next_energy",
    )
    assert rows(week.daily_facts, *columns) == [
        (january(1), "done", 2800, "on_target", True, 2, 1080, 4),
        (january(2), "rest", 2400, "under", False, None, None, None),
        (january(3), "skipped", 2800, "incomplete", False, None, None, 2),
        (january(4), "extra", 2400, "over", True, 3, 450, None),
        (january(5), "done", 2800, "on_target", False, 0, None, None),
        (january(6), "rest", 2400, "not_logged", None, None, None, 5),
        (january(7), "rest", None, "no_target", None, None, None, None),
        (january(8), "planned", None, "not_logged", None, None, None, None),
    ]


def test_weekly_training(week):
    assert rows(facts.weekly_training(week.daily_facts)) == [
        (1, january(1), 3, 2, 1, 1, 0.67, 1530),
        (1, january(8), 0, 0, 0, 0, None, None),
    ]


def test_exercise_sessions(week):
    assert rows(week.exercise_sessions) == [
        (1, january(1), "bench", 2, 18, 1080, 60, 80, None, None),
        (1, january(4), "bench", 1, 6, 450, 75, 90, 10, -12),
        (1, january(4), "pull-ups", 2, 18, None, None, None, None, None),
    ]


def test_daily_facts_are_unaffected_by_other_people_and_future_dated_notes(
    spark, week, tmp_path
):
    extra_notes = [
        make_note("Days/2024-01-09.md", make_front_matter(energy=1)),
        make_note("Days/2023-12-30.md", make_front_matter(energy=2), person_id=2),
        make_note("Days/2024-01-01.md", "", person_id=3),
        make_note("Health/2030-01-01.md", "", person_id=3),
        make_note("Health/2030-01-01 copy.md", "", person_id=3),
    ]
    daily_rows = rows(
        Lineage(spark, write_week_feeds(tmp_path, extra_notes), NEXT_MONDAY).daily_facts
    )
    assert_same_rows([row for row in daily_rows if row[0] == 1], rows(week.daily_facts))
    assert [row[0] for row in daily_rows if row[0] != 1] == [2] * 10


def test_mistyped_century_extends_calendar_with_no_plan_before_1900(spark, tmp_path):
    daily_df = Lineage(
        spark,
        write_week_feeds(tmp_path, [make_note("Days/1899-12-25.md", "")]),
        NEXT_MONDAY,
    ).daily_facts
    statuses = rows(daily_df, "date", "weekday", "plan_status")
    assert len(statuses) == (january(8) - date(1899, 12, 25)).days + 1
    assert statuses[0] == (date(1899, 12, 25), "monday", "rest")
    assert statuses[7] == (date(1900, 1, 1), "monday", "skipped")


def test_calorie_thresholds_are_exact_for_every_plausible_target(spark):
    status_by_boundary = {
        (50, -1): "incomplete",
        (50, 0): "under",
        (90, -1): "under",
        (90, 0): "on_target",
    }
    status_by_boundary |= {(110, 0): "on_target", (110, 1): "over"}
    cases = [
        {
            "kcal_target": target,
            "kcal": (target * percent + hundredths) / 100,
            "expected": status,
        }
        for target in range(800, 6001)
        for (percent, hundredths), status in status_by_boundary.items()
    ]
    schema = {**schemas.DAILY_FACTS, "expected": "string"}
    assert (
        facts.with_food_status(frame(spark, cases, schema))
        .filter("food_status != expected")
        .isEmpty()
    )
