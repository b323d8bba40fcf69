"""Test queries against hand-computed results as of Tuesday, 31 March 2026. Invalid entries are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from daybook.plans.catalogue import discover_queries
from tests.support import (
    assert_same_rows,
    make_front_matter,
    make_note,
    rows,
    write_feeds,
)

QUERIES = discover_queries()
LINKED_PEOPLE = [(person, None, date(2026, 1, 1)) for person in (1, 2)]


def march_date(day):
    """Return the date for a 1-based day of March 2026, where 0 is 28 February and 32 is 1 April."""
    return date(2026, 3, 1) + timedelta(day - 1)


def at(day, hour=6, minute=0):
    return datetime(2026, 3, 1, hour, minute) + timedelta(day - 1)


def checkin(day, person=1, **entries):
    return make_note(f"Days/{march_date(day)}.md", make_front_matter(**entries), person)


def watch(day, body="", name="", person=1, **entries):
    return make_note(
        f"Health/{march_date(day)}{name}.md",
        make_front_matter(**entries) + body,
        person,
    )


def gym(day, sets="60x5", name="", person=1, exercise="Squat"):
    return make_note(
        f"Workouts/{march_date(day)}{name}.md", f"- {exercise}:: {sets}", person
    )


def plan(day, **sessions):
    return {"person_id": 1, "loaded_at": at(day), **sessions}


def make_food_entries(*entries):
    """Build food entries with sequential IDs from (day, column overrides) pairs."""
    return [
        {"entry_id": i, "person_id": 1, "entry_date": march_date(day), **overrides}
        for i, (day, overrides) in enumerate(entries)
    ]


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **feeds: rows(
        QUERIES[name](spark, write_feeds(tmp_path, **feeds))
    )


def test_daily_cardio(result):
    notes = [
        watch(
            1,
            "- Run:: 30 min, 5 km\n- Run:: 30 min, 5 km\n- Core STRENGTH:: 40 min, 1 km, 200 kcal",
        ),
        watch(1, "- Silownia:: 7 min", " copy"),
        watch(2, "- Trening SIŁOWY:: 50 min"),
        watch(40, "- Run:: far"),
    ]
    assert result("daily_cardio", journal_notes=notes) == [
        (1, march_date(1), 67, 11, 200),
        (1, march_date(2), None, None, None),
        (1, march_date(40), None, None, None),
    ]


def test_daily_wellbeing(result):
    notes = [
        checkin(28, energy=1, sleep_h=8),
        watch(28, sleep_h=0),
        checkin(29, mood=9, sleep_h=7),
        watch(29, steps=5),
    ]
    notes += [
        checkin(31, gut=2),
        checkin(32, gut=5),
        watch(30, person=2),
        watch(30, name=" copy", person=2),
    ]
    assert result("daily_wellbeing", journal_notes=notes) == [
        (1, march_date(28), 1, None, None, 0, "watch", None, None, None, 9, None),
        (1, march_date(29), None, 9, None, 7, "typed", None, 5, None, None, None),
        (1, march_date(30), None, None, None, None, None, None, None, None, None, 2),
        (1, march_date(31), None, None, 2, None, None, None, None, None, None, None),
    ]


# With 30 repetitions the estimated one-rep max is twice the weight.
LIFTS = [
    gym(1, "50x30"),
    gym(8, "60x30"),
    gym(15, "60x30"),
    gym(22, "55x30"),
    gym(23, "9"),
    gym(32, "99x30"),
]


def test_personal_records(result):
    assert result("personal_records", journal_notes=LIFTS) == [
        (1, "squat", march_date(1), 100, 1, None, None, False),
        (1, "squat", march_date(8), 120, 2, 100, 7, True),
    ]


def test_strength_trends(result):
    flat_trend = [gym(day, "10x30", person=2) for day in (1, 2, 9)]
    insufficient_history = [gym(day, person=3) for day in (1, 2)]
    expected = [
        (
            1,
            "squat",
            4,
            march_date(1),
            march_date(22),
            110.0,
            120.0,
            march_date(8),
            2,
            3.0,
        ),
        (
            2,
            "squat",
            3,
            march_date(1),
            march_date(9),
            20.0,
            20.0,
            march_date(1),
            2,
            0.0,
        ),
    ]
    assert_same_rows(
        result(
            "strength_trends", journal_notes=LIFTS + flat_trend + insufficient_history
        ),
        expected,
    )


def test_adherence_streaks(result):
    notes = [
        make_note("Plan.md", make_front_matter(tuesday="legs")),
        *map(gym, (-4, 3, 5, 17, 24)),
        gym(3, person=2),
    ]
    assert result("adherence_streaks", journal_notes=notes) == [
        (1, march_date(-4), march_date(3), 2, march_date(10)),
        (1, march_date(17), march_date(24), 2, None),
    ]


def test_adherence_by_plan_version(result):
    schedule = {"monday": "push", "tuesday": "legs", "friday": "rest"}
    plan_loads = [
        plan(10, **schedule),
        plan(18),
        plan(25, sunday="off"),
        plan(31, **schedule) | {"loaded_at": at(31, 5)},
    ]
    notes = [
        make_note("Plan.md", make_front_matter(**schedule)),
        *map(gym, (9, 11, 20)),
    ]
    assert result(
        "adherence_by_plan_version", journal_notes=notes, plan_loads=plan_loads
    ) == [
        (1, at(10), 2, 9, 1, 3, 1, 0.25, 600),
        (1, at(25), 0, 6, 0, 0, 0, None, None),
        (1, at(31, 5), 2, 1, 0, 0, 0, None, None),
    ]


def test_rolling_training_load(result):
    daily_rows = result(
        "rolling_training_load",
        journal_notes=[gym(3, "30x10"), gym(24, "10x10"), gym(32)],
    )
    assert [daily_rows[index][1:] for index in (6, 7, -3, -2, -1)] == [
        (march_date(9), 300, 300, None, 0, 0, None),
        (march_date(10), 0, 300, None, 0, 0, None),
        (march_date(29), 100, 400, None, 0, 0, None),
        (march_date(30), 100, 400, 1, 0, 0, None),
        (march_date(31), 0, 100, 0, 0, 0, None),
    ]


def test_weekly_nutrition(result):
    intake_by_day = {
        24: (999, 100),
        25: (1000, None),
        26: (1800, 99),
        27: (2200, 101),
        28: (2204, 130),
        29: (None, 5),
    }
    food = make_food_entries(
        *(
            (day, {"kcal": kcal, "protein_g": protein})
            for day, (kcal, protein) in intake_by_day.items()
        )
    )
    goals = [make_note("Goals.md", make_front_matter(kcal_rest=2000, protein_rest=100))]
    assert result(
        "weekly_nutrition", journal_notes=goals, food_entries=food, people=LINKED_PEOPLE
    ) == [
        (1, march_date(23), 6, 5, 1, 1, 2, 1, 3, 1801, 2000, 110),
        (1, march_date(30), 2, 0, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_frequent_foods(result):
    names = ["rice"] * 197 + [" ŻUREK ", "żurek", "rare", None, " "]
    food = make_food_entries(
        *((5, {"food_name": name}) for name in names), (0, {"food_name": "rare"})
    )
    assert result(
        "frequent_foods", food_entries=food + food[-4:], people=LINKED_PEOPLE
    ) == [
        (date(2026, 2, 1), "rare", 1, 1),
        (march_date(1), "rice", 197, 200),
        (march_date(1), "żurek", 2, 200),
    ]


def test_food_gut_effects(result):
    notes = [
        checkin(day + 1, gut=gut)
        for day, gut in {1: 1, 2: 2, 3: 2, 4: 5, 5: 5, 6: 9}.items()
    ]
    bean_entries = [(day, {"food_name": "Beans"}) for day in (1, 1, 2, 3, 4, 6)]
    bean_entries.append((1, {"food_name": "beans", "person_id": 2}))
    food = make_food_entries(
        *bean_entries, *((day, {"food_name": "rice"}) for day in range(2, 8))
    )
    actual = result(
        "food_gut_effects",
        journal_notes=[*notes, checkin(2, 2, gut=5)],
        food_entries=food,
        people=LINKED_PEOPLE,
    )
    assert_same_rows(actual, [("beans", 5, 2, 3.0, -0.4)])


def test_next_day_by_status(result):
    notes = [
        gym(29),
        gym(30),
        checkin(30, energy=2, mood=6),
        checkin(31, energy=5, mood=3),
    ]
    notes += [checkin(30, 2), checkin(31, 2, energy=0, gut=1)]
    metrics_by_status = {
        "all": (5, 2, 2, 3.5, 3, 1),
        "extra": (2, 1, 2, 3.5, 3, None),
        "rest": (3, 2, 0, None, None, 1),
    }
    expected = [
        (status, food_status, *metrics)
        for status, metrics in metrics_by_status.items()
        for food_status in ("all", "not_logged")
    ]
    assert result("next_day_by_status", journal_notes=notes) == expected


def test_outcome_correlations(result):
    notes = [
        watch(day, steps=1000 * (day % 5), sleep_h=7 if day > 1 else "")
        for day in range(1, 11)
    ]
    notes += [
        checkin(day + 1, energy=5 - day % 5, mood=day % 6) for day in range(1, 11)
    ]
    expected = [("cardio_min", None), ("steps", -1.0), ("volume_kg", None)]
    actual = result("outcome_correlations", journal_notes=notes)
    assert_same_rows(
        actual,
        [
            (1, predictor, "next_energy", 10, correlation)
            for predictor, correlation in expected
        ],
    )


def test_resting_hr_alerts(result):
    heart_rates = {
        1: 50,
        2: 50,
        3: 50,
        4: 52,
        5: 54,
        6: 54,
        7: 90,
        8: 59,
        9: 121,
        10: 59.5,
        30: 61,
    }
    assert result(
        "resting_hr_alerts",
        journal_notes=[
            watch(day, resting_hr=rate) for day, rate in heart_rates.items()
        ],
    ) == [
        (1, march_date(8), 59, 52, 7, None, None, "rest"),
        (1, march_date(30), 61, 54, 8, None, None, "rest"),
    ]


def test_logging_retention(result):
    notes = [
        checkin(16),
        gym(22),
        watch(22, person=2),
        gym(30, person=2),
        gym(31, person=2),
    ]
    notes += [checkin(32), gym(33, person=3)]
    assert result(
        "logging_retention",
        journal_notes=notes,
        food_entries=make_food_entries((17, {})),
        people=LINKED_PEOPLE,
    ) == [
        (march_date(16), 0, 2, 2, 1, 1, 1, 1, 1),
        (march_date(16), 1, 2, 0, 0, 0, 0, 0, 0),
        (march_date(16), 2, 2, 1, 0, 1, 0, 0, 0.5),
    ]


def test_source_freshness(result):
    notes = [
        *map(checkin, (1, 2, 6, 32)),
        gym(31),
        gym(31, name=" again"),
        watch(40),
        checkin(1, person=9),
    ]
    assert result(
        "source_freshness", journal_notes=notes, people=LINKED_PEOPLE[:1]
    ) == [
        (1, "checkins", 3, march_date(1), march_date(6), 25, 3),
        (1, "food", 0, None, None, None, None),
        (1, "health", 0, None, None, None, None),
        (1, "sets", 1, march_date(31), march_date(31), 0, 0),
    ]


def test_watch_note_audit(result):
    sync_times = {
        1: at(9),
        2: at(9),
        3: at(4, 5, 31),
        4: at(5, 5, 30),
        5: at(5, 13),
        31: at(31, 13),
    }
    samples = [
        (
            day,
            1,
            "watch",
            "steps",
            None,
            at(day),
            at(day),
            1000.0,
            None,
            None,
            sync_times[day],
        )
        for day in sync_times
    ]
    notes = [
        watch(2, steps=899),
        watch(3, steps=900),
        watch(4, steps=1),
        watch(4, name=" b", steps=950),
    ]
    notes += [watch(5), watch(6)]
    assert result(
        "watch_note_audit", journal_notes=notes, wearable_samples=samples * 2
    ) == [
        (1, march_date(1), 1000, 1, 0, None, "missing"),
        (1, march_date(2), 1000, 1, 1, 899, "short"),
        (1, march_date(3), 1000, 1, 1, 900, "late_samples"),
        (1, march_date(4), 1000, 0, 2, 950, "ok"),
        (1, march_date(5), 1000, 0, 1, None, "short"),
    ]


def test_repeated_set_keys(result):
    notes = [
        gym(1, "60x5, 60x5\n- squat :: oops"),
        gym(1, name=" b", exercise="SQUAT"),
        gym(2),
        gym(2, person=2),
    ]
    assert result("repeated_set_keys", journal_notes=notes) == [
        (1, march_date(1), "squat", 1, 3, 2, 2)
    ]


def test_unparsed_entries(result):
    notes = [
        gym(1, "oops, 9, oops"),
        watch(2, "- Run:: 6 km\n- Walk:: 5 min\n- Swim::"),
    ]
    assert result("unparsed_entries", journal_notes=notes) == [
        (1, "staged_sets", "2026-03-01.md", 1, 1, march_date(1), "squat", "oops"),
        (1, "staged_sets", "2026-03-01.md", 1, 3, march_date(1), "squat", "oops"),
        (1, "staged_workouts", "2026-03-02.md", 1, 0, march_date(2), "run", "6 km"),
        (1, "staged_workouts", "2026-03-02.md", 3, 0, march_date(2), "swim", ""),
    ]


def test_unexpected_values(result):
    sample_fields = [
        (1, "Watch", "sleep", "Nap"),
        (2, "Watch", "workout", "Nap"),
        (2, "Watch", "vo2", None),
    ]
    sample_fields.append((1, None, "sleep", None))
    samples = [
        (i, *fields, at(1), at(1), None, None, None, at(1))
        for i, fields in enumerate(sample_fields)
    ]
    food = make_food_entries((1, {"meal": "lunch "}), (1, {"meal": "lunch"}), (1, {}))
    assert result(
        "unexpected_values", wearable_samples=samples * 2, food_entries=food * 2
    ) == [
        ("food_entries", "meal", "lunch ", 1, 1),
        ("wearable_samples", "sample_label", "Nap", 1, 1),
        ("wearable_samples", "sample_type", "vo2", 1, 1),
        ("wearable_samples", "source_name", "Watch", 3, 2),
    ]
