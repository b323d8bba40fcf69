"""Generate a small, seeded dataset with far more data quality issues than real data.

All data is synthetic, including the deliberately corrupted notes. Timestamps are coarse-grained and values
are low-cardinality, so that ties, adjacent intervals and exact threshold values are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from daybook.clock import RUN_AT
from daybook.journal import CHECKIN_KEYS, HEALTH_KEYS, TARGETS, WEEKDAYS
from tests.support import write_feeds

_PEOPLE = range(1, 13)
_DAYS = [date(2026, 2, 15) + timedelta(days=offset) for offset in range(50)]

_EDGE_CASE_VALUES = [
    *(
        "",
        "null",
        "~",
        "NULL",
        "'null'",
        '"4"',
        "' 3 '",
        '"2" # sure',
        "'4",
        "3 # so-so",
        "3#",
        "# none",
        "null # x",
    ),
    *(
        "3,5",
        "3d",
        "4/5",
        "7:30",
        "nan",
        "1e999",
        "2e0",
        "+3",
        "-1",
        ".5",
        "4.",
        "0x4",
        "\xa04\xa0",
        "٤",
        "0",
    ),
    *(
        "8 450",
        "8.450",
        "8450.0",
        "2147483647",
        "2147483648",
        "58 bpm",
        "energy: 1",
        "--- x",
    ),
]
_EDGE_CASE_SETS = [
    "4x6@70",
    "70×6",
    "x5",
    "5x",
    "60kg",
    "60 KG X 5",
    "72,5x4",
    "1.x3",
    "9x2147483648",
    "0x0",
    "500x101",
    " ",
]
_EDGE_CASE_WORKOUT_PARTS = [
    "5 laps",
    "",
    "7min,3 km",
    "1,200 kcal",
    "12\xa0MIN",
    "9.km",
    "700 min",
    "3 km,",
]
_EXERCISES = [
    "Squat",
    "SQUAT",
    "Squad",
    "Sqat",
    "Sqaut",
    "Row",
    "Rows",
    "Bow",
    "Przysiąd",
    "Przysiad",
    "Dip🙂s",
    "Dips",
]
_WORKOUTS = ["Run", "Core STRENGTH", "OBWÓD SIŁOWY", "silownia", "Swim"]
_SAMPLE_TYPES = [
    "sleep",
    "sleep",
    "steps",
    "steps",
    "heart_rate",
    "heart_rate",
    "resting_hr",
    "workout",
    "Steps",
]
_LABELS = {
    "sleep": ["Core", "REM", "Awake", "In Bed", "awake", None],
    "workout": [*_WORKOUTS, "a:b\r\nc", "", None],
}
_FOODS = [
    "Oats",
    " oats ",
    "MILK",
    "Żurek",
    "żurek",
    "egg",
    "rice",
    "tea",
    "",
    " ",
    None,
]
_PLANS = [
    [None] * 7,
    ["Push", None, "pull", "off", "LEGS", "-", "Rest"],
    ["push", None, "pull", "off", "LEGS", "-", "Rest"],
    [" rest ", "rest day", None, "GÓRA", None, None, ""],
]
_GOALS = [
    [None] * 4,
    ["2000", "100", "1000", "80"],
    ["2000.0", "100", " 802 ", "80"],
    ["1999.5", "150g", "-1000", "tbd"],
    ["20000", "1e2", "0", "3e9"],
]


def write_messy_feeds(output_dir: Path, seed: int = 1) -> str:
    """Write all feeds to the output directory and return its path."""
    rng = random.Random(seed)
    notes = _notes(rng)
    return write_feeds(
        output_dir,
        people=[
            (person_id, None, rng.choice([None, *_DAYS[:6]]))
            for person_id in (*_PEOPLE[:-1], 99)
        ],
        journal_notes=notes,
        note_changes=_with_duplicates(rng, _generate_note_changes(rng, notes)),
        plan_loads=_with_duplicates(rng, _loads(rng, _PLANS)),
        goal_loads=_with_duplicates(rng, _loads(rng, _GOALS)),
        food_entries=_with_duplicates(rng, _generate_food_entries(rng)),
        wearable_samples=_with_duplicates(rng, _generate_samples(rng)),
    )


def _with_duplicates(rng: random.Random, records: list) -> list:
    all_records = records + rng.choices(records, k=len(records) // 5)
    rng.shuffle(all_records)
    return all_records


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return default if rng.random() < 0.8 else rng.choice(edge_cases)


def _generate_front_matter(rng: random.Random, values: dict, is_clean: bool) -> str:
    if is_clean:
        return "".join(
            [
                "---\n",
                *(f"{key}: {value or ''}\n" for key, value in values.items()),
                "---\n",
            ]
        )
    lines = []
    for key in [*values, *rng.sample(list(values), rng.randrange(2))]:
        prefix = _maybe_edge_case(
            rng,
            f"{key}: ",
            [f"{key}:", f"{key}:\t", f" {key}: ", f"{key.title()}: ", f"{key}:   "],
        )
        lines.append(
            f"{prefix}{_maybe_edge_case(rng, values[key] or '', _EDGE_CASE_VALUES)}"
        )
    opening_delimiter = _maybe_edge_case(
        rng,
        "---",
        ["\N{BYTE ORDER MARK}---", "\n---", "----", "---: 1", "--- energy: 1"],
    )
    return "\n".join(
        [
            opening_delimiter,
            *lines,
            _maybe_edge_case(rng, "---", ["", "--- end", " ---"]),
            "",
        ]
    )


def _generate_inline_fields(
    rng: random.Random,
    names: list[str],
    parts: list[str],
    edge_case_parts: list[str],
    is_clean: bool,
) -> str:
    lines = []
    for name in rng.choices(names, k=rng.randrange(4)):
        sampled_parts = rng.choices(parts, k=rng.randrange(1, 4))
        if is_clean:
            lines.append(f"- {name}:: {', '.join(sampled_parts)}\n")
            continue
        bullet = _maybe_edge_case(
            rng, "- ", ["*", "\xa0 -\t", "+ ", "-\n- ", "-\n\n", "- 1:30 "]
        )
        value = _maybe_edge_case(rng, ", ", [",", " ,\xa0", ", , "]).join(
            _maybe_edge_case(rng, part, edge_case_parts) for part in sampled_parts
        )
        field_name = _maybe_edge_case(rng, name, ["", f"{name} "])
        separator = _maybe_edge_case(rng, ":: ", [": ", ":::", "::"])
        lines.append(f"{bullet}{field_name}{separator}{value}\n")
    return "".join(lines)


def _generate_note_text(rng: random.Random, path: str, is_clean: bool) -> str:
    if path == "Plan.md":
        text = _generate_front_matter(
            rng, dict(zip(WEEKDAYS, rng.choice(_PLANS), strict=True)), is_clean
        )
    elif path == "Goals.md":
        text = _generate_front_matter(
            rng, dict(zip(TARGETS, rng.choice(_GOALS[:3]), strict=True)), is_clean
        )
    elif path.startswith("Workouts"):
        text = _generate_inline_fields(
            rng,
            _EXERCISES,
            ["60x8", "62.5kg x 5", "40x30", "80x1", "12"],
            _EDGE_CASE_SETS,
            is_clean,
        )
    elif path.startswith("Health"):
        metrics = [
            rng.choice(["7,5", "6.0", "0", ""]),
            rng.choice([50, 51, 52, 58, 59]),
            rng.choice([900, 1000, 5000]),
        ]
        text = _generate_front_matter(
            rng, dict(zip(HEALTH_KEYS, metrics, strict=True)), is_clean
        )
        text += _generate_inline_fields(
            rng,
            _WORKOUTS,
            ["30 min", "41,5 min", "6.4km", "455 KCAL"],
            _EDGE_CASE_WORKOUT_PARTS,
            is_clean,
        )
    else:
        text = (
            _generate_front_matter(
                rng, {key: rng.randint(1, 5) for key in CHECKIN_KEYS}, is_clean
            )
            + "- water:: 2 glasses"
        )
    return (
        text
        if is_clean
        else _maybe_edge_case(
            rng, text, ["", text.replace("\n", "\r\n"), text.replace("\n", "\r")]
        )
    )


def _has_clean_notes(person_id: int) -> bool:
    return person_id in (2, 3, 4)


def _notes(rng: random.Random) -> list[tuple]:
    edge_case_paths = {
        5: [
            "Days/2026-03-02.md",
            "Days/2026-03-02 (copy).md",
            "Health/2026-02-30.md",
            "Days/0000-01-01.md",
        ],
        6: ["Health/2027-01-01.md", "Health/2027-01-01 2.md", "Workouts/2027-01-01.md"],
        7: [
            "Workouts/2024-01-01 100% a+b.md",
            "Days/2024-01-01.md",
            "days/2026-03-01.md",
            "Days/x/2026-03-01.md",
        ],
        8: [
            "Days/2026-03-01.txt",
            "Days/draft 2026-03-01.md",
            "2026-03-01.md",
            "Old/Plan.md",
            "goals.md",
        ],
    }
    notes = []
    for person_id in _PEOPLE[:-2]:
        paths = [
            f"{folder}/{day}.md"
            for day in _DAYS
            for folder in ("Days", "Workouts", "Health")
        ]
        paths += [f"Workouts/{day} siłownia.md" for day in _DAYS[::7]] + [
            "Plan.md",
            "Goals.md",
        ]
        selected_paths = {path for path in paths if rng.random() < 0.7} | set(
            edge_case_paths.get(person_id, [])
        )
        notes += [
            (
                person_id,
                path,
                _random_timestamp(rng),
                _generate_note_text(rng, path, _has_clean_notes(person_id)),
            )
            for path in sorted(selected_paths)
        ]
    return [
        *notes,
        (50, "Days/2026-04-02.md", RUN_AT, ""),
        (51, "Ideas.md", RUN_AT, "- a:: b"),
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return RUN_AT + timedelta(hours=rng.randint(-2, 2))


def _generate_note_changes(rng: random.Random, notes: list[tuple]) -> list[tuple]:
    note_keys = [note[:2] for note in rng.sample(notes, 80)] + [
        (50, "Days/2026-04-02.md"),
        (60, "Workouts/2026-04-03.md"),
    ]
    note_keys += [
        (person_id, path) for person_id in _PEOPLE for path in ("Plan.md", "Goals.md")
    ]
    changes = []
    for change_id, (person_id, path) in enumerate(rng.choices(note_keys, k=250)):
        text = _maybe_edge_case(
            rng, _generate_note_text(rng, path, _has_clean_notes(person_id)), [None]
        )
        changes.append(
            (
                change_id,
                person_id,
                path,
                _random_timestamp(rng),
                text,
                _random_timestamp(rng),
            )
        )
    return changes


def _loads(rng: random.Random, states: list[list]) -> list[tuple]:
    return [
        (
            person_id,
            RUN_AT - timedelta(hours=6 * step),
            *rng.choice(states[:3] if _has_clean_notes(person_id) else states),
        )
        for person_id in _PEOPLE[1:]
        for step in rng.sample(range(-3, 130), rng.choice([1, 5, 90]))
    ]


def _generate_food_entries(rng: random.Random) -> list[tuple]:
    return [
        (
            entry_id,
            rng.choice(_PEOPLE),
            _maybe_edge_case(rng, rng.choice(_DAYS), [None, _DAYS[20]]),
            _maybe_edge_case(rng, "lunch", ["Lunch ", "supper", "", None]),
            rng.choice(_FOODS),
            *(
                rng.choice([None, 0.1, 0.125, 40.0, 100.0, 400.0, 500.0, 721.8])
                for _ in range(4)
            ),
            RUN_AT,
        )
        for entry_id in range(2000)
    ]


def _generate_samples(rng: random.Random) -> list[tuple]:
    samples = []
    for sample_id in range(5000):
        sample_type = rng.choice(_SAMPLE_TYPES)
        start = datetime(2026, 3, 27) + timedelta(minutes=10 * rng.randrange(800))
        minutes = _maybe_edge_case(
            rng, rng.choice([0, 3, 10, 20, 30]), [-10, 0.999, 1e-6 / 60, 57, 120, 600]
        )
        end = start + timedelta(minutes=minutes)
        samples.append(
            (
                sample_id,
                rng.choice([1] * 20 + list(range(2, 40))),
                _maybe_edge_case(
                    rng,
                    rng.choice(["watch", "watch", "phone"]),
                    ["ring", "Watch", None],
                ),
                sample_type,
                rng.choice(_LABELS.get(sample_type, [None])),
                start,
                end,
                rng.choice([None, 0.1, 0.4, 60.5, 100.0, 1000.0]),
                rng.choice([None, 0.0, 1.005, 6.4]),
                rng.choice([None, 0.5, 455.0]),
                datetime.combine(end.date(), datetime.min.time())
                + timedelta(hours=rng.choice([24, 29.5, 29.5, 30])),
            )
        )
    # Simulate a device whose clock is unset.
    min_ts, epoch = datetime.min, datetime(1970, 1, 1)
    unset_clock_samples = [
        (-n, 40, "watch", sample_type, None, min_ts, epoch, 60.0, None, None, epoch)
        for n, sample_type in enumerate(_LABELS, 1)
    ]
    return samples + unset_clock_samples
