"""Tests for note parsing. The malformed notes are synthetic test data."""

import random
import re
from datetime import date

import pytest

from daybook.operators import audits, extract, logbook, staging
from daybook.plans.lineage import Lineage
from tests.messy import write_messy_feeds
from tests.support import assert_same_rows, make_front_matter, make_notes_df, rows


def parse_notes(spark, folder, texts, parser, *columns):
    """Create one note per text, apply ``parser`` and return the parsed rows grouped by note."""
    files = {f"{folder}/2026-01-12 {i}.md": text for i, text in enumerate(texts)}
    parsed_rows = rows(parser(make_notes_df(spark, files)), "file", *columns)
    return [[row[1:] for row in parsed_rows if path.endswith(row[0])] for path in files]


def staged_checkins(notes):
    return staging.stage_checkins(extract.raw_checkins(notes))


def staged_health(notes):
    return staging.stage_health(extract.raw_health(notes))


def staged_sets(notes):
    return staging.stage_sets(extract.raw_sets(notes))


def test_dated_notes_require_markdown_with_valid_date_directly_in_dated_folder(spark):
    valid_paths = [
        "Days/2026-01-12.md",
        "Workouts/2024-02-29 100% siła+abs.md",
        "Health/2026-01-123.md",
    ]
    invalid_date_paths = [
        "Days/2026-13-45.md",
        "Health/2026-02-29.md",
        "Workouts/0000-01-01.md",
    ]
    misfiled_reasons = {
        "days/2026-01-12.md": "folder_case",
        "Days/old/2026-01-12.md": "subfolder",
        "Days/2026-01-12.md.bak": "wrong_ending",
        "Days/2026-01-12.md\n": "wrong_ending",
        "Days/draft 2026-01-12.md": "date_not_first",
        "Inbox/2026-01-12.md": "wrong_folder",
        "2026-01-12.md": "wrong_folder",
        "Archive/Plan.md": "misplaced_settings",
    }
    other_paths = ["Days/Template.md", "Days/٢٠٢٦-01-12.md", "Plan.md"]
    notes = make_notes_df(
        spark,
        dict.fromkeys(
            [*valid_paths, *invalid_date_paths, *misfiled_reasons, *other_paths],
            "a\r\nb\rc",
        ),
    )

    assert rows(extract.dated_notes(notes), "folder", "file", "date", "note_text") == [
        ("Days", "2026-01-12.md", date(2026, 1, 12), "a\nb\nc"),
        ("Health", "2026-01-123.md", date(2026, 1, 12), "a\nb\nc"),
        ("Workouts", "2024-02-29 100% siła+abs.md", date(2024, 2, 29), "a\nb\nc"),
    ]
    assert [
        path for (path,) in rows(extract.find_invalid_date_notes(notes), "note_path")
    ] == invalid_date_paths
    reasons = dict(rows(audits.find_ignored_files(notes), "note_path", "reason"))
    assert reasons == misfiled_reasons | dict.fromkeys(
        invalid_date_paths, "impossible_date"
    )


MOOD_CASES = {
    "---\nmood: 3\n---\n": "3",
    "---\r\nmood:\t4 \r\n---": "4",
    "--- title\nmood: 1\nmood: 2\n--- end\nmood: 5": "2",
    "---\nmood: 1\nmood:\n---": None,
    "---\nmood: 'ok # really' # comment\n---": "ok # really",
    '---\nmood: " null "\n---': "null",
    "---\nmood: null # unsure\n---": None,
    "---\nmood: ~\n---": None,
    "---\nmood: # later\n---": None,
    "---\nmood: 3#4\n---": "3#4",
    "---\nmood: 'unclosed # x\n---": "'unclosed",
    "---\nmood: \xa0off\xa0\n---": "off",
    "---\nmood: 7:30\n---": "7:30",
    "---\nmood: $1 \\\n---": "$1 \\",
    "---\nmood:3\n---": None,
    "---\n mood: 3\nMood: 3\nmy_mood: 3\n---": None,
    "---\nmood: 3\n": None,
    "\N{BYTE ORDER MARK}---\nmood: 3\n---": None,
    "\n---\nmood: 3\n---": None,
    "just prose": None,
    "": None,
}


def test_front_matter_values(spark):
    assert parse_notes(spark, "Days", MOOD_CASES, extract.raw_checkins, "mood") == [
        [(mood,)] for mood in MOOD_CASES.values()
    ]


def test_front_matter_entries_match_key_lookup(spark):
    entries_df = extract.front_matter_entries(
        make_notes_df(spark, {repr(text): text for text in MOOD_CASES})
    )
    actual = dict(
        rows(
            entries_df.filter("entry_key = 'mood' AND entry_value IS NOT NULL"),
            "note_path",
            "entry_value",
        )
    )
    assert actual == {
        repr(text): mood for text, mood in MOOD_CASES.items() if mood is not None
    }


def test_inline_fields_match_reference_regex_on_random_text(spark):
    # This regex defines an inline field. It is simple, but slow on padded text.
    reference_regex = re.compile(r"^\s*[-*]\s*([^:\n]+?)::[ \t]*(.*)$", re.MULTILINE)
    rng = random.Random(1)
    tokens = [
        "-",
        "*",
        " ",
        "\n",
        "\n",
        "::",
        ":",
        "a",
        "ż",
        "\t",
        "\xa0",
        "\N{LINE SEPARATOR}",
        "\x85",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(1500)]
    expected = [
        [
            (number, name.strip(), value.strip())
            for number, (name, value) in enumerate(
                reference_regex.findall(text), start=1
            )
        ]
        for text in texts
    ]
    assert sum(map(len, expected)) > 100
    assert (
        parse_notes(
            spark,
            "Days",
            texts,
            extract.inline_fields,
            "field_number",
            "field_name",
            "field_value",
        )
        == expected
    )


def test_parses_sets(spark):
    cases = {
        "90x5, 92.5 x 4, 12": [(1, 90.0, 5), (2, 92.5, 4), (3, None, 12)],
        "70KG\xa0X 3": [(1, 70.0, 3)],
        "4x6@70, 70×6, 70 kg": [(1, None, None), (2, None, None), (3, None, None)],
        " ,, 9,": [(1, None, 9)],
        " , ": [],
        "72,5x4": [(1, None, 72), (2, 5.0, 4)],
        "9x2147483647, 9x2147483648": [(1, 9.0, 2147483647), (2, None, None)],
        "٦٠x٨": [(1, None, None)],
    }
    texts = [f"- Squat:: {value}" for value in cases]
    assert parse_notes(
        spark, "Workouts", texts, staged_sets, "set_number", "weight_kg", "reps"
    ) == list(cases.values())


def test_set_numbers_restart_per_line_and_set_text_is_preserved(spark):
    text = "---\nsession: legs\n---\n- PRZYSIĄD :: 60x8,  oops \nnot a field: 1\n* Chin-ups:: 9"
    assert parse_notes(
        spark,
        "Workouts",
        [text],
        staged_sets,
        "field_number",
        "set_number",
        "exercise",
        "set_text",
    ) == [
        [
            (1, 1, "przysiąd", "60x8"),
            (1, 2, "przysiąd", "oops"),
            (2, 1, "chin-ups", "9"),
        ]
    ]


def test_parses_workouts(spark):
    unparseable = (None, None, None)
    cases = {
        "41 min, 6.4 km, 455 kcal": (41.0, 6.4, 455.0),
        "6,4km,\xa041,5 MIN": (41.5, 6.4, None),
        "10 min, , 20 min": (20.0, None, None),
        "6 km": (None, 6.0, None),
        "1,200 kcal": (None, None, 1.2),
        "41 min, 8 laps": unparseable,
        "41 min,6 km": unparseable,
        "41 min,": unparseable,
        "": unparseable,
    }
    texts = [f"- Run:: {value}" for value in cases]
    actual = parse_notes(
        spark,
        "Health",
        texts,
        extract.raw_workouts,
        "duration_min",
        "distance_km",
        "kcal",
    )
    assert actual == [[metrics] for metrics in cases.values()]


def test_day_notes_accept_only_finite_decimal_numbers(spark):
    cases = {"3": 3.0, "+.5": 0.5, "4.": 4.0, "-2E1": -20.0}
    cases |= dict.fromkeys(["3,5", "3d", "nan", "1e999", "0x1p2", "."])
    texts = [make_front_matter(energy=text) for text in cases]
    actual = parse_notes(spark, "Days", texts, staged_checkins, "energy")
    assert actual == [[(number,)] for number in cases.values()]


def test_watch_notes_accept_locale_specific_number_formats(spark):
    cases = {
        "6,8": (6.8, 68),
        "8\N{NARROW NO-BREAK SPACE}450": (None, 8450),
        "8450.0": (8450.0, 84500),
        "-58 bpm": (None, 58),
        "2147483648": (2147483648.0, None),
        "none": (None, None),
    }
    texts = [make_front_matter(sleep_h=text, steps=text) for text in cases]
    actual = parse_notes(spark, "Health", texts, staged_health, "sleep_h", "steps")
    assert actual == [[numbers] for numbers in cases.values()]


@pytest.mark.parametrize("padding", ["\n", " ", "-\n", "x", ", "])
def test_parses_heavily_padded_notes(spark, padding):
    filler = padding * 1_000_000
    text = f"---\nsteps: 7{filler}y\nresting_hr: 50\n---\n{filler}\nend\n- Run:: {'1 km, ' * 50_000}30 min"
    logbook_df = logbook.from_notes(
        make_notes_df(spark, {"Health/2026-01-12.md": text})
    )
    assert rows(logbook_df, "resting_hr", "duration_min") == [
        (50.0, None),
        (None, 30.0),
    ]


def test_single_pass_logbook_matches_union_of_staged_tables(spark, tmp_path):
    tables = Lineage(spark, write_messy_feeds(tmp_path))
    staged_dfs = (tables.checkins, tables.health, tables.sets, tables.workouts)
    union_df = logbook.union_tables(
        dict(zip(staging.NOTE_TABLES, staged_dfs, strict=True))
    )
    assert_same_rows(rows(tables.logbook, *union_df.columns), rows(union_df))
