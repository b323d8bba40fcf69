"""Tests for the audits against hand-computed results. The invalid notes are synthetic."""

from datetime import date, datetime

from daybook import schemas
from daybook.operators import audits, logbook
from tests.support import frame, make_front_matter, make_note, make_notes_df, rows


def march_date(day: int) -> date:
    return date(2026, 3, day)


def test_duplicate_notes_ignore_line_endings_when_counting_distinct_texts(spark):
    files = {
        "Days/2026-03-01.md": "a\n",
        "Days/2026-03-01 2.md": "a\r\n",
        "Health/2026-03-01.md": "a\n",
    }
    files |= {"Workouts/2026-03-01.md": "", "Workouts/2026-03-01 evening.md": ""}
    assert rows(audits.find_duplicate_day_notes(make_notes_df(spark, files))) == [
        (1, "Days", march_date(1), 2, 1, "2026-03-01 2.md", "2026-03-01.md")
    ]


def test_unparseable_values_depend_on_note_type(spark):
    text = make_front_matter(
        sleep_h="7,5", steps="lots", kcal_rest="3e9", mood="", energy=99
    )
    paths = ["Days/2026-03-01.md", "Health/2026-03-01.md", "Goals.md", "Plan.md"]
    notes_df = make_notes_df(spark, dict.fromkeys(paths, text))
    assert rows(
        audits.find_unparseable_values(notes_df), "note_path", "entry_value"
    ) == [
        ("Days/2026-03-01.md", "7,5"),
        ("Goals.md", "3e9"),
        ("Health/2026-03-01.md", "lots"),
    ]


def test_distinguishes_wrong_year_from_late_edit(spark):
    names = ["2025-01-03", "2026-12-30", "2026-01-03", "2025-12-30", "2025-06-01"]
    notes = [
        make_note(f"Days/{name}.md", "", saved_at=datetime(2026, 1, 3, 8))
        for name in names
    ]
    assert rows(
        audits.find_misdated_notes(frame(spark, notes, schemas.JOURNAL_NOTES)),
        "date",
        "likely_date",
    ) == [
        (date(2025, 1, 3), date(2026, 1, 3)),
        (date(2026, 12, 30), date(2025, 12, 30)),
    ]


def test_distinguishes_decimal_comma_from_unspaced_set_separator(spark):
    text = "- Squat:: 72,5x4, 70x5, 1,25 kg x 9\n- Row:: 60x8,60x8\n- Dips:: 10,8\n- Chin-ups:: 10, 5x4"
    result_df = audits.find_decimal_comma_splits(
        make_notes_df(spark, {"Workouts/2026-03-01.md": text})
    )
    assert rows(result_df, "exercise", "sets", "first_weight") == [("squat", 2, "72,5")]


def test_detects_decimal_comma_immediately_after_complete_set(spark):
    text = "- A:: 60x8,62,5x6\n- B:: 62,5x6,62,5x6,62,5x5\n- C:: 60x8,60x8"
    result_df = audits.find_decimal_comma_splits(
        make_notes_df(spark, {"Workouts/2026-03-01.md": text})
    )
    assert rows(result_df, "exercise", "sets", "first_weight") == [
        ("a", 1, "62,5"),
        ("b", 3, "62,5"),
    ]


def test_reconciles_gym_log_with_watch(spark):
    files = {
        "Workouts/2026-03-01.md": "- Squat:: oops",
        "Workouts/2026-03-02.md": "- Squat:: 60x5, 60x5",
        "Health/2026-03-02.md": "- OBWÓD SIŁOWY:: 40 min\n- Run:: 20 min",
        "Health/2026-03-03.md": "- Core strength:: a while",
        "Health/2026-03-04.md": "- silownia:: 30 min",
    }
    assert rows(
        audits.reconcile_gym_log_with_watch(
            logbook.from_notes(make_notes_df(spark, files))
        )
    ) == [
        (1, march_date(1), "log_only", 0, 0, None, False),
        (1, march_date(2), "both", 2, 1, 40, True),
        (1, march_date(3), "watch_only", 0, 1, None, True),
    ]
