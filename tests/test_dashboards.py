"""Tests for rendering and exporting dashboard notes."""

from datetime import date

from daybook import schemas
from daybook.analytics import dashboards
from daybook.clock import RUN_AT
from daybook.jobs import notes
from tests.support import frame, make_notes_df, rows

DAY = date(2026, 3, 2)


def session(exercise, day=DAY, person=1, change=None):
    return person, day, exercise, 2, 10, 600.0, 60.0, 70.04, change, None


def extract_table_cells(pages, section):
    """Return the person ID and cells of each Markdown table row in a dashboard section."""
    return sorted(
        (person_id, *line[2:-2].split(" | "))
        for person_id, path, text in pages
        if path.startswith(f"Dashboards/{section}/")
        for line in text.splitlines()
        if line.startswith("| 2")
    )


def test_renders_lift_page_markdown(spark):
    sessions = [session("a|b", date(2026, 3, 9), change=-2.25), session("a|b")]
    [(text,)] = rows(
        dashboards.render_lift_pages(frame(spark, sessions, schemas.EXERCISE_SESSIONS)),
        "note_text",
    )
    assert text == (
        "# a/b in 2026\n\n"
        "- Sessions: 2\n"
        "- Best estimated one-rep max (kg): 70.0\n\n"
        "| Day | Sets | Reps | Top weight (kg) | One-rep max (kg) | Change (kg) |\n"
        "|---|---|---|---|---|---|\n"
        "| 2026-03-02 | 2 | 10 | 60.0 | 70.0 | – |\n"
        "| 2026-03-09 | 2 | 10 | 60.0 | 70.0 | -2.3 |\n"
    )


def test_exercise_names_map_to_safe_unique_filenames(spark):
    names = ["../../plan", "a/b", "a b", "a-b", "", "ż" * 500, "ż" * 501, "🙂"]
    pages_df = dashboards.render_lift_pages(
        frame(spark, map(session, names), schemas.EXERCISE_SESSIONS)
    )
    filenames = {
        path.removeprefix("Dashboards/Lifts/2026/")
        for (path,) in rows(pages_df, "note_path")
    }
    assert len(filenames) == len(names)
    assert all(
        "/" not in filename and len(filename.encode()) < 255 for filename in filenames
    )


def test_export_removes_stale_pages_and_preserves_other_notes(spark, warehouse):
    warehouse.table("journal_notes").replace(make_notes_df(spark, {"Plan.md": "mine"}))
    daily_df, weekly_df = (
        schemas.create_empty_df(spark, schema)
        for schema in (schemas.DAILY_FACTS, schemas.WEEKLY_TRAINING)
    )
    for exercise in ("sqat", "squat"):
        sessions_df = frame(
            spark,
            [session(exercise), session(exercise, person=2)],
            schemas.EXERCISE_SESSIONS,
        )
        notes.export_dashboards(warehouse, daily_df, sessions_df, weekly_df, RUN_AT)
    stored_rows = rows(notes.stored_notes(warehouse), "person_id", "note_text")
    assert [(person_id, text.splitlines()[0]) for person_id, text in stored_rows] == [
        (1, "# squat in 2026"),
        (1, "mine"),
    ]
