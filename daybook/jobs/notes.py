"""Jobs that write notes: synced changes, daily watch notes and dashboards."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from daybook import journal, schemas
from daybook.analytics import dashboards
from daybook.functions.dates import timestamp_ntz_literal
from daybook.operators import sync, watch
from daybook.operators.days import PERSON_DAY_KEY
from daybook.skew import skew_join
from daybook.sources.feeds import Feeds
from daybook.sources.scratch import materialize
from daybook.sources.warehouse import Warehouse

_RETIRED_PAGE_NOTICE = "This page no longer applies and can be deleted.\n"


def stored_notes(warehouse: Warehouse) -> DataFrame:
    """Return the stored journal notes, excluding deleted ones."""
    if not (table := warehouse.table("journal_notes")).exists():
        raise FileNotFoundError(
            f"no notes are stored under {warehouse.root}; scan or sync the journals first"
        )
    return sync.existing_notes(table.read()).select(*schemas.SYNCED_NOTES)


def bootstrap_journals(warehouse: Warehouse, feeds: Feeds) -> None:
    """Initialize the notes table from the optional ``journal_notes`` feed, unless the table already exists."""
    if not (table := warehouse.table("journal_notes")).exists():
        table.replace(feeds.read_optional("journal_notes"))


def sync_journals(warehouse: Warehouse, feeds: Feeds) -> None:
    """Merge the ``note_changes`` feed into the stored notes."""
    bootstrap_journals(warehouse, feeds)
    merge_changes(warehouse, feeds.read("note_changes"))


def merge_changes(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Apply saves and deletions to the stored notes. Batches may arrive out of order or be replayed."""
    table = warehouse.table("journal_notes")
    affected_partitions = table.partitions_of(changes_df)
    existing_df = table.read(
        matching=changes_df.select(sync.FILE).distinct(),
        within=affected_partitions.__contains__,
    )
    table.upsert(sync.winning_changes(existing_df, changes_df))


def upsert_journal_notes(
    warehouse: Warehouse, notes_df: DataFrame, saved_at: datetime
) -> None:
    """Upsert notes by exact path, regardless of the stored ``saved_at``. Notes with unchanged text are skipped."""
    table = warehouse.table("journal_notes")
    columns = [*sync.FILE, "note_text"]
    existing_df = table.read(within=table.partitions_of(notes_df).__contains__)
    table.upsert(
        notes_df.select(columns)
        .join(existing_df, columns, "left_anti")
        .withColumn("saved_at", timestamp_ntz_literal(saved_at))
    )


def export_watch_notes(
    warehouse: Warehouse, samples_df: DataFrame, day: date | None = None
) -> DataFrame:
    """Overwrite the watch notes for ``day``, or for all days if omitted, and return the written notes."""
    table = warehouse.table("watch_notes")
    device_samples_df = watch.device_samples(samples_df)
    if day is None:
        table.replace(watch.render_notes(device_samples_df, one_pass=True))
        return table.read()
    day_filter = col("date") == day
    table.revise(
        table.read().filter(day_filter),
        watch.render_notes(device_samples_df.filter(day_filter)),
    )
    return table.read().filter(day_filter)


def export_late_watch_notes(warehouse: Warehouse, samples_df: DataFrame) -> DataFrame:
    """Regenerate and return only the watch notes for days with late-arriving samples."""
    table = warehouse.table("watch_notes")
    device_samples_df = watch.device_samples(samples_df)
    late_days_df = materialize(
        device_samples_df.filter(watch.is_late()).select(PERSON_DAY_KEY).distinct(),
        "late-days",
    )
    table.upsert(
        watch.render_notes(
            skew_join(device_samples_df, late_days_df, PERSON_DAY_KEY, "left_semi")
        )
    )
    return table.read(matching=late_days_df)


def export_dashboards(
    warehouse: Warehouse,
    daily_df: DataFrame,
    sessions_df: DataFrame,
    weekly_df: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Render the fact tables as dashboard notes in the stored journals, and return those notes.

    Only pages whose text has changed are written. This job owns the dashboard folder and removes obsolete
    pages from it. People without a journal, such as closed accounts, are skipped.
    """
    table = warehouse.table("journal_notes")
    old_pages_df = read_stored_dashboards(warehouse)
    non_dashboard_notes_df = stored_notes(warehouse).filter(
        f"NOT startswith(note_path, '{journal.DASHBOARDS}/')"
    )
    rendered_df = dashboards.render_dashboard_notes(daily_df, sessions_df, weekly_df)
    pages_df = skew_join(
        rendered_df,
        non_dashboard_notes_df.select("person_id").distinct(),
        ["person_id"],
    )
    timestamped_df = pages_df.join(old_pages_df, [*sync.FILE, "note_text"], "left")
    table.revise(
        old_pages_df,
        timestamped_df.withColumn(
            "saved_at", coalesce("saved_at", timestamp_ntz_literal(run_at))
        ),
    )
    return read_stored_dashboards(warehouse)


def read_stored_dashboards(warehouse: Warehouse) -> DataFrame:
    """Read the current dashboard pages from the stored journals."""
    return warehouse.table("journal_notes").read(within=journal.DASHBOARDS.__eq__)


def build_retired_page_notices(
    old_pages_df: DataFrame, new_pages_df: DataFrame
) -> DataFrame:
    """Build notices to overwrite obsolete pages, since Daybook never deletes journal files."""
    return old_pages_df.join(new_pages_df, sync.FILE, "left_anti").withColumn(
        "note_text", lit(_RETIRED_PAGE_NOTICE)
    )
