"""Command-line interface. Every command exits with 1 on error and 0 otherwise."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import catalog, erasure, load, notes
from daybook.jobs.build import QualityGate
from daybook.jobs.daily import STEPS, DailyRun
from daybook.jobs.snapshots import StaleRunError
from daybook.plans.catalogue import discover_queries
from daybook.plans.lineage import Lineage
from daybook.session import build_session, session_defaults, get_shuffle_conf
from daybook.sources.feeds import Feeds
from daybook.sources.folders import Folder
from daybook.sources.journal_files import write_journal_files
from daybook.sources.lease import OutputBusyError
from daybook.sources.warehouse import Warehouse
from daybook.streaming.food import start_food_budget
from daybook.streaming.notes import (
    seed_exercise_sessions,
    start_exercise_sessions,
    start_note_alerts,
)
from daybook.streaming.runtime import FileStreamSource
from daybook.streaming.settings import start_history
from daybook.streaming.wearables import start_sleep_sessions, start_watch_daily

log = logging.getLogger(__name__)

# A command returns an exit code, or None if it can only fail by raising an exception.
Command = Callable[[SparkSession, argparse.Namespace], int | None]

_SELF_CONTAINED_STREAMS = {
    "watch-daily": start_watch_daily,
    "sleep-sessions": start_sleep_sessions,
    "plan-history": partial(start_history, "plan"),
    "goals-history": partial(start_history, "goals"),
    "note-alerts": start_note_alerts,
}
_STREAMS_WITH_INPUT = ("food-budget", "exercise-sessions")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _stream and args.name in _STREAMS_WITH_INPUT and not args.input:
        parser.error(f"the stream {args.name} needs --input")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        spark = build_session()
        with session_defaults(spark, _shuffle_settings(spark, args)):
            return args.command(spark, args) or 0
    except (OutputBusyError, StaleRunError) as exc:
        log.error("refused: %s", exc)
    except Exception:
        log.exception("the command failed")
    return 1


def _shuffle_settings(spark: SparkSession, args: argparse.Namespace) -> dict[str, str]:
    """Return shuffle settings based on the size of the input feeds.

    Streams and commands without feeds get no overrides, since feed size does not predict their input volume.
    """
    if args.command is _stream or "input" not in args:
        return {}
    return get_shuffle_conf(spark, Folder(spark, args.input).size_in_bytes())


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Do the daily run: extract, import food, update the histories, check and publish."""
    warehouse = Warehouse(spark, args.output)
    notes_df = notes.stored_notes(warehouse) if args.stored_notes else None
    daily_run = DailyRun(
        Feeds(spark, args.input), warehouse, args.run_at, args.gate, notes_df
    )
    daily_run.run(args.last_step)
    return int(daily_run.has_errors())


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge journal folders into the stored notes."""
    with (warehouse := Warehouse(spark, args.output)).exclusive():
        load.scan_journals(warehouse, args.journals, args.run_at, args.time_zone)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge synced saves and deletions into the stored notes."""
    with (warehouse := Warehouse(spark, args.output)).exclusive():
        notes.sync_journals(warehouse, Feeds(spark, args.input))


def _export_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the watch's samples into daily notes among the stored notes."""
    feeds = Feeds(spark, args.input)
    with (warehouse := Warehouse(spark, args.output)).exclusive():
        if args.late:
            watch_notes_df = notes.export_late_watch_notes(
                warehouse, feeds.read("wearable_samples")
            )
        else:
            watch_notes_df = notes.export_watch_notes(
                warehouse, feeds.read("wearable_samples"), args.day
            )
        notes.bootstrap_journals(warehouse, feeds)
        notes.upsert_journal_notes(warehouse, watch_notes_df, args.run_at)
        _export_journal_files(watch_notes_df, args.journals)


def _dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Render the published fact tables as dashboard notes."""
    with (warehouse := Warehouse(spark, args.output)).exclusive():
        notes.bootstrap_journals(warehouse, Feeds(spark, args.input))
        fact_dfs = map(
            warehouse.read, ("daily_facts", "exercise_sessions", "weekly_training")
        )
        old_pages_df = notes.read_stored_dashboards(warehouse)
        new_pages_df = notes.export_dashboards(warehouse, *fact_dfs, args.run_at)
        _export_journal_files(
            new_pages_df.unionByName(
                notes.build_retired_page_notices(old_pages_df, new_pages_df)
            ),
            args.journals,
        )


def _erase(spark: SparkSession, args: argparse.Namespace) -> int:
    """Erase people from the stored tables for good. Fails for as long as earlier versions are left to delete."""
    remaining_versions = erasure.erase_people(
        Warehouse(spark, args.output), spark.read.parquet(args.people)
    )
    print(*remaining_versions, sep="\n")
    return int(bool(remaining_versions))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in an inbox."""
    warehouse = Warehouse(spark, args.output)
    source = FileStreamSource(
        args.inbox,
        args.files_per_batch,
        args.poll_seconds and timedelta(seconds=args.poll_seconds),
    )
    if args.name == "food-budget":
        lineage = Lineage(spark, args.input, args.run_at)
        lineage.materialize("settings_periods")
        query = start_food_budget(
            source, warehouse, lineage.people, lineage.settings_periods
        )
    elif args.name == "exercise-sessions":
        seed_exercise_sessions(warehouse, Feeds(spark, args.input))
        query = start_exercise_sessions(source, warehouse)
    else:
        query = _SELF_CONTAINED_STREAMS[args.name](source, warehouse)
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or save all of them."""
    _show_or_save(
        discover_queries(args.run_at)[args.name](spark, args.input), args.save
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the staged and fact tables that runs have stored, and show its first rows or save all of them."""
    _show_or_save(catalog.sql(Warehouse(spark, args.output), args.statement), args.save)


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _export_journal_files(notes_df: DataFrame, journals_dir: str | None) -> None:
    if journals_dir:
        log.info(
            "saved %d notes under %s",
            write_journal_files(notes_df, journals_dir),
            journals_dir,
        )


def _parse_naive_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError("give the local time without a zone")
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    shared_options = {
        "--input": {"required": True, "help": "folder with the input feeds"},
        "--output": {"required": True, "help": "folder of the stored tables"},
        "--run-at": {
            "type": _parse_naive_datetime,
            "default": datetime.now(),
            "help": "time of the run (default: now)",
        },
    }
    parser = argparse.ArgumentParser(
        prog="daybook", description="Food, sleep, training and mood analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    run = add_command("run", _run, "--input", "--output", "--run-at")
    run.add_argument(
        "--gate",
        type=QualityGate,
        choices=list(QualityGate),
        default=QualityGate.PERSON,
        help="what an error holds back",
    )
    run.add_argument(
        "--stored-notes",
        action="store_true",
        help="read what scan, sync and export-watch have stored",
    )
    run.add_argument(
        "--last-step", choices=STEPS, default=STEPS[-1], help="stop after this step"
    )

    scan = add_command("scan", _scan, "--output", "--run-at")
    scan.add_argument(
        "--journals", required=True, help="folder with one journal per person id"
    )
    scan.add_argument(
        "--time-zone",
        help="zone of the clocks that stamp synced saves (default: the session's)",
    )

    add_command("sync", _sync, "--input", "--output")

    watch = add_command(
        "export-watch", _export_watch, "--input", "--output", "--run-at"
    )
    day_filter_group = watch.add_mutually_exclusive_group()
    day_filter_group.add_argument(
        "--day", type=date.fromisoformat, help="only this day"
    )
    day_filter_group.add_argument(
        "--late",
        action="store_true",
        help="only the days with samples that synced late",
    )
    for export_parser in (
        watch,
        add_command("dashboards", _dashboards, "--input", "--output", "--run-at"),
    ):
        export_parser.add_argument(
            "--journals", help="also save the notes as files in these journals"
        )

    stream = add_command("stream", _stream, "--output", "--run-at")
    stream.add_argument(
        "name", choices=[*_SELF_CONTAINED_STREAMS, *_STREAMS_WITH_INPUT]
    )
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--input",
        help=f"folder with the input feeds, for {' and '.join(_STREAMS_WITH_INPUT)}",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    stream.add_argument(
        "--poll-seconds", type=float, help="keep running and look for files this often"
    )

    query = add_command("query", _query, "--input", "--run-at")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    sql = add_command("sql", _sql, "--output")
    sql.add_argument("statement", help=f"may name {', '.join(catalog.TABLE_NAMES)}")
    for command_parser in (query, sql):
        command_parser.add_argument(
            "--save", help="new folder to write the result to as Parquet"
        )

    erase = add_command("erase", _erase, "--output")
    erase.add_argument(
        "--people",
        required=True,
        help="Parquet table with the person_id of everyone to erase",
    )
    return parser
