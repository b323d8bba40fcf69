"""The daily pipeline: extract journals, import food, update the history tables, validate and publish."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from daybook.jobs import load, snapshots
from daybook.jobs.build import QualityGate, build
from daybook.jobs.concurrency import for_each
from daybook.journal import SETTINGS
from daybook.operators import checks
from daybook.sources.feeds import Feeds
from daybook.sources.folders import Folder
from daybook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Phases run in order. Steps within a phase are independent and run concurrently.
PHASES = (("journals", "food"), ("plan", "goals"), ("facts",))
STEPS = tuple(step for phase in PHASES for step in phase)


class DailyRun:
    """A resumable pipeline run, identified by its run timestamp.

    Each completed step writes a marker under ``runs/`` in the warehouse. Restarting a run skips its
    completed steps, so repeating a finished run is a no-op. Use a later run timestamp to process new
    input. Pass ``notes_df`` to use another source in place of the ``journal_notes`` feed.
    """

    def __init__(
        self,
        feeds: Feeds,
        warehouse: Warehouse,
        run_at: datetime,
        gate: QualityGate = QualityGate.PERSON,
        notes_df: DataFrame | None = None,
    ):
        self._feeds = feeds
        self._warehouse = warehouse
        self._run_at = run_at
        self._gate = gate
        self._notes = notes_df
        self._name = f"{run_at:%Y%m%dT%H%M%S.%f}"
        self._finished_steps = Folder(
            warehouse.spark, f"{warehouse.root}/runs/{self._name}"
        )

    def run(self, last_step: str = STEPS[-1], from_start: bool = False) -> None:
        """Run the pending steps through ``last_step``, also rerunning completed ones if ``from_start`` is set.

        A failure prevents later phases from running.
        """
        selected_steps = STEPS[: STEPS.index(last_step) + 1]
        with self._warehouse.exclusive():
            self._refuse_if_stale()
            finished_steps = [] if from_start else self._finished_steps.names()
            for phase in PHASES:
                for_each(
                    self._warehouse.spark,
                    [
                        s
                        for s in phase
                        if s in selected_steps and s not in finished_steps
                    ],
                    self._do,
                )

    def has_errors(self) -> bool:
        """Return whether the run has completed its quality checks and any of them reported an error."""
        failed_checks_df = self._warehouse.read("quality_report").filter(
            f"status = '{checks.ERROR}'"
        )
        return (
            STEPS[-1] in self._finished_steps.names() and not failed_checks_df.isEmpty()
        )

    def _refuse_if_stale(self) -> None:
        started_runs = Folder(
            self._warehouse.spark, f"{self._warehouse.root}/runs"
        ).names()
        if started_runs and started_runs[-1] > self._name:
            raise snapshots.StaleRunError(
                f"the run time {self._run_at} is older than that of the run {started_runs[-1]}"
            )
        if self._name not in started_runs:
            for setting in SETTINGS:
                snapshots.check_run_not_stale(self._warehouse, setting, self._run_at)

    def _do(self, step: str) -> None:
        warehouse = self._warehouse
        feeds = self._feeds
        run_at = self._run_at
        match step:
            case "journals":
                notes_df = (
                    feeds.read("journal_notes") if self._notes is None else self._notes
                )
                load.extract_journals(warehouse, notes_df, run_at)
            case "food":
                load.import_food(warehouse, feeds, run_at)
            case "plan" | "goals":
                snapshots.snapshot_setting(
                    warehouse, feeds, step, warehouse.read(f"raw_{step}"), run_at
                )
            case "facts":
                build(warehouse, run_at.date(), self._gate)
        self._finished_steps.touch(step)
        log.info("finished step %s of the run at %s", step, run_at)
