"""Lineage from the input feeds to the derived tables."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daybook.clock import RUN_AT
from daybook.journal import SETTINGS, TARGETS, WEEKDAYS
from daybook.operators import (
    days,
    extract,
    facts,
    food,
    history,
    logbook,
    staging,
    timeline,
)
from daybook.sources.feeds import Feeds, repartition_for_parsing
from daybook.sources.scratch import materialize


class Lineage:
    """Lazily evaluated derived tables for a given input directory and run time.

    Tables are materialized only on request, so each query reads and computes only the columns it needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT):
        self.feeds = Feeds(spark, data_dir)
        self.run_at = run_at
        self.today = run_at.date()

    def materialize(self, table_name: str, partition_by: str | None = None) -> None:
        """Materialize a table for repeated reads. Tables derived from it afterwards use the materialized copy."""
        setattr(
            self,
            table_name,
            materialize(getattr(self, table_name), table_name, partition_by),
        )

    @cached_property
    def people(self) -> DataFrame:
        """Account settings per person."""
        return self.feeds.read("people")

    @cached_property
    def samples(self) -> DataFrame:
        """Raw wearable samples."""
        return self.feeds.read("wearable_samples")

    @cached_property
    def food_entries(self) -> DataFrame:
        """Food diary entries, or an empty DataFrame if the feed is missing."""
        return self.feeds.read_optional("food_entries")

    @cached_property
    def notes(self) -> DataFrame:
        """All journal files."""
        return repartition_for_parsing(self.feeds.read("journal_notes"))

    @cached_property
    def checkins(self) -> DataFrame:
        """Staged day notes."""
        return staging.stage_checkins(extract.raw_checkins(self.notes))

    @cached_property
    def health(self) -> DataFrame:
        """Staged watch notes."""
        return staging.stage_health(extract.raw_health(self.notes))

    @cached_property
    def sets(self) -> DataFrame:
        """Staged sets from the gym log."""
        return staging.stage_sets(extract.raw_sets(self.notes))

    @cached_property
    def workouts(self) -> DataFrame:
        """Staged workout lines from the watch notes."""
        return staging.stage_workouts(extract.raw_workouts(self.notes))

    @cached_property
    def logbook(self) -> DataFrame:
        """All four staged note tables combined, built in a single pass over the notes."""
        return logbook.from_notes(self.notes)

    @cached_property
    def food_days(self) -> DataFrame:
        """Imported food entries aggregated by person and day."""
        return food.daily_food(self.food_entries, self.people)

    @cached_property
    def named_food(self) -> DataFrame:
        """Imported entries that have a food name."""
        return food.named_entries(self.food_entries, self.people)

    @cached_property
    def current_settings(self) -> DataFrame:
        """Current settings parsed from the plan and goals notes."""
        return extract.current_settings(self.feeds.read("journal_notes"))

    @cached_property
    def plan_history(self) -> DataFrame:
        """Version history of each plan, including today's version."""
        return history.build_history(self._observations("plan"), WEEKDAYS)

    @cached_property
    def goals_history(self) -> DataFrame:
        """Version history of each person's targets, including today's version."""
        return history.build_history(self._observations("goals"), TARGETS)

    @cached_property
    def settings_periods(self) -> DataFrame:
        """Plans and targets with their effective date ranges."""
        return timeline.settings_periods(
            *map(self._earlier_observations, SETTINGS), self._observed_now
        )

    @cached_property
    def logged_days(self) -> DataFrame:
        """Metrics for each day with any logged data."""
        return days.logged_days(self.logbook, self.food_days)

    @cached_property
    def calendar(self) -> DataFrame:
        """Logged days with missing dates filled in through today."""
        return timeline.calendar(self.logged_days, self.today)

    @cached_property
    def wellbeing(self) -> DataFrame:
        """Calendar excluding people whose duplicate notes make their ratings or watch metrics ambiguous."""
        return timeline.exclude_people_with_duplicate_notes(self.calendar)

    @cached_property
    def planned_days(self) -> DataFrame:
        """Calendar for all people, with daily status against the plan."""
        return facts.build_training_status(
            self.calendar,
            timeline.settings_periods(self._observations("plan")),
            self.today,
        )

    @cached_property
    def judged_days(self) -> DataFrame:
        """Calendar for all people, with daily status against the plan and nutrition targets."""
        return facts.build_daily_status(
            self.calendar, self.settings_periods, self.today
        )

    @cached_property
    def daily_facts(self) -> DataFrame:
        """Daily fact table."""
        return facts.daily_facts(self.logged_days, self.settings_periods, self.today)

    @cached_property
    def exercise_sessions(self) -> DataFrame:
        """Exercise progression fact table."""
        return facts.exercise_sessions(self.sets)

    @cached_property
    def _observed_now(self) -> DataFrame:
        return history.get_current_observations(self.current_settings, self.run_at)

    def _earlier_observations(self, setting: str) -> DataFrame:
        return history.get_prior_observations(self.feeds.loads(setting), self.run_at)

    def _observations(self, setting: str) -> DataFrame:
        prior_df = self._earlier_observations(setting)
        return prior_df.unionByName(self._observed_now.select(*prior_df.columns))
