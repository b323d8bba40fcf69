"""Run timestamp defaults and helpers.

Results never depend on the system clock. The current date is always passed in, so runs are reproducible.
"""

from datetime import date, datetime, timedelta

RUN_AT = datetime(2026, 3, 31, 6, 0)
"""Default run timestamp for the built-in queries."""

_HOLDOUT_PERIOD = timedelta(days=30)


def holdout_start(run_at: datetime) -> date:
    """Return the first date of the holdout period. Models train on earlier dates and are evaluated on the rest."""
    return run_at.date() - _HOLDOUT_PERIOD
