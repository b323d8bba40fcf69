"""Lease-based locking that allows only one writer per output folder."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from daybook.sources.folders import Folder, TemporaryFolder

log = logging.getLogger(__name__)

LEASE_DURATION = timedelta(minutes=5)

_HEARTBEAT_FILE = "alive"
_RENEWALS_PER_LEASE = 5


class OutputBusyError(RuntimeError):
    """Raised when another run is, or may be, writing to the same output."""


class Lease:
    """A time-limited lock on an output. Expiry is permanent, since another run may have started in the meantime."""

    def __init__(self, folder: Folder, term: timedelta):
        self._folder = folder
        self._seconds = term.total_seconds()
        self._ends = time.monotonic() + self._seconds

    def renew(self) -> None:
        """Write a heartbeat and extend the lease unless it has already expired."""
        started_at = time.monotonic()
        self._folder.touch(_HEARTBEAT_FILE)
        if time.monotonic() < self._ends:
            self._ends = started_at + self._seconds

    def verify(self) -> None:
        """Raise :class:`OutputBusyError` if the lease has expired."""
        if time.monotonic() >= self._ends:
            raise OutputBusyError("the lease on the output has lapsed")


@contextmanager
def sole_writer(
    spark: SparkSession, root: str, term: timedelta = LEASE_DURATION
) -> Iterator[Lease]:
    """Hold an exclusive lease on the output for the duration of the block, or raise :class:`OutputBusyError`.

    Each run writes its own heartbeat file before checking for others, so two runs can never both acquire
    the lease. A background thread renews the heartbeat. A killed run's lease expires after ``term``, so no
    manual cleanup is needed.
    """
    leases_path = f"{root}/leases"
    run_folder = TemporaryFolder(spark, leases_path, "run")
    lease = Lease(run_folder, term)
    stop_event = threading.Event()

    def send_heartbeats() -> None:
        while not stop_event.wait(term.total_seconds() / _RENEWALS_PER_LEASE):
            try:
                lease.renew()
            except Py4JJavaError:
                log.exception("could not renew the lease on %s; trying again", root)

    lease.renew()
    heartbeat_thread = threading.Thread(
        target=send_heartbeats, name="daybook-lease", daemon=True
    )
    heartbeat_thread.start()
    try:
        heartbeats = Folder(spark, leases_path).touched_at(_HEARTBEAT_FILE)
        expiry_cutoff = heartbeats.pop(run_folder.name) - term.total_seconds()
        if any(timestamp > expiry_cutoff for timestamp in heartbeats.values()):
            raise OutputBusyError(f"another run is writing to {root}")
        yield lease
    finally:
        stop_event.set()
        heartbeat_thread.join()
        run_folder.remove()
