"""A lease-based distributed lock that prevents concurrent runs of a job."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from pestle.errors import RunActiveError
from pestle.storage import Folder, OwnedPath

logger = logging.getLogger(__name__)

LEASE_DURATION = timedelta(minutes=2)
RENEWALS_PER_LEASE = 4


@contextmanager
def run_lock(
    spark: SparkSession, location: str, lease: timedelta = LEASE_DURATION
) -> Iterator[None]:
    """Hold the lock for the ``with`` block, or raise :class:`RunActiveError` immediately if it is taken.

    Each run creates its own lock file in ``location`` before checking for others, so at least one of
    two racing runs backs off, even on storage without atomic file creation. A heartbeat renews the
    lease while the run is active. The lock file of a killed run expires after ``lease``.
    """
    folder = Folder(spark, location)
    flag = OwnedPath(folder, "run")
    flag.touch()
    finished = threading.Event()
    heartbeat_thread = threading.Thread(
        target=_renew_lease,
        args=(flag, lease / RENEWALS_PER_LEASE, finished),
        daemon=True,
    )
    heartbeat_thread.start()
    try:
        mtimes = folder.modification_times()
        now = mtimes.pop(flag.name)
        if any(now - mtime < lease.total_seconds() for mtime in mtimes.values()):
            raise RunActiveError(f"another run holds the lock in {location}")
        yield
    finally:
        finished.set()
        heartbeat_thread.join()
        flag.remove()


def _renew_lease(
    flag: OwnedPath, interval: timedelta, finished: threading.Event
) -> None:
    while not finished.wait(interval.total_seconds()):
        try:
            flag.touch()
        except Py4JJavaError:
            logger.warning("could not renew the run lock; trying again", exc_info=True)
