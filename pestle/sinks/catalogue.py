"""A catalogue file at a fixed path that external tools use to locate the retained copies of each report."""

import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from pestle.storage import Folder, OwnedPath, join_path

CATALOGUE_FILE = "catalogue.json"
RUN_PREFIX = "copies"


class Catalogue:
    """``<location>/catalogue.json``, with one JSON object per line and copy. Expects one writer at a time.

    Each run publishes into a new folder, and replacing the catalogue makes all its copies current at once.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._made_here: list[OwnedPath] = []

    def entries(self) -> list[dict]:
        """Return the entries for the retained copies, oldest run first."""
        text = (
            self._folder.read_text(CATALOGUE_FILE)
            if self._folder.has(CATALOGUE_FILE)
            else ""
        )
        return [json.loads(line) for line in text.splitlines()]

    def add_run(
        self, run_at: datetime, publish: Callable[[str], Sequence[dict]], keep_runs: int
    ) -> None:
        """Publish and register a run, unless this run or a later one is already in the catalogue.

        ``publish`` writes the report copies to the given folder and returns their metadata.
        Only the latest ``keep_runs`` runs are retained. Files of older runs are deleted if this instance
        created them; those from an earlier application are left in place and reported by :meth:`expired`.
        """
        if keep_runs < 1:
            raise ValueError("keep_runs must be at least 1")
        entries, run_timestamp = self.entries(), run_at.isoformat(
            timespec="microseconds"
        )
        if entries and entries[-1]["run_at"] >= run_timestamp:
            return
        run_dir = OwnedPath(self._folder, RUN_PREFIX)
        entries += [
            {**metadata, "run_at": run_timestamp, "run": run_dir.name}
            for metadata in publish(run_dir.location)
        ]
        retained_runs = list(dict.fromkeys(entry["run"] for entry in entries))[
            -keep_runs:
        ]
        retained_entries = [
            entry | {"is_current": entry["run"] == run_dir.name}
            for entry in entries
            if entry["run"] in retained_runs
        ]
        self._folder.replace_text(
            CATALOGUE_FILE,
            "".join(json.dumps(entry) + "\n" for entry in retained_entries),
        )
        self._made_here.append(run_dir)
        while len(self._made_here) > keep_runs:
            self._made_here.pop(0).remove()

    def expired(self) -> list[str]:
        """Return the run folders that predate the last catalogue write and are not listed in it."""
        if not self._folder.has(CATALOGUE_FILE):
            return []
        retained_runs = {entry["run"] for entry in self.entries()}
        mtimes = self._folder.modification_times()
        unlisted_runs = [
            name
            for name in mtimes
            if name.startswith(RUN_PREFIX) and name not in retained_runs
        ]
        return [
            join_path(self._folder.location, name)
            for name in unlisted_runs
            if mtimes[name] < mtimes[CATALOGUE_FILE]
        ]
