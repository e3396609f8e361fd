"""The directory layout of a job's outputs."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from pestle.sinks.catalogue import Catalogue
from pestle.sinks.incremental import AppendOnlyTable, KeyedTable
from pestle.sinks.lock import run_lock
from pestle.sinks.targets import PartitionedTarget, Target
from pestle.sinks.versions import VERSION_NAME_PATTERN, VersionStore
from pestle.storage import Folder, join_path, create_scratch_folder

CHECKPOINT_DIR = "_checkpoint"
# Target paths are either <job>/<target> or <job>/<window>/<target>.
MAX_TARGET_DEPTH = 3


class Outputs:
    """The output targets of one job, all under ``<output_dir>/<job_name>``.

    Without an ``output_dir``, this is a trial run: it writes to a new scratch folder that exists for
    the lifetime of the Spark application.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job_name: str):
        self.spark = spark
        self.location = join_path(
            output_dir or create_scratch_folder(spark, "trial"), job_name
        )

    def table(self, name: str = "table") -> Target:
        """Return a Parquet target."""
        return Target(self.spark, join_path(self.location, name))

    def csv(self, name: str = "csv") -> Target:
        """Return a CSV target."""
        return Target(self.spark, join_path(self.location, name), "csv")

    def partitioned(
        self, column: str, file_format: str = "parquet"
    ) -> PartitionedTarget:
        """Return a target partitioned by the given column."""
        return PartitionedTarget(
            self.spark, join_path(self.location, f"by_{column}"), column, file_format
        )

    def keyed(
        self, keys: Sequence[str], name: str = "table", partition_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(
            self.spark, join_path(self.location, name), keys, partition_by=partition_by
        )

    def append_only(self, name: str = "table") -> AppendOnlyTable:
        """Return an append-only table."""
        return AppendOnlyTable(self.spark, join_path(self.location, name))

    def lock(self) -> AbstractContextManager[None]:
        """Return a context manager that holds the job's run lock."""
        return run_lock(self.spark, join_path(self.location, "_lock"))

    def stream_checkpoint(self) -> str:
        """Return the checkpoint location for a streaming job's offsets and state.

        Raises ``FileNotFoundError`` if outputs exist without a checkpoint: batch ids would restart,
        and the existing tables would skip the new batches as already committed.
        """
        entries = Folder(self.spark, self.location).names()
        if entries and CHECKPOINT_DIR not in entries:
            raise FileNotFoundError(
                f"{self.location} has lost its {CHECKPOINT_DIR}; start over in a new output folder"
            )
        return join_path(self.location, CHECKPOINT_DIR)


def current_folder(spark: SparkSession, target_dir: str) -> str:
    """Return the data folder of a target's current version, which must consist of a single layer."""
    layer, *extra_layers = VersionStore(spark, target_dir).require_current().layers
    if extra_layers:
        raise ValueError(f"{target_dir} is updated in layers; read it through Outputs")
    return join_path(target_dir, layer.name)


def list_superseded_versions(spark: SparkSession, output_dir: str) -> list[str]:
    """List the folders under ``output_dir`` that are no longer referenced, for a retention job to delete."""
    folders = _walk_folders(spark, output_dir, MAX_TARGET_DEPTH)
    superseded_per_folder = (
        (*VersionStore(spark, folder).superseded(), *Catalogue(spark, folder).expired())
        for folder in folders
    )
    return sorted(version for versions in superseded_per_folder for version in versions)


def _walk_folders(spark: SparkSession, location: str, depth: int) -> Iterator[str]:
    for name in Folder(spark, location).names() if depth else ():
        if not name.startswith("_") and not VERSION_NAME_PATTERN.fullmatch(name):
            yield join_path(location, name)
            yield from _walk_folders(spark, join_path(location, name), depth - 1)
