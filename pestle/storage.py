"""Utilities for folders and small control files on the cluster's shared file system."""

import tempfile
import uuid
from functools import cache
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def join_path(folder: str, *segments: str) -> str:
    """Join path segments; works for URIs too."""
    return "/".join([str(folder).rstrip("/"), *segments])


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession | SparkContext, location: str):
        self.location = str(location)
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self.file_system = self.path().getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, *segments: str) -> JavaObject:
        """Return the Hadoop path of the folder or of an entry under it."""
        return self._to_path(join_path(self.location, *segments))

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self.file_system.exists(self.path(name))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self.file_system.exists(self.path()):
            return []
        # A stream writes thousands of versions, so fetch them in one JVM call instead of one call per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self.file_system.listStatus(self.path())
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the file system's clock."""
        entries = self.file_system.listStatus(self.path())
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self.file_system.open(self.path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_path = self._draft(name, text)
        if self.has(name) or not self.file_system.rename(temp_path, self.path(name)):
            raise FileExistsError(join_path(self.location, name))

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a small file without exposing a partial write to readers."""
        hadoop = self._jvm.org.apache.hadoop.fs
        options = SparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self.file_system.getUri(), self.file_system.getConf()
        )
        context.rename(self._draft(name, text), self.path(name), options)

    def take_in(self, source: str, name: str) -> None:
        """Move the files in the folder ``source`` into the subfolder ``name``, alongside any existing files."""
        source_path = self._to_path(source)
        target_path = self.path(name)
        moves = [(source_path, target_path)]
        if self.file_system.exists(target_path):
            files = [
                entry.getPath() for entry in self.file_system.listStatus(source_path)
            ]
            moves = [(file, self.path(name, file.getName())) for file in files]
        elif not self.file_system.exists(target_path.getParent()):
            self.file_system.mkdirs(target_path.getParent())
        for src, dst in moves:
            if not self.file_system.rename(src, dst):
                raise OSError(f"could not move {src} to {dst}")

    def _draft(self, name: str, text: str) -> JavaObject:
        temp_path = self.path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path


class OwnedPath:
    """A file or folder with a unique name generated by this run. Only these paths are ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = join_path(parent.location, self.name)
        self._file_system = parent.file_system
        self._path = parent.path(self.name)

    def touch(self) -> None:
        """Create or overwrite the path as an empty file, updating its modification time."""
        self._file_system.create(self._path, True).close()

    def make_temporary_folder(self) -> None:
        """Create the path as a folder that is deleted when the application exits."""
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._file_system.delete(self._path, True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under the shared checkpoint directory. It is deleted when the application exits."""
    scratch_path = _create_scratch_path(spark, purpose)
    scratch_path.make_temporary_folder()
    return scratch_path.location


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, a
    Parquet table also gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    return _write_and_read(
        spark, rows, join_path(create_scratch_folder(spark, purpose), "rows")
    )


class Scratch:
    """Context manager for scratch tables (see :func:`materialize`) that are deleted on exit or when released.

    Any result needed after the ``with`` block must be materialized or published before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, OwnedPath]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        while self._tables:
            self._tables.pop()[1].remove()

    def store(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Write the DataFrame to a scratch table and read it back in this instance's Spark session."""
        scratch_path = _create_scratch_path(self._spark, purpose)
        try:
            table = _write_and_read(self._spark, rows, scratch_path.location)
        except Exception:
            scratch_path.remove()
            raise
        self._tables.append((table, scratch_path))
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a table returned by :meth:`store`. It must not be read afterwards."""
        index = next(
            index for index, (stored, _) in enumerate(self._tables) if stored is table
        )
        self._tables.pop(index)[1].remove()

    def replace(self, table: DataFrame, rows: DataFrame, purpose: str) -> DataFrame:
        """Store the next iteration's result, then release the table it was computed from."""
        next_table = self.store(rows, purpose)
        self.release(table)
        return next_table


def _write_and_read(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def _create_scratch_path(spark: SparkSession, purpose: str) -> OwnedPath:
    return OwnedPath(Folder(spark, get_checkpoint_root(spark)), f"pestle-{purpose}")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_local_root(context)


@cache
def _get_local_root(context: SparkContext) -> str:
    """Return a local folder that is deleted on application exit. Does not change the SparkContext's settings."""
    temp_dir = OwnedPath(
        Folder(context, Path(tempfile.gettempdir()).as_uri()), "pestle"
    )
    temp_dir.make_temporary_folder()
    return temp_dir.location
