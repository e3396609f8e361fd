"""Output targets that each run overwrites, either in full or by partition."""

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.errors import NotPublishedError
from pestle.operators.frames import cached
from pestle.sinks.versions import Manifest, VersionStore
from pestle.storage import Folder, join_path
from pestle.threads import map_concurrently

logger = logging.getLogger(__name__)

RUNS_DIR = "_runs"


class Target:
    """A Parquet or CSV output that each run overwrites in full."""

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        self.versions = VersionStore(spark, location, file_format)

    def read(self) -> DataFrame:
        """Read the output of the last committed run. Row order is not guaranteed."""
        manifest = self.versions.require_current()
        return self.versions.read(manifest.schema, *manifest.layers)

    def read_in_order(self) -> DataFrame:
        """Read the rows in their published order. This requires a sort because Spark reads large files first."""
        file_name = F.col("_metadata.file_name")
        part_number = F.regexp_extract(file_name, "^part-([0-9]+)", 1).cast("int")
        sort_key = F.struct(
            part_number,
            file_name,
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        return (
            self.read().withColumn("_place", sort_key).orderBy("_place").drop("_place")
        )

    def current_folder(self) -> str:
        """Return the data folder of the last committed run. Its file names sort in row order."""
        return join_path(
            self.versions.location, self.versions.require_current().layers[-1].name
        )


class Publication:
    """Stages writes to targets in the same folder and commits them atomically when the ``with`` block succeeds.

    The commit point is the creation of a single file that lists every target's new version. If a run
    fails before then, all targets stay on their previous version.
    """

    def __init__(self):
        self._staged: list[tuple[VersionStore, Manifest]] = []

    def __enter__(self) -> "Publication":
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None and self._staged:
            self._commit()

    def stage(self, df: DataFrame, *targets: Target) -> DataFrame:
        """Compute ``df`` once and stage it to each target, preserving row order. Return the first target's copy."""
        locations = [store.location for store, _ in self._staged] + [
            target.versions.location for target in targets
        ]
        if (
            not targets
            or len(set(locations)) < len(locations)
            or len(set(map(_parent, locations))) > 1
        ):
            raise ValueError(
                f"expected one or more different targets in the same folder, got {locations}"
            )
        with cached(df) if len(targets) > 1 else nullcontext():
            layers = map_concurrently(
                df.sparkSession, lambda target: target.versions.stage(df), targets
            )
        for target, layer in zip(targets, layers, strict=True):
            self._staged.append((target.versions, Manifest(df.schema, [layer])))
        return targets[0].versions.read(df.schema, layers[0])

    def _commit(self) -> None:
        first_store, _ = self._staged[0]
        folders = [
            join_path(store.location, manifest.layers[0].name)
            for store, manifest in self._staged
        ]
        # A single target needs no run file because its manifest is already the only commit point.
        run_file = (
            join_path("..", RUNS_DIR, f"{uuid.uuid4().hex}.json")
            if len(folders) > 1
            else None
        )
        for store, manifest in self._staged:
            store.commit(replace(manifest, run_file=run_file))
        if run_file:
            Folder(first_store.spark, first_store.location).create_text(
                run_file, json.dumps(folders)
            )
        for folder, (_, manifest) in zip(folders, self._staged, strict=True):
            logger.info("published %d rows to %s", manifest.layers[0].row_count, folder)


def publish(df: DataFrame, *targets: Target) -> DataFrame:
    """Overwrite all targets with ``df`` in one :class:`Publication` and return the rows read back from the first."""
    with Publication() as publication:
        return publication.stage(df, *targets)


def _parent(location: str) -> str:
    return location.rstrip("/").rpartition("/")[0]


class PartitionedTarget:
    """An output partitioned by one column, where a run can overwrite individual partitions."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        column: str,
        file_format: str = "parquet",
    ):
        self.versions = VersionStore(spark, location, file_format)
        self.column = column

    def replace(
        self, df: DataFrame, partitions: Iterable[int | str | date] | None = None
    ) -> None:
        """Overwrite the given partitions, or all by default. Those with no rows in ``df`` become empty."""
        partition_values = (
            None if partitions is None else sorted({str(value) for value in partitions})
        )
        previous_manifest = (
            None if partition_values is None else self.versions.current()
        )
        if partition_values is not None:
            df = df.filter(self._is_one_of(partition_values, df))
        # Rebalance to write each small partition as one file while splitting large ones across tasks.
        staged_layer = self.versions.stage(
            df.hint("rebalance", self.column), partition_by=[self.column]
        )
        retained_layers = [
            layer
            for layer in (previous_manifest.layers if previous_manifest else ())
            if layer.partitions is None
            or not set(layer.partitions) <= set(partition_values)
        ]
        self.versions.commit(
            Manifest(
                df.schema,
                [*retained_layers, replace(staged_layer, partitions=partition_values)],
            )
        )
        logger.info(
            "published %d rows to %s",
            staged_layer.row_count,
            join_path(self.versions.location, staged_layer.name),
        )

    def read(self) -> DataFrame:
        """Read the latest committed version of every partition."""
        manifest = self.versions.require_current()
        layer_dfs, overwritten_partitions = [], []
        for layer in reversed(manifest.layers):
            df = self.versions.read(manifest.schema, layer)
            layer_dfs.append(
                df.filter(
                    F.col(self.column).isNull()
                    | ~self._is_one_of(overwritten_partitions, df)
                )
            )
            overwritten_partitions.extend(layer.partitions or ())
        return reduce(DataFrame.unionByName, layer_dfs)

    def current_folder(self, value: int | str | date) -> str:
        """Return the current folder of a partition. The folder exists only if the partition has rows."""
        layers = self.versions.require_current().layers
        matching_layers = [
            layer
            for layer in layers
            if layer.partitions is None or str(value) in layer.partitions
        ]
        if not matching_layers:
            raise NotPublishedError(
                f"{self.column} {value} has not been published to {self.versions.location}"
            )
        return join_path(
            self.versions.location, matching_layers[-1].name, f"{self.column}={value}"
        )

    def _is_one_of(self, values: Sequence[str], df: DataFrame) -> Column:
        data_type = df.schema[self.column].dataType
        return F.col(self.column).isin(
            [F.lit(value).cast(data_type) for value in values]
        )
