"""Tables that are written incrementally, one batch at a time.

Every write carries a monotonically increasing ``position``, such as a batch id or a load number.
Writes at or below the last committed position are skipped, so retries and restarts are idempotent.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestle.operators.joins import KeySet, null_safe_join_condition
from pestle.sinks.versions import Layer, Manifest, VersionStore

logger = logging.getLogger(__name__)

TOMBSTONE_COLUMN = "_deleted"

# Compaction merges the change layers into the snapshot once they reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.25


class IncrementalTable:
    """Base class for tables that track their last committed input position."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: Sequence[str] = ()
    ):
        self.versions = VersionStore(spark, location)
        self.partition_by = partition_by

    @property
    def position(self) -> int | None:
        """The position of the last committed write."""
        manifest = self.versions.current()
        return manifest.position if manifest else None

    @property
    def state(self) -> Mapping[str, object]:
        """The state persisted by the most recent write that supplied one."""
        manifest = self.versions.current()
        return manifest.state if manifest else {}

    def has_reached(self, position: int) -> bool:
        """Return whether a write at or after this position has been committed."""
        last_position = self.position
        return last_position is not None and position <= last_position

    def _commit(
        self,
        retained_layers: Sequence[Layer],
        df: DataFrame,
        position: int,
        state: Mapping | None = None,
    ) -> None:
        layer = self.versions.stage(df, self.partition_by)
        self.versions.commit(
            Manifest(
                df.schema,
                [*retained_layers, layer],
                position,
                self.state if state is None else state,
            )
        )
        logger.info(
            "wrote %d rows to %s at position %d",
            layer.row_count,
            self.versions.location,
            position,
        )


class AppendOnlyTable(IncrementalTable):
    """An incremental table that only supports appends."""

    def __init__(self, spark: SparkSession, location: str, max_layers: int = 32):
        super().__init__(spark, location)
        self.max_layers = max_layers

    def read(self) -> DataFrame:
        """Read the rows of all committed writes."""
        manifest = self.versions.require_current()
        return self.versions.read(manifest.schema, *manifest.layers)

    def append(self, df: DataFrame, position: int) -> None:
        """Append the rows. At ``max_layers``, also compact the smaller half of the layers into the new one."""
        if self.has_reached(position):
            return
        manifest = self.versions.current()
        retained_layers = sorted(
            manifest.layers if manifest else [],
            key=lambda layer: layer.row_count,
            reverse=True,
        )
        if len(retained_layers) >= self.max_layers:
            retained_layers, small_layers = (
                retained_layers[: len(retained_layers) // 2],
                retained_layers[len(retained_layers) // 2 :],
            )
            df = df.unionByName(self.versions.read(manifest.schema, *small_layers))
        self._commit(retained_layers, df, position)


class KeyedTable(IncrementalTable):
    """A merge-on-read table with one row per key, stored as a snapshot plus change layers. Null is a valid key.

    An upsert writes only the changed rows, so its cost scales with the change rather than the table.
    Files are sorted by the first key column so that range scans on it can skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        max_change_layers: int = 8,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, partition_by)
        self.keys = list(keys)
        self.max_change_layers = max_change_layers

    def read(self, key_filter: KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally filtering on the first key column before any shuffle."""
        manifest = self.versions.require_current()
        layer_dfs = [
            self.versions.read(manifest.schema, layer) for layer in manifest.layers
        ]
        snapshot_df, *change_dfs = (
            layer_dfs if key_filter is None else map(key_filter.pick, layer_dfs)
        )
        return self._apply(snapshot_df, change_dfs).drop(TOMBSTONE_COLUMN)

    def replace(
        self, df: DataFrame, position: int, state: Mapping | None = None
    ) -> None:
        """Overwrite the table with the given rows."""
        if not self.has_reached(position):
            self._commit(
                [], df.withColumn(TOMBSTONE_COLUMN, F.lit(False)), position, state
            )

    def upsert(
        self,
        df: DataFrame,
        position: int,
        delete_if: str | None = None,
        state: Mapping | None = None,
    ) -> None:
        """Insert or update rows by key, leaving other keys unchanged. ``df`` must have at most one row per key.

        ``delete_if`` names a boolean column that flags the keys to delete. It is not stored as a data column.
        """
        if self.has_reached(position):
            return
        change_df = (
            df.withColumnRenamed(delete_if, TOMBSTONE_COLUMN)
            if delete_if
            else df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )
        manifest = self.versions.current()
        if manifest is None:
            retained_layers = []
            change_df = change_df.filter(~F.col(TOMBSTONE_COLUMN))
        elif len(manifest.layers) <= self.max_change_layers:
            retained_layers = manifest.layers
        else:
            retained_layers, change_df = self._compact(manifest, change_df)
        self._commit(retained_layers, change_df, position, state)

    def merge(
        self,
        partials_df: DataFrame,
        position: int,
        agg_exprs: Sequence[Column],
        state: Mapping | None = None,
        touched: KeySet | None = None,
    ) -> None:
        """Merge partial aggregates, one row per key, into the stored aggregates.

        ``agg_exprs`` combine the stored and new rows for each key. Stored rows are looked up by the
        first key column, which must not be null; pass its values as ``touched`` if already available.
        ``partials_df`` is evaluated more than once, so persist it if it is expensive to compute.
        """
        if self.has_reached(position):
            return
        if self.versions.current() is not None:
            stored_df = self.read(touched or KeySet(partials_df, self.keys[0])).alias(
                "stored"
            )
            matched_df = stored_df.join(
                partials_df.alias("new"),
                null_safe_join_condition("stored", "new", self.keys),
                "left_semi",
            )
            partials_df = (
                matched_df.unionByName(partials_df).groupBy(*self.keys).agg(*agg_exprs)
            )
        self.upsert(partials_df, position, state=state)

    def _commit(
        self,
        retained_layers: Sequence[Layer],
        df: DataFrame,
        position: int,
        state: Mapping | None = None,
    ) -> None:
        super()._commit(
            retained_layers,
            df.sortWithinPartitions(*self.partition_by, self.keys[0]),
            position,
            state,
        )

    def _compact(
        self, manifest: Manifest, change_df: DataFrame
    ) -> tuple[list[Layer], DataFrame]:
        """Return the layers to retain and the rows to write: one change layer or, at the threshold, a new snapshot."""
        snapshot_layer, *change_layers = manifest.layers
        change_dfs = [
            *(self.versions.read(manifest.schema, layer) for layer in change_layers),
            change_df,
        ]
        if (
            sum(layer.row_count for layer in change_layers)
            < COMPACTION_THRESHOLD * snapshot_layer.row_count
        ):
            return [snapshot_layer], self._newest_per_key(change_dfs)
        return [], self._apply(
            self.versions.read(manifest.schema, snapshot_layer), change_dfs
        )

    def _apply(
        self, snapshot_df: DataFrame, change_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        if not change_dfs:
            return snapshot_df
        latest_df = self._newest_per_key(change_dfs)
        unchanged_df = snapshot_df.alias("old").join(
            latest_df.alias("new"),
            null_safe_join_condition("old", "new", self.keys),
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df.filter(~F.col(TOMBSTONE_COLUMN)))

    def _newest_per_key(self, change_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(change_dfs) == 1:
            return change_dfs[0]
        indexed_dfs = [
            change_df.withColumn("_layer", F.lit(index))
            for index, change_df in enumerate(change_dfs)
        ]
        # Each key has at most one row per layer, so the window partitions stay small.
        recency_window = Window.partitionBy(*self.keys).orderBy(F.desc("_layer"))
        return (
            reduce(DataFrame.unionByName, indexed_dfs)
            .withColumn("_recency", F.row_number().over(recency_window))
            .filter(F.col("_recency") == 1)
            .drop("_layer", "_recency")
        )
