"""An incrementally loaded Parquet table, partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.sinks.versions import Manifest, VersionStore
from pestle.sources.extract import DAY_PARTITION_COLUMN
from pestle.sources.loads import INITIAL_WATERMARK, IncrementalLoad
from pestle.storage import Folder, join_path


class DayPartitionedTable:
    """A plain Parquet table laid out as ``<folder>/<name>.parquet/utc_day=<day>``. Assumes a single writer.

    Each load is staged and committed under ``<folder>/_loads`` before its files are moved into the
    table. A failure before the commit leaves the table unchanged; after the commit, the next run
    completes the move.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, timestamp_column: str
    ):
        self._table = Folder(spark, join_path(folder, f"{name}.parquet"))
        self._loads = VersionStore(spark, join_path(folder, "_loads", name))
        self._time = timestamp_column

    @property
    def state(self) -> dict:
        """The latest load's progress, plus ``last_load``, which maps each day to the last load that wrote to it."""
        manifest = self._loads.current()
        return dict(manifest.state) if manifest else {}

    def add(self, load: IncrementalLoad) -> None:
        """Append the next load. Partitions for which it has no rows are left unchanged."""
        self.finish_last_load()
        # Rebalance to write each small partition as one file while splitting large ones across tasks.
        partitioned_df = load.rows.withColumn(
            DAY_PARTITION_COLUMN, F.col(self._time).cast("date")
        ).hint("rebalance", DAY_PARTITION_COLUMN)
        layer = self._loads.stage(
            partitioned_df.sortWithinPartitions(DAY_PARTITION_COLUMN, "order_id"),
            partition_by=[DAY_PARTITION_COLUMN],
        )
        days = [name.partition("=")[2] for name in self._waiting_days(layer.name)]
        last_load_by_day = self.state.get("last_load", {}) | dict.fromkeys(
            days, load.number
        )
        if not last_load_by_day:
            self._declare_columns(load.rows)
        self._loads.commit(
            Manifest(
                partitioned_df.schema,
                [layer],
                load.number,
                {**load.progress, "last_load": last_load_by_day},
            )
        )
        self.finish_last_load()

    def finish_last_load(self) -> None:
        """Move any remaining staged files from the last committed load into the table."""
        manifest = self._loads.current()
        for layer in manifest.layers if manifest else ():
            for partition_dir in self._waiting_days(layer.name):
                self._table.take_in(
                    join_path(self._loads.location, layer.name, partition_dir),
                    partition_dir,
                )

    def _waiting_days(self, version: str) -> list[str]:
        entries = Folder(
            self._loads.spark, join_path(self._loads.location, version)
        ).names()
        return [name for name in entries if name.startswith(f"{DAY_PARTITION_COLUMN}=")]

    def _declare_columns(self, df: DataFrame) -> None:
        """Write an empty Parquet file so that readers can infer the schema of a table with no rows."""
        df.drop(DAY_PARTITION_COLUMN).limit(0).write.parquet(
            join_path(
                self._table.location,
                f"{DAY_PARTITION_COLUMN}={INITIAL_WATERMARK.date()}",
            ),
            "ignore",
        )
