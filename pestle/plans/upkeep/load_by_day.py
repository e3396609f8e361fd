"""Partition the fast-growing tables by day, so that reports on short windows can use partition pruning."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.operators.frames import union_by_name
from pestle.sinks.days import DayPartitionedTable
from pestle.sources.extract import (
    DAY_PARTITION_COLUMN,
    PARTITION_SOURCE_COLUMNS,
    Extract,
)
from pestle.sources.loads import get_pending_loads
from pestle.storage import create_scratch_folder
from pestle.threads import map_concurrently

# Each table's arrival time column, which records when a row reached the extract.
ARRIVAL_COLUMNS = {"order_status_logs": "logged_at", "sync_services": "updated_at"}


def extract_load_by_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_boundaries: Sequence[datetime] = (datetime(2025, 2, 28),),
) -> DataFrame:
    """Incrementally load log and sync rows into tables partitioned by UTC day, and return partition statistics.

    ``output_dir`` is the extract that the reports will read; its other tables are left unchanged. Rows are
    partitioned by event time, even if they arrive late. Each run appends rows that arrived since the last
    load, batched by ``load_boundaries``, and can be rerun or resumed without losing or duplicating rows.
    """
    source = Extract(spark, data_dir).validate(*ARRIVAL_COLUMNS)
    target_dir = output_dir or create_scratch_folder(spark, "trial")

    def load_and_get_stats(table_name: str) -> DataFrame:
        table = DayPartitionedTable(
            spark, target_dir, table_name, PARTITION_SOURCE_COLUMNS[table_name]
        )
        table.finish_last_load()
        for load in get_pending_loads(
            source.table(table_name),
            ARRIVAL_COLUMNS[table_name],
            table.state,
            load_boundaries,
        ):
            table.add(load)
        # One entry per day partition.
        last_load_by_day = F.str_to_map(
            F.lit(
                ",".join(
                    f"{day}:{load}" for day, load in table.state["last_load"].items()
                )
            )
        )
        return (
            Extract(spark, target_dir)
            .table(table_name)
            .groupBy(
                F.lit(table_name).alias("table_name"),
                F.col(DAY_PARTITION_COLUMN).alias("day"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("order_id").alias("order_count"),
                F.min(PARTITION_SOURCE_COLUMNS[table_name]).alias("first_at"),
                F.max(PARTITION_SOURCE_COLUMNS[table_name]).alias("last_at"),
            )
            .withColumn(
                "last_load", last_load_by_day[F.col("day").cast("string")].cast("int")
            )
        )

    return union_by_name(map_concurrently(spark, load_and_get_stats, ARRIVAL_COLUMNS))
