"""Order timelines with one row of milestones per order, built in full or updated incrementally."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.errors import BackdatedRowsError
from pestle.functions.labels import worst_order_action
from pestle.operators.timeline import (
    MILESTONES,
    latest_state_change,
    latest_transition_details,
    latest_milestones,
)
from pestle.sinks.incremental import KeyedTable
from pestle.sinks.outputs import Outputs
from pestle.sources.extract import Extract
from pestle.sources.loads import IncrementalLoad, get_pending_loads
from pestle.storage import Scratch

logger = logging.getLogger(__name__)

STORED_MILESTONES = ("confirmed_on", "shipped", "delivered_date", "cancelled_date")
LOAD_BOUNDARIES = (datetime(2025, 2, 1), datetime(2025, 2, 28))


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the status log to one row per order with its latest milestones and store response.

    Unlike the order report, this never counts an order twice, and it scans the log only once.
    """
    extract = Extract(spark, data_dir)
    return (
        extract.log.groupBy("order_id")
        .agg(
            *latest_milestones(*MILESTONES),
            latest_transition_details(State.CANCELLED, "reason")["reason"].alias(
                "reason"
            ),
            latest_state_change()["to_state"].alias("last_state"),
        )
        .join(extract.orders.select("order_id", "assignments"), "order_id", "left")
        .withColumn("order_action", worst_order_action())
        .drop("assignments")
    )


def order_timeline_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Incrementally update the stored order timeline by merging each load of new log rows.

    The boundaries split the log by arrival time into loads numbered from 1. The last load contains the
    remaining rows, up to ``arrived_before`` if given, and later arrivals form a new load in the
    next run. An interrupted run resumes from the first incomplete load. A boundary inside a
    completed load is rejected. If backdated rows appear with an arrival time in a completed load, the
    timeline is rebuilt from load 1.
    """
    log = Extract(spark, data_dir).log
    timeline = Outputs(spark, output_dir, "order_timeline_merge").keyed(["order_id"])
    try:
        loads = get_pending_loads(
            log, "logged_at", timeline.state, load_boundaries, arrived_before
        )
    except BackdatedRowsError as error:
        logger.warning("rebuilding the timeline: %s", error)
        loads = get_pending_loads(log, "logged_at", {}, load_boundaries, arrived_before)
    for load in loads:
        merge_load(timeline, load)
    return timeline.read().select(
        "order_id",
        *STORED_MILESTONES,
        F.col("last_change.to_state").alias("last_state"),
        "log_rows",
        "first_load",
        "last_load",
    )


def merge_load(timeline: KeyedTable, load: IncrementalLoad) -> None:
    """Upsert one load into the stored timeline without rereading earlier log rows.

    The table stores each order's last change time, so a late-arriving row never overwrites a newer state.
    Load 1 replaces the table, and any later load that has already been merged is skipped.
    """
    merged_load_count = len(timeline.state.get("load_ends", ()))
    if load.number > merged_load_count + 1:
        raise ValueError(
            f"load {merged_load_count + 1} must be merged before load {load.number}"
        )
    updates = load.rows.groupBy("order_id").agg(
        *latest_milestones(*STORED_MILESTONES),
        latest_state_change().alias("last_change"),
        F.count("*").alias("log_rows"),
        F.lit(load.number).alias("first_load"),
        F.lit(load.number).alias("last_load"),
    )
    merge_aggs = [
        *(F.max(name).alias(name) for name in (*STORED_MILESTONES, "last_change")),
        F.sum("log_rows").alias("log_rows"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ]
    position = (timeline.position or 0) + 1
    if load.number == 1:
        timeline.replace(updates, position, load.progress)
    elif load.number > merged_load_count:
        with Scratch(updates.sparkSession) as scratch:
            timeline.merge(
                scratch.store(updates, "load"), position, merge_aggs, load.progress
            )
