"""Historical end-of-day snapshots of the open order backlog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.columns import sum_or_zero
from pestle.functions.money import paise_to_rupees
from pestle.functions.times import local_day
from pestle.operators.timeline import latest_state_change, is_transition_to
from pestle.periods import start_of_day
from pestle.settings import AS_OF, UTC_OFFSET
from pestle.sources.extract import Extract, filter_time_range

CLOSED_STATES = (State.DELIVERED, State.CANCELLED, State.RETURNED)


def order_backlog_history(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconstruct end-of-day counts of open confirmed orders per store and state from the status log.

    Covers the local days that are complete at ``as_of``. An order is open until it is delivered,
    cancelled or returned, and can reopen. To avoid exploding orders into daily rows, each state interval
    emits a +1 delta on its first day and a -1 delta after its last; the backlog is their running total.
    """
    today = (as_of + UTC_OFFSET).date()
    extract = Extract(spark, data_dir)
    # Partitions of both windows hold at most one row per day.
    order_window = Window.partitionBy("order_id").orderBy("day")
    store_state_window = Window.partitionBy("store_id", "state").orderBy("day")
    state_intervals = (
        filter_time_range(
            extract.log, "state_changed_on", before=start_of_day(today) - UTC_OFFSET
        )
        .groupBy("order_id", local_day("state_changed_on").alias("day"))
        .agg(
            latest_state_change()["to_state"].alias("state"),
            F.bool_or(is_transition_to(State.CONFIRMED)).alias("confirmed"),
        )
        .withColumn("confirmed", F.bool_or("confirmed").over(order_window))
        .withColumn(
            "left_on", F.coalesce(F.lead("day").over(order_window), F.lit(today))
        )
        .filter(F.col("confirmed") & ~F.col("state").isin(*CLOSED_STATES))
        .join(
            extract.orders.select("order_id", "store_id", "order_total_paise"),
            "order_id",
            "left",
        )
    )
    deltas = F.stack(F.lit(2), "day", F.lit(1), "left_on", F.lit(-1)).alias(
        "day", "step"
    )
    return (
        state_intervals.select("store_id", "state", "order_total_paise", deltas)
        .groupBy("store_id", "state", "day")
        .agg(
            F.sum("step").alias("orders"),
            sum_or_zero(F.col("step") * F.col("order_total_paise")).alias("paise"),
        )
        .withColumns(
            {
                "open_orders": F.sum("orders").over(store_state_window),
                "open_value": paise_to_rupees(F.sum("paise").over(store_state_window)),
                "through": F.lead("day").over(store_state_window) - 1,
            }
        )
        .filter(F.col("open_orders") > 0)
        .select(
            F.explode(F.sequence("day", "through")).alias("day"),
            "store_id",
            "state",
            "open_orders",
            "open_value",
        )
    )
