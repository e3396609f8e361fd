"""Streaming jobs that update order-level tables from the order status log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.labels import channel_name
from pestle.functions.money import paise_to_rupees
from pestle.functions.slots import delivery_flag, slot_end, slot_start
from pestle.functions.times import to_local, in_time_range
from pestle.operators.joins import KeySet
from pestle.operators.timeline import (
    MILESTONES,
    is_new_order,
    is_self_service_cart_edit,
    latest_milestones,
    is_transition_to,
)
from pestle.periods import local_month_start
from pestle.settings import AS_OF
from pestle.sinks.outputs import Outputs
from pestle.sources.extract import Extract
from pestle.streaming.runner import apply_batches

ALERT_PERIOD = "15 minutes"
REFRESH_WINDOW_START = local_month_start(AS_OF)


def stream_new_order_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Emit one alert per new order and 15-minute tumbling window, unless it was cancelled in that window.

    An alert is written as soon as its confirmation arrives, and deleted if a cancellation follows.
    """
    status_logs = Extract(spark, data_dir).stream("order_status_logs", files_per_batch)
    windowed_orders = (
        status_logs.filter(is_new_order() | is_transition_to(State.CANCELLED))
        .groupBy(F.window("state_changed_on", ALERT_PERIOD), "order_id")
        .agg(
            F.min(F.when(is_new_order(), F.col("state_changed_on"))).alias(
                "confirmed_at"
            ),
            F.bool_or(is_transition_to(State.CANCELLED)).alias("cancelled"),
        )
    )
    outputs = Outputs(spark, output_dir, "stream_new_order_alerts")
    alerts_table = outputs.keyed(["order_id", "window_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        confirmed = batch_df.filter(F.col("confirmed_at").isNotNull())
        updates = confirmed.join(
            _get_orders_in_batch_ranges(Extract(spark, data_dir), confirmed), "order_id"
        ).select(
            F.col("window.start").alias("window_start"),
            "order_id",
            "store_id",
            "confirmed_at",
            "cancelled",
        )
        alerts_table.upsert(updates, batch_id, delete_if="cancelled")

    apply_batches(windowed_orders, outputs, process_batch, poll_every)
    return alerts_table.read()


def stream_order_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_start: datetime = REFRESH_WINDOW_START,
    files_per_batch: int | None = None,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Incrementally update the published table of the month's confirmed orders instead of rebuilding it hourly.

    Milestones that arrive before their order's confirmation are held in the state store. That state
    depends on ``window_start``, so each window has its own table and checkpoint, in a folder named
    after its start. Use ``stream_month_rollover`` to roll over to the next month without a restart.
    """
    status_logs = Extract(spark, data_dir).stream("order_status_logs", files_per_batch)
    is_confirmation = is_transition_to(State.CONFIRMED)
    timelines = (
        status_logs.filter(F.col("to_state").isin(*MILESTONES.values()))
        .filter(
            ~is_confirmation | in_time_range("state_changed_on", after=window_start)
        )
        .groupBy("order_id")
        .agg(
            *latest_milestones(*MILESTONES),
            F.max(F.when(is_confirmation, F.col("channel"))).alias("channel"),
        )
    )
    outputs = Outputs(
        spark,
        output_dir,
        f"stream_order_report_refresh/{window_start.isoformat().replace(':', '')}",
    )
    report_table = outputs.keyed(["order_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        confirmed = batch_df.filter(F.col("confirmed_on").isNotNull())
        updates = confirmed.join(
            _get_orders_in_batch_ranges(Extract(spark, data_dir), confirmed),
            "order_id",
            "left",
        ).select(
            "order_id",
            F.col("user_id").alias("created_by_id"),
            paise_to_rupees("order_total_paise").alias("order_value"),
            channel_name().alias("channel_name"),
            *MILESTONES,
            delivery_flag("delivered_date", slot_start(), slot_end()).alias(
                "delivery_flag"
            ),
        )
        report_table.upsert(updates, batch_id)

    apply_batches(timelines, outputs, process_batch, poll_every)
    return report_table.read()


def stream_open_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of open app and website carts, deleting each one as soon as it leaves the cart state.

    A state table holds each cart's distinct edit timestamps, plus a null-timestamp tombstone once it
    leaves that state. Duplicate edits are therefore counted once, and a late edit cannot reopen a cart.
    """
    status_logs = Extract(spark, data_dir).stream("order_status_logs", files_per_batch)
    events = status_logs.filter(
        is_self_service_cart_edit() | ~is_transition_to(State.CART)
    ).select(
        "order_id",
        F.when(is_transition_to(State.CART), to_local("state_changed_on")).alias(
            "touched_at"
        ),
    )
    outputs = Outputs(spark, output_dir, "stream_open_carts")
    state_table = outputs.keyed(["order_id", "touched_at"], "ledger")
    open_carts_table = outputs.keyed(["order_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(batch_df, batch_id)
        carts = (
            state_table.read(KeySet(batch_df, "order_id"))
            .groupBy("order_id")
            .agg(
                F.min("touched_at").alias("opened_at"),
                F.max("touched_at").alias("last_touched_at"),
                F.count("touched_at").alias("touches"),
                F.bool_or(F.col("touched_at").isNull()).alias("moved_on"),
            )
            .filter(F.col("touches") > 0)
        )
        open_carts_table.upsert(carts, batch_id, delete_if="moved_on")

    apply_batches(events, outputs, process_batch, poll_every, reduce=DataFrame.distinct)
    return open_carts_table.read()


def _get_orders_in_batch_ranges(extract: Extract, batch_df: DataFrame) -> DataFrame:
    """Return the orders within the order ID ranges covered by the batch."""
    return extract.orders.filter(KeySet(batch_df, "order_id").condition)
