"""Streaming job that maintains orders partitioned by month, with automatic month rollover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.money import paise_to_rupees
from pestle.functions.times import local_month
from pestle.operators.joins import KeySet
from pestle.operators.timeline import MILESTONES, latest_milestones, is_transition_to
from pestle.sinks.incremental import KeyedTable
from pestle.sinks.outputs import Outputs
from pestle.sources.extract import Extract
from pestle.streaming.runner import apply_batches

MILESTONE_COLUMNS = ("shipped", "delivered_date", "cancelled_date")
TIMESTAMP_COLUMNS = ("confirmed_on", *MILESTONE_COLUMNS)


def stream_month_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Upsert confirmed orders by local month and roll the ``current`` table over to each new month.

    The ``months`` table is partitioned by month, and late-arriving events still update past partitions. The
    ``current`` table holds the latest month with a confirmation. An order appears in each month in which it
    was confirmed; a timestamp exactly on a month boundary belongs to the previous month, as in the order report.
    """
    status_logs = Extract(spark, data_dir).stream("order_status_logs", files_per_batch)
    month = F.when(
        is_transition_to(State.CONFIRMED),
        local_month(F.col("state_changed_on") - F.expr("INTERVAL 1 MICROSECOND")),
    )
    events = status_logs.filter(
        F.col("to_state").isin([MILESTONES[name] for name in TIMESTAMP_COLUMNS])
    ).withColumn("month", month)
    outputs = Outputs(spark, output_dir, "stream_month_rollover")
    # Each order has one row per confirmation month, plus a row with a null month for its other milestones.
    state_table = outputs.keyed(["order_id", "month"], "ledger")
    monthly_table = outputs.keyed(
        ["order_id", "month"], "months", partition_by=["month"]
    )
    current_table = outputs.keyed(["order_id"], "current")

    def aggregate_milestones(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*state_table.keys).agg(
            *latest_milestones(*TIMESTAMP_COLUMNS)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = KeySet(batch_df, "order_id")
        state_table.merge(
            batch_df,
            batch_id,
            [F.max(name).alias(name) for name in TIMESTAMP_COLUMNS],
            touched=batch_keys,
        )
        orders = Extract(spark, data_dir).where_order(batch_keys.condition).orders
        monthly_table.upsert(
            _build_month_rows(state_table.read(batch_keys), orders), batch_id
        )

        stored_month = _get_stored_month(current_table)
        latest_month = batch_df.agg(
            F.greatest(F.max("month"), F.lit(stored_month).cast("date"))
        ).first()[0]
        if stored_month is not None and latest_month == stored_month:
            current_table.upsert(
                monthly_table.read(batch_keys).filter(F.col("month") == latest_month),
                batch_id,
            )
        else:
            current_table.replace(
                monthly_table.read().filter(F.col("month") == latest_month),
                batch_id,
                {"month": latest_month and str(latest_month)},
            )

    apply_batches(
        events, outputs, process_batch, poll_every, reduce=aggregate_milestones
    )
    is_current = (F.col("month") == _get_stored_month(current_table)).alias(
        "is_current"
    )
    return monthly_table.read().select(
        "month",
        "order_id",
        is_current,
        "created_by_id",
        "order_value",
        *TIMESTAMP_COLUMNS,
    )


def _build_month_rows(state_df: DataFrame, orders: DataFrame) -> DataFrame:
    confirmed = state_df.filter(F.col("month").isNotNull()).select(
        "order_id", "month", "confirmed_on"
    )
    milestones = state_df.filter(F.col("month").isNull()).select(
        "order_id", *MILESTONE_COLUMNS
    )
    order_details = orders.select(
        "order_id",
        F.col("user_id").alias("created_by_id"),
        paise_to_rupees("order_total_paise").alias("order_value"),
    )
    return confirmed.join(milestones, "order_id", "left").join(
        order_details, "order_id", "left"
    )


def _get_stored_month(current_table: KeyedTable) -> date | None:
    month = current_table.state.get("month")
    return date.fromisoformat(month) if month else None
