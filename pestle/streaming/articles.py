"""Streaming jobs that update item-level tables as orders are confirmed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.functions.money import paise_to_rupees
from pestle.functions.times import to_local
from pestle.operators.confirmations import confirmations
from pestle.operators.frames import union_by_name
from pestle.operators.joins import KeySet
from pestle.settings import HOME_CITY_ID
from pestle.sinks.outputs import Outputs
from pestle.sources.extract import Extract
from pestle.streaming.runner import apply_batches

SHORTAGE_KEY = ("order_id", "variant_id", "warehouse_id")


def stream_item_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city_id: int = HOME_CITY_ID,
    files_per_batch: int | None = None,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Append an order's line items to the item sales table on confirmation, ignoring duplicate confirmations.

    A second confirmation with a different timestamp counts as a separate sale. Confirmations are
    deduplicated across batches against the sales table itself.
    """
    status_logs = Extract(spark, data_dir).stream("order_status_logs", files_per_batch)
    events = confirmations(status_logs).select(
        "order_id", to_local("confirmed_at").alias("confirmed_on")
    )
    outputs = Outputs(spark, output_dir, "stream_item_sales")
    sales_table = outputs.append_only()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = KeySet(batch_df, "order_id")
        new_confirmations = batch_df
        if sales_table.position is not None:
            existing = batch_keys.pick(
                sales_table.read().select(
                    F.col("ord_id").alias("order_id"), "confirmed_on"
                )
            )
            new_confirmations = batch_df.join(
                existing.distinct(), ["order_id", "confirmed_on"], "left_anti"
            )
        extract = Extract(spark, data_dir).where_order(batch_keys.condition)
        new_sales = (
            extract.lines.join(new_confirmations, "order_id")
            .join(extract.orders.filter(F.col("city_id") == city_id), "order_id")
            .join(extract.variants, "variant_id", "left")
            .select(
                F.col("order_id").alias("ord_id"),
                "confirmed_on",
                "variant_id",
                "product_name",
                "category",
                "quantity",
                paise_to_rupees("total_paise").alias("total_price"),
                paise_to_rupees("discount_amount_paise").alias("discount"),
            )
        )
        sales_table.append(new_sales.sortWithinPartitions("ord_id"), batch_id)

    apply_batches(events, outputs, process_batch, poll_every, reduce=DataFrame.distinct)
    return sales_table.read()


def stream_bounced_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Incrementally join shortages to confirmations and upsert the bounced quantities of confirmed orders.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, both sides are aggregated into running totals in a state table, and each micro-batch
    recomputes the join for the affected orders only.
    """
    extract = Extract(spark, data_dir)
    shortages = extract.stream("order_deficit_logs", files_per_batch)
    confirmed = confirmations(extract.stream("order_status_logs", files_per_batch))
    events = union_by_name(
        [
            shortages.withColumn("is_shortage", F.lit(True)),
            confirmed.withColumn("is_shortage", F.lit(False)),
        ]
    ).withColumn("bounces", F.lit(1))
    aggs = [
        F.sum("bounces").alias("bounces"),
        F.sum("deficit_quantity").alias("deficit_quantity"),
        F.min("confirmed_at").alias("confirmed_at"),
    ]
    outputs = Outputs(spark, output_dir, "stream_bounced_items")
    state_table = outputs.keyed([*SHORTAGE_KEY, "is_shortage"], "ledger")
    bounced_table = outputs.keyed(SHORTAGE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = KeySet(batch_df, "order_id")
        state_table.merge(batch_df, batch_id, aggs, touched=batch_keys)
        state_df = state_table.read(batch_keys)
        quantities = state_df.filter("is_shortage").select(
            *SHORTAGE_KEY, "bounces", "deficit_quantity"
        )
        orders = state_df.filter(~F.col("is_shortage")).select(
            "order_id", to_local("confirmed_at").alias("confirmed_on")
        )
        bounced_table.upsert(quantities.join(orders, "order_id"), batch_id)

    apply_batches(
        events,
        outputs,
        process_batch,
        poll_every,
        reduce=lambda df: df.groupBy(*state_table.keys).agg(*aggs),
    )
    return bounced_table.read()
