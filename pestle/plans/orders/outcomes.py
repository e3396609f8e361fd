"""Order outcome reports: store response rates and cancellation reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.labels import worst_order_action
from pestle.functions.money import sum_as_rupees
from pestle.functions.times import local_month, truncate_to_month, to_local
from pestle.operators.confirmations import confirmed_orders
from pestle.operators.timeline import (
    latest_transition_details,
    latest_milestones,
    is_transition_to,
)
from pestle.sources.extract import Extract

ORDER_ACTIONS = ("accepted", "rejected", "timeout", "pending")


def store_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed orders by store response for each mapped store and local month.

    Each order counts once, under its worst response, so ``accepted`` means it had no rejection or timeout.
    ``acceptance_rate`` is the ratio of accepted orders to non-pending orders.
    """
    extract = Extract(spark, data_dir)
    orders = extract.orders.select(
        "order_id", "store_id", worst_order_action().alias("action")
    )
    return (
        confirmed_orders(extract.log)
        .join(orders, "order_id")
        .groupBy("store_id", local_month("confirmed_at").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            *(
                F.count_if(F.col("action") == action).alias(action)
                for action in ORDER_ACTIONS
            ),
        )
        .withColumn(
            "acceptance_rate",
            F.try_divide("accepted", F.col("order_count") - F.col("pending")),
        )
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and value of cancelled orders per local month and reason.

    Each order counts once, using its latest cancellation. Reasons are free text, so they are trimmed
    and lowercased before grouping. ``after_shipping`` counts the costly cases where the order first
    shipped at or before that cancellation.
    """
    extract = Extract(spark, data_dir)
    reason = F.lower(
        F.trim(latest_transition_details(State.CANCELLED, "reason")["reason"])
    )
    first_shipped = to_local(
        F.min(F.when(is_transition_to(State.SHIPPED), F.col("state_changed_on")))
    )
    return (
        extract.log.filter(F.col("to_state").isin(State.SHIPPED, State.CANCELLED))
        .groupBy("order_id")
        .agg(
            *latest_milestones("cancelled_date"),
            first_shipped.alias("first_shipped"),
            reason.alias("reason"),
        )
        .filter(F.col("cancelled_date").isNotNull())
        .join(extract.orders, "order_id", "left")
        .groupBy(truncate_to_month("cancelled_date").alias("month"), "reason")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("first_shipped") <= F.col("cancelled_date")).alias(
                "after_shipping"
            ),
            sum_as_rupees("order_total_paise").alias("order_value"),
        )
    )
