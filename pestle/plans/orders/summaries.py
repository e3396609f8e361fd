"""Order counts and values by channel."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions import labels
from pestle.functions.columns import sum_or_zero
from pestle.functions.money import MONEY, sum_as_rupees, paise_to_whole_rupees
from pestle.functions.times import local_day, truncate_to_month
from pestle.operators.confirmations import (
    prune_to_confirmed_id_range,
    confirmations,
    confirmed_orders,
)
from pestle.operators.joins import lookup
from pestle.settings import HOME_CITY_ID
from pestle.sources.extract import Extract

OUTCOMES = ("cancel", "delivered", "rto", "in_progress")


def order_summary_by_channel(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2024, 4, 30, 18, 30),
    through: datetime = datetime(2024, 5, 27, 18, 30),
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """Aggregate order counts and values by channel and outcome, with delivery and cancellation rates.

    Orders from registered buyers count once per confirmation, and each total is truncated to whole rupees
    before summing. The rates are fractions from 0 to 1.
    """
    extract = prune_to_confirmed_id_range(
        Extract(spark, data_dir), since=since, through=through
    )
    placed_orders = extract.orders.filter(
        (F.col("state") >= State.CONFIRMED) & (F.col("city_id") == city_id)
    )
    orders = (
        confirmations(extract.log, since=since, through=through)
        .join(placed_orders, "order_id")
        .join(extract.users.select("user_id", "is_agent"), "user_id")
        .select(
            labels.summary_channel().alias("agg_channel"),
            labels.outcome().alias("outcome"),
            paise_to_whole_rupees("order_total_paise").alias("value"),
        )
    )
    outcome_aggs = []
    for outcome in OUTCOMES:
        has_outcome = F.col("outcome") == outcome
        outcome_aggs.append(
            sum_or_zero("value", has_outcome).cast(MONEY).alias(f"{outcome}_value")
        )
        outcome_aggs.append(F.count_if(has_outcome).alias(f"{outcome}_count"))
    return (
        orders.groupBy("agg_channel")
        .agg(
            *outcome_aggs,
            sum_or_zero("value").cast(MONEY).alias("order_val"),
            F.count("*").alias("order_count"),
        )
        .withColumns(
            {
                "delivery_percent": F.col("delivered_count") / F.col("order_count"),
                "cancel_percent": F.col("cancel_count") / F.col("order_count"),
                "in_progress_percent": F.col("in_progress_count")
                / F.col("order_count"),
            }
        )
    )


def daily_order_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders, buyers, outcomes and value per sales channel, with the month-to-date value.

    Each order counts once, on the local day of its latest confirmation.
    """
    extract = Extract(spark, data_dir)
    daily_buyer_totals = (
        confirmed_orders(extract.log)
        .join(extract.orders, "order_id")
        .join(
            lookup(extract.users, "confirmer_id", confirmer_roles="roles"),
            "confirmer_id",
            "left",
        )
        .groupBy(
            local_day("confirmed_at").alias("day"),
            labels.sales_channel().alias("channel2"),
            "user_id",
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("state") == State.DELIVERED).alias("delivered_count"),
            F.count_if(F.col("state") == State.CANCELLED).alias("cancelled_count"),
            F.sum("order_total_paise").alias("paise"),
            F.min(F.struct("confirmed_at", "order_id")).alias("earliest"),
        )
    )
    # In both windows, a partition has at most one row per day and channel, so the date range bounds its size.
    has_first_order = F.col("earliest") == F.min("earliest").over(
        Window.partitionBy("user_id")
    )
    month_to_date = Window.partitionBy("channel2", truncate_to_month("day")).orderBy(
        "day"
    )
    return (
        daily_buyer_totals.withColumn(
            "is_first", F.col("user_id").isNotNull() & has_first_order
        )
        .groupBy("day", "channel2")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("user_id").alias("buyers"),
            F.count_if("is_first").alias("first_orders"),
            F.sum("delivered_count").alias("delivered_count"),
            F.sum("cancelled_count").alias("cancelled_count"),
            sum_as_rupees("paise").alias("order_value"),
        )
        .withColumn(
            "month_to_date_value", F.sum("order_value").over(month_to_date).cast(MONEY)
        )
    )
