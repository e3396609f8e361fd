"""Coupon redemption and promotion cost reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions import labels
from pestle.functions.money import paise_to_rupees, sum_as_rupees, paise_to_whole_rupees
from pestle.functions.times import to_local
from pestle.operators.confirmations import (
    prune_to_confirmed_id_range,
    confirmations,
    confirmed_orders,
)
from pestle.operators.fan_out import fan_out
from pestle.operators.groups import with_descending_rank
from pestle.settings import FIRST_ORDER_CAMPAIGN, HOME_CITY_ID
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract
from pestle.storage import materialize

# UTC bounds of July 2024 in local time.
WINDOW_START = datetime(2024, 6, 30, 18, 30)
WINDOW_END = datetime(2024, 7, 31, 18, 30)

PROMOTION_COLUMNS = (
    "promotion_id",
    "promo_name",
    "coupon_code",
    "campaign",
    "starts_at",
    "expires_at",
    "promo_updated_at",
)


def promotion_list_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the promotions for the coupon dashboard, most recently updated first.

    Null update timestamps sort first. A promotion with conflicting attributes has one row per distinct version.
    """
    redemptions = Extract(spark, data_dir).promotions
    promotions = materialize(
        redemptions.select(*PROMOTION_COLUMNS).distinct(), "promotions"
    )
    ranked_promotions = with_descending_rank(
        promotions, "promo_updated_at", "recency_rank"
    )
    target = Outputs(spark, output_dir, "promotion_list_publish").table()
    return publish(ranked_promotions.orderBy("recency_rank", "promotion_id"), target)


def coupon_usage_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: datetime = WINDOW_START,
    window_end: datetime = WINDOW_END,
    city_id: int = HOME_CITY_ID,
    promotion_id: int | None = None,
    coupon_code: str | None = None,
) -> DataFrame:
    """Return each coupon redemption in a time window with channel, status and order value, once per confirmation.

    ``promotion_id`` and ``coupon_code`` are optional filters.
    """
    extract = prune_to_confirmed_id_range(
        Extract(spark, data_dir), after=window_start, before=window_end
    )
    redemptions = extract.promotions
    if promotion_id is not None:
        redemptions = redemptions.filter(F.col("promotion_id") == promotion_id)
    if coupon_code is not None:
        redemptions = redemptions.filter(F.col("coupon_code") == coupon_code)
    return (
        redemptions.join(
            confirmations(extract.log, after=window_start, before=window_end),
            "order_id",
        )
        .join(extract.orders.filter(F.col("city_id") == city_id), "order_id")
        .select(
            "order_id",
            "promo_name",
            "promotion_id",
            "coupon_code",
            "starts_at",
            "expires_at",
            to_local("confirmed_at").alias("order_date"),
            labels.channel_name().alias("channel"),
            "user_id",
            labels.detailed_status().alias("status"),
            paise_to_whole_rupees("order_total_paise").alias("order_value"),
        )
    )


def coupon_orders_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign: str = FIRST_ORDER_CAMPAIGN,
    promotion_ids: Sequence[int] | None = None,
    window_start: datetime = WINDOW_START,
    window_end: datetime = WINDOW_END,
    dated_only: bool = False,
) -> DataFrame:
    """Return all orders that redeemed a campaign's promotions, with any confirmation times within the window.

    ``promotion_ids`` overrides ``campaign`` if given. ``dated_only`` excludes orders that were
    not confirmed in the window.
    """
    extract = Extract(spark, data_dir)
    window_confirmations = confirmations(
        extract.log, after=window_start, before=window_end
    )
    orders = _get_promotion_redemptions(extract, campaign, promotion_ids).join(
        extract.orders, "order_id"
    )
    redemptions = materialize(
        orders.select("order_id", "promotion_id", "state"), "coupon-uses"
    )
    report = fan_out(redemptions, ["order_id"], window_confirmations)
    if dated_only:
        report = report.filter(F.col("confirmed_at").isNotNull())
    return report.select(
        "order_id",
        "promotion_id",
        "state",
        labels.detailed_status().alias("status"),
        to_local("confirmed_at").alias("confirmed_on"),
    )


def campaign_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign: str = "festival",
    promotion_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return placed orders that redeemed a campaign's promotions, with discount, value and confirmation time.

    ``promotion_ids`` overrides ``campaign`` if given.
    """
    extract = Extract(spark, data_dir)
    return (
        _get_promotion_redemptions(extract, campaign, promotion_ids)
        .join(extract.orders.filter(F.col("state") > State.CHECKOUT), "order_id")
        .join(confirmed_orders(extract.log), "order_id", "left")
        .select(
            "order_id",
            "promotion_id",
            "promotion_total_paise",
            "cash_back_total_paise",
            labels.status().alias("status"),
            paise_to_rupees("order_total_paise").alias("order_value"),
            "channel",
            to_local("confirmed_at").alias("confirmed_on"),
        )
    )


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed orders, customers, outcomes and cost per promotion.

    Redemptions are deduplicated by promotion and order. An order with multiple promotions is
    attributed in full to each of them.
    """
    extract = Extract(spark, data_dir)
    value_columns = ("coupon_code", "promotion_total_paise", "cash_back_total_paise")
    redemptions = extract.promotions.groupBy("promotion_id", "order_id").agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
    orders = extract.orders.join(confirmed_orders(extract.log), "order_id", "left_semi")
    return (
        redemptions.join(orders, "order_id")
        .groupBy("promotion_id")
        .agg(
            F.max("coupon_code").alias("coupon_code"),
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("buyers"),
            F.count_if(F.col("state") == State.DELIVERED).alias("delivered_count"),
            F.count_if(F.col("state") == State.CANCELLED).alias("cancelled_count"),
            sum_as_rupees("order_total_paise").alias("order_value"),
            sum_as_rupees("promotion_total_paise").alias("discount"),
            sum_as_rupees("cash_back_total_paise").alias("cashback"),
        )
    )


def _get_promotion_redemptions(
    extract: Extract, campaign: str, promotion_ids: Sequence[int] | None
) -> DataFrame:
    predicate = (
        F.col("campaign") == campaign
        if promotion_ids is None
        else F.col("promotion_id").isin(*promotion_ids)
    )
    return extract.promotions.filter(predicate)
