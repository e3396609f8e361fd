"""Reports on wallet postings and outstanding cashback."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.text import contains_any
from pestle.functions.times import in_time_range
from pestle.operators.groups import with_running_totals
from pestle.operators.joins import having_match
from pestle.operators.timeline import is_transition_to
from pestle.operators.wallets import is_credit, is_debit, get_user_wallets
from pestle.settings import FIRST_ORDER_CAMPAIGN
from pestle.sources.extract import Extract

# Substrings to match in posting summaries. Cashback is entered manually, so its capitalization varies.
WELCOME_TEXT = "Welcome Credit"
GIFT_TEXTS = ("New year gift", "Special Offer Gift")
CASHBACK_TEXTS = (
    "2nd order cashback",
    "2nd order Cashback",
    "2nd Order cashback",
    "2nd Order Cashback",
)


def wallet_statements(
    spark: SparkSession, data_dir: str, *, user_ids: Sequence[int] | None = None
) -> DataFrame:
    """List the postings of all wallets, or of ``user_ids``, numbered chronologically with a running balance."""
    extract = Extract(spark, data_dir)
    postings = extract.postings.join(
        get_user_wallets(extract.users), "user_id", "left_semi"
    )
    if user_ids is not None:
        postings = postings.filter(F.col("user_id").isin(*user_ids))
    signed_points = F.when(is_credit(), F.col("points")).when(
        is_debit(), -F.col("points")
    )
    entries = with_running_totals(
        postings,
        "user_id",
        ["created_at", "transaction_id"],
        {"entry_no": F.lit(1), "balance": signed_points},
    )
    return entries.select(
        "transaction_id",
        "user_id",
        F.col("entry_no").cast("int"),
        "transaction_type",
        "points",
        "summary",
        "created_at",
        "balance",
    )


def gift_wallet_debits(
    spark: SparkSession, data_dir: str, *, gift_texts: Sequence[str] = GIFT_TEXTS
) -> DataFrame:
    """List all debits from wallets that received a gift, whether made before or after the gift."""
    postings = Extract(spark, data_dir).postings
    gifts = postings.filter(contains_any("summary", gift_texts))
    debits = having_match(postings.filter(is_debit()), gifts, "user_id")
    return debits.select("transaction_id", "user_id", "points", "summary", "created_at")


def welcome_credits(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: datetime = datetime(2024, 11, 30, 18, 30),
    window_end: datetime = datetime(2024, 12, 19, 18, 30),
) -> DataFrame:
    """List the welcome credits of a period with each wallet holder's sign-up source and present balances."""
    extract = Extract(spark, data_dir)
    welcome_postings = extract.postings.filter(
        F.col("summary").contains(WELCOME_TEXT)
        & in_time_range("created_at", after=window_start, before=window_end)
    )
    return welcome_postings.join(
        get_user_wallets(extract.users, "registration_source"), "user_id", "left"
    ).select(
        "transaction_id",
        "user_id",
        "registration_source",
        "earned_points",
        "spent_points",
        "available_points",
        "created_at",
        "transaction_type",
        "points",
        "summary",
    )


def second_order_cashback(
    spark: SparkSession, data_dir: str, *, campaign: str = FIRST_ORDER_CAMPAIGN
) -> DataFrame:
    """Find users of a first-order promotion who have at least two deliveries and are still owed their cashback.

    Every logged delivery counts, including repeat deliveries of the same order. At least one must be
    for an order that used the promotion.
    """
    extract = Extract(spark, data_dir)
    delivery_counts = (
        extract.log.filter(is_transition_to(State.DELIVERED))
        .groupBy("order_id")
        .agg(F.count("*").alias("deliveries"))
    )
    promo_counts = (
        extract.promotions.filter(F.col("campaign") == campaign)
        .groupBy("order_id")
        .agg(F.count("*").alias("uses"))
    )
    eligible_users = (
        delivery_counts.join(
            extract.orders.filter(F.col("user_id").isNotNull()), "order_id"
        )
        .join(promo_counts, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("deliveries").alias("count_orders"),
            F.count("uses").alias("promoted_orders"),
        )
        .filter((F.col("count_orders") >= 2) & (F.col("promoted_orders") > 0))
    )
    cashback_postings = extract.postings.filter(contains_any("summary", CASHBACK_TEXTS))
    credited_users = having_match(
        get_user_wallets(extract.users), cashback_postings, "user_id"
    )
    return eligible_users.join(credited_users, "user_id", "left_anti").select(
        "user_id", "count_orders"
    )
