"""Detection of accounts that probably belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.operators.components import connected_components
from pestle.operators.joins import having_match, summarise
from pestle.settings import FIRST_ORDER_CAMPAIGN
from pestle.sources.extract import Extract


def linked_accounts(
    spark: SparkSession, data_dir: str, *, campaign: str = FIRST_ORDER_CAMPAIGN
) -> DataFrame:
    """Group accounts that share phone numbers, directly or transitively, to detect reuse of first-order promotions.

    Returns one row per account in a group of two or more. ``group_id`` is the group's lowest user id, and
    ``promo_accounts`` counts its members with a delivered order from the campaign.
    """
    extract = Extract(spark, data_dir)
    delivered_orders = extract.orders.filter(F.col("state") == State.DELIVERED)
    promo_orders = having_match(
        delivered_orders,
        extract.promotions.filter(F.col("campaign") == campaign),
        "order_id",
    )
    promo_users = promo_orders.select(
        "user_id", F.lit(True).alias("used_promotion")
    ).distinct()

    members = connected_components(build_phone_links(extract.users)).withColumnRenamed(
        "node", "user_id"
    )
    group_stats = summarise(
        members.join(promo_users, "user_id", "left"),
        "component",
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count("used_promotion").alias("promo_accounts"),
    )
    return members.join(group_stats, "component").drop("component")


def build_phone_links(users: DataFrame) -> DataFrame:
    """Build edges from each user of a shared phone number to the lowest user id with that number.

    This gives the same connected components as linking all pairs, with one edge per account and number.
    Empty numbers and all-zero placeholders are ignored.
    """
    user_phones = users.select(
        "user_id", F.explode("phones.number").alias("number")
    ).filter(F.col("number").rlike("[^0]"))
    user_id_bounds = summarise(
        user_phones,
        "number",
        F.min("user_id").alias("lowest"),
        F.max("user_id").alias("highest"),
    )
    return user_phones.join(
        user_id_bounds.filter(F.col("lowest") < F.col("highest")), "number"
    ).select("user_id", "lowest")
