"""Contact lists for campaigns and stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import SELF_SERVICE_CHANNELS, Channel
from pestle.functions.lists import active_phone_numbers
from pestle.functions.times import in_time_range
from pestle.operators.confirmations import confirmations, confirmed_orders
from pestle.operators.joins import lookup, not_in
from pestle.settings import START_OF_2024
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract


def churned_customers(
    spark: SparkSession, data_dir: str, *, cut_off: datetime = START_OF_2024
) -> DataFrame:
    """List buyers who ordered before the cut-off but not after it, with one row per active phone number.

    Only confirmations on a known channel count. Orders without a buyer are grouped as one null user.
    """
    extract = Extract(spark, data_dir)
    ordered_before = F.bool_or(in_time_range("confirmed_at", before=cut_off))
    ordered_after = F.bool_or(in_time_range("confirmed_at", after=cut_off))
    return (
        confirmations(extract.log)
        .filter(F.col("channel").isin(*Channel))
        .join(extract.orders, "order_id", "left")
        .groupBy("user_id")
        .agg((ordered_before & ~ordered_after).alias("churned"))
        .filter("churned")
        .join(
            lookup(
                extract.users,
                "user_id",
                name="name",
                email="email",
                numbers=active_phone_numbers(),
            ),
            "user_id",
            "left",
        )
        .select("user_id", "name", "email", F.explode_outer("numbers").alias("number"))
    )


def purchaser_list(
    spark: SparkSession, data_dir: str, *, window_start: datetime = START_OF_2024
) -> DataFrame:
    """List buyers who ordered after ``window_start``, each with their name and one active phone number.

    Orders without a buyer produce a single row of nulls.
    """
    extract = Extract(spark, data_dir)
    orders = confirmed_orders(extract.log, after=window_start).join(
        extract.orders, "order_id", "left"
    )
    contacts = lookup(
        extract.users,
        "user_id",
        cust_name="name",
        cust_number=F.array_max(active_phone_numbers()),
    )
    return orders.select("user_id").distinct().join(contacts, "user_id", "left")


def registered_not_ordered(
    spark: SparkSession,
    data_dir: str,
    *,
    signed_up_after: datetime = datetime(2024, 10, 31, 18, 31),
    signed_up_before: datetime = datetime(2024, 11, 1, 18, 31),
) -> DataFrame:
    """List the phone numbers of a period's app and website sign-ups who have not placed an order themselves.

    A confirmation with a null ``confirmer_id`` could belong to any user, so it makes the result empty
    (``NOT IN`` semantics). This avoids calling a user who has already placed an order.
    """
    extract = Extract(spark, data_dir)
    sign_ups = extract.users.filter(
        in_time_range("created_at", after=signed_up_after, before=signed_up_before)
        & F.col("registration_source").isin(*SELF_SERVICE_CHANNELS)
    ).select("user_id", F.col("phones.number").alias("numbers"))
    confirmers = confirmations(extract.log, after=signed_up_after).select(
        F.col("confirmer_id").alias("user_id")
    )
    return not_in(sign_ups, confirmers, "user_id").select(
        "user_id", F.explode("numbers").alias("number")
    )


def user_directory_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all users with registration details to CSV, one row per phone number, including deleted numbers.

    CSV cannot distinguish empty strings from nulls, so the returned DataFrame reads the extract, not the CSV files.
    """
    users = Extract(spark, data_dir).users
    user_directory = users.select(
        "user_id",
        F.col("name").alias("modified_by"),
        F.col("created_at").alias("registered_date"),
        F.col("registration_source").alias("reg_source"),
        F.explode_outer("phones.number").alias("number"),
    )
    publish(user_directory, Outputs(spark, output_dir, "user_directory_export").csv())
    return user_directory


def store_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store managers with their store's code."""
    extract = Extract(spark, data_dir)
    return (
        extract.users.filter(F.col("managed_warehouse_id").isNotNull())
        .join(
            lookup(extract.warehouses, "managed_warehouse_id", code="code"),
            "managed_warehouse_id",
            "left",
        )
        .select("user_id", "code", "name", "email")
    )
