"""Reports on the purchases and order frequency of recently registered users."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import Channel, State
from pestle.functions import labels
from pestle.functions.money import paise_to_rupees
from pestle.functions.text import concat_display_key
from pestle.functions.times import to_local, in_time_range
from pestle.operators.confirmations import (
    confirmations,
    first_confirmed,
    get_new_user_orders,
)
from pestle.operators.fan_out import CELL_COLUMN, fan_out
from pestle.operators.groups import first_per_key, with_row_number
from pestle.operators.joins import lookup, summarise
from pestle.periods import add_months, local_month_start, start_of_day
from pestle.plans.sales.items import (
    LINE_AMOUNT_COLUMNS,
    line_amounts_in_rupees,
    with_dc_code,
)
from pestle.settings import AS_OF, HOME_CITY_ID, START_OF_2024
from pestle.sources.extract import Extract
from pestle.storage import Scratch, materialize


def first_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    confirmed_since: datetime | None = None,
    registered_months: int = 12,
    recent_months: int = 2,
) -> DataFrame:
    """Find the recent first orders of users who registered in the last ``registered_months`` months.

    A buyer's first order is determined before filtering, so a later order never replaces it.
    ``confirmed_since`` is compared with local time without timezone conversion, and defaults to the
    start of the local month two months before ``as_of``.
    """
    extract = Extract(spark, data_dir)
    today = start_of_day(as_of)
    orders = get_new_user_orders(
        extract.orders, extract.users, add_months(today, -registered_months)
    )
    return (
        first_confirmed(orders, extract.log)
        .select(
            "user_id",
            "order_id",
            "registered_at",
            to_local("confirmed_at").alias("confirmed_on"),
            "channel",
            F.col("confirmer_id").alias("modified_by"),
            in_time_range(
                "registered_at", since=add_months(today, -recent_months)
            ).alias("registered_recently"),
        )
        .filter(
            in_time_range(
                "confirmed_on",
                since=confirmed_since or local_month_start(as_of, months_back=2),
            )
        )
    )


def new_user_first_order_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    new_since: datetime = datetime(2023, 3, 31, 18, 30),
    window_start: datetime = START_OF_2024,
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """List the line items of each new user's first order, if it was confirmed after ``window_start``.

    Returns one row per line item and confirmation in the window. The first order's local confirmation
    time is compared with ``window_start`` without timezone conversion.
    """
    extract = Extract(spark, data_dir)
    candidate_orders = (
        _get_orders_placed_by_new_users(extract, new_since, city_id)
        .join(confirmations(extract.log, since=new_since, before=as_of), "order_id")
        .select("user_id", "confirmed_at", "order_id")
    )
    first_order_per_user = first_per_key(
        candidate_orders, "user_id", ["confirmed_at", "order_id"]
    )
    recent_first_orders = first_order_per_user.filter(
        in_time_range(to_local("confirmed_at"), after=window_start)
    )

    channel = labels.channel_name(unknown="others")
    is_agent_assisted = (F.col("channel") == Channel.MOBILE) & F.col(
        "customer_id"
    ).isNotNull()
    return (
        extract.lines.join(recent_first_orders, "order_id", "left_semi")
        .join(extract.orders, "order_id")
        .join(confirmations(extract.log, since=window_start), "order_id")
        .transform(with_dc_code, extract)
        .join(extract.variants, "variant_id", "left")
        .withColumns(line_amounts_in_rupees())
        .select(
            F.col("order_id").alias("ord_id"),
            channel.alias("channel"),
            labels.detailed_status().alias("detailed_status"),
            "variant_id",
            concat_display_key("order_id", "variant_id").alias("order_variant_id"),
            to_local("confirmed_at").alias("confirmed_on"),
            "dc_code",
            "product_name",
            "category",
            "customer_id",
            F.col("confirmer_id").alias("modified_by_id"),
            "city_id",
            "payment_method",
            "auto_completed",
            paise_to_rupees("order_total_paise").alias("order_value"),
            paise_to_rupees("shipping_total_paise").alias("shipping_charge"),
            "quantity",
            *LINE_AMOUNT_COLUMNS,
            F.when(is_agent_assisted, "Assisted App")
            .otherwise(channel)
            .alias("channel2"),
        )
    )


def new_user_order_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    new_since: datetime = datetime(2024, 1, 31, 18, 30),
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """List new users' orders with sequence numbers and order counts, repeated for each phone number.

    ``order_logs`` is the row number of a buyer's confirmations, with unconfirmed orders last. ``order_logs_sum``
    is the sum of these row numbers, so it equals 1 only for one-time buyers. ``order_count`` is the maximum
    row number among the orders created by the same account.
    """
    extract = Extract(spark, data_dir)
    confirmation_events = confirmations(extract.log, since=new_since, before=as_of)
    orders = _get_orders_placed_by_new_users(extract, new_since, city_id).select(
        F.col("order_id").alias("ord_id"),
        "user_id",
        "created_by_id",
        "state",
        paise_to_rupees("order_total_paise").alias("order_value"),
        "registration_source",
        to_local("registered_at").alias("registration_date"),
        "numbers",
    )
    sort_keys = [F.asc_nulls_last("confirmed_on"), "ord_id", CELL_COLUMN]
    with Scratch(spark) as scratch:
        confirmation_times = lookup(
            confirmation_events, "ord_id", confirmed_on=to_local("confirmed_at")
        )
        orders_with_times = fan_out(
            scratch.store(orders, "orders"),
            ["ord_id"],
            confirmation_times,
            store=scratch.store,
        )
        numbered_orders = materialize(
            with_row_number(orders_with_times, "user_id", sort_keys, "order_logs").drop(
                CELL_COLUMN
            ),
            "numbered",
        )
    buyer_stats = summarise(
        numbered_orders, "user_id", F.sum("order_logs").alias("order_logs_sum")
    )
    creator_stats = summarise(
        numbered_orders, "created_by_id", F.max("order_logs").alias("order_count")
    )
    return (
        numbered_orders.join(buyer_stats, "user_id")
        .join(creator_stats, "created_by_id")
        .select(
            *numbered_orders.columns,
            "order_logs_sum",
            F.explode_outer("numbers").alias("number"),
            "order_count",
        )
        .drop("numbers")
    )


def _get_orders_placed_by_new_users(
    extract: Extract, new_since: datetime, city_id: int
) -> DataFrame:
    """Return placed orders whose creator registered after ``new_since`` and whose buyer did after the start of that UTC day."""
    placed_orders = extract.orders.filter(
        in_time_range("created_at", after=new_since)
        & (F.col("state") > State.CHECKOUT)
        & (F.col("city_id") == city_id)
    )
    creators = lookup(
        extract.users.filter(in_time_range("created_at", after=new_since)),
        "created_by_id",
    )
    buyers = extract.users.filter(
        in_time_range("created_at", after=start_of_day(new_since))
        & F.col("registration_source").isin(*Channel)
    ).select(
        "user_id",
        "registration_source",
        F.col("created_at").alias("registered_at"),
        F.col("phones.number").alias("numbers"),
    )
    return placed_orders.join(creators, "created_by_id", "left_semi").join(
        buyers, "user_id"
    )
