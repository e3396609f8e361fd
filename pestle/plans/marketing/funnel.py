"""Sign-up funnels: counts of new users who request an OTP, verify it, add to cart and place an order.

Steps are counted independently, so a later step's count can exceed an earlier one's.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import SELF_SERVICE_CHANNELS, Channel, State
from pestle.functions.columns import sum_or_zero
from pestle.functions.labels import CHANNEL_NAMES, channel_name
from pestle.functions.times import local_month, to_local, in_time_range
from pestle.operators.frames import union_by_name
from pestle.operators.joins import store_with_key_range
from pestle.operators.timeline import is_transition_to
from pestle.periods import local_month_bounds
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract
from pestle.storage import Scratch

# Maps each step's column name to its label in the monthly funnel.
STEPS = {
    "otp_requested": "OTP_requested",
    "otp_verified": "OTP_Verified",
    "added_to_cart": "Added_to_Cart",
    "placed_order": "Placed_Order",
}


def marketing_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: date = date(2024, 12, 1),
) -> DataFrame:
    """Publish the eight-step funnel for one local month's new mobile and website users to a table and CSV."""
    sources = [CHANNEL_NAMES[channel] for channel in SELF_SERVICE_CHANNELS]
    agg_exprs = {
        f"{source}_{label}": sum_or_zero(step, F.col("source") == source)
        for source in sources
        for step, label in STEPS.items()
    }
    outputs = Outputs(spark, output_dir, "marketing_funnel")
    with Scratch(spark) as scratch:
        funnels = build_cohort_funnels(Extract(spark, data_dir), scratch, month)
        return publish(
            _aggregate_funnel_steps(funnels, agg_exprs), outputs.table(), outputs.csv()
        )


def marketing_funnel_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month: date | None = None,
) -> DataFrame:
    """Backfill the mobile and website funnels for all months and return the full history table.

    If ``month`` is given, only that partition is recomputed and overwritten.
    """
    history_table = Outputs(spark, output_dir, "marketing_funnel_backfill").partitioned(
        "month"
    )
    with Scratch(spark) as scratch:
        funnels = build_cohort_funnels(Extract(spark, data_dir), scratch, month)
        history_table.replace(
            funnels, None if month is None else [date(month.year, month.month, 1)]
        )
    return history_table.read()


def funnel_from_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: datetime = datetime(2024, 2, 29, 18, 30),
    source: int = Channel.MOBILE,
) -> DataFrame:
    """Compute the four-step funnel to date for one source's new users, using orders instead of the status log."""
    extract = Extract(spark, data_dir)
    cohort = extract.users.filter(
        (F.col("registration_source") == source)
        & in_time_range("created_at", after=window_start)
    )
    user_order_stats = extract.orders.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.max("state").alias("state")
    )
    otp_flags = cohort.select(
        "user_id",
        in_time_range(F.array_max("phones.otp_requested_at"), after=window_start).alias(
            "requested"
        ),
        in_time_range(F.array_max("phones.otp_verified_at"), after=window_start).alias(
            "verified"
        ),
    )
    agg_exprs = {
        "new_users": F.count_if("requested"),
        "registered": F.count_if("verified"),
        "added_to_cart": F.count("orders"),
        "order_placed": F.count_if(F.col("state") > State.CHECKOUT),
    }
    return _aggregate_funnel_steps(
        otp_flags.join(user_order_stats, "user_id", "left"), agg_exprs
    )


def build_cohort_funnels(
    extract: Extract, scratch: Scratch, month: date | None = None
) -> DataFrame:
    """Count the four funnel steps per sign-up ``month`` and ``source``, for one or all months, in one log scan.

    OTP events count only within the sign-up month. The cart and order steps have no time limit and
    count the distinct accounts that modified the cohort's orders through the sign-up channel.
    """
    start, end = local_month_bounds(month) if month else (None, None)
    cohort = (
        extract.users.filter(in_time_range("created_at", after=start, before=end))
        .filter(F.col("registration_source").isin(*SELF_SERVICE_CHANNELS))
        .withColumn("month", _funnel_month(F.col("created_at")))
        .filter(F.col("month").isNotNull())
        .select("user_id", "month", "registration_source", "phones")
    )
    otp_flags = cohort.select(
        "month",
        "registration_source",
        F.exists("phones.otp_requested_at", _in_sign_up_month).alias("otp_requested"),
        F.exists("phones.otp_verified_at", _in_sign_up_month).alias("otp_verified"),
    )

    activity_flags = (
        _get_cohort_events(extract, cohort, scratch)
        .groupBy("month", "registration_source", "modified_by_id")
        .agg(
            F.bool_or(is_transition_to(State.CART)).alias("added_to_cart"),
            F.bool_or(is_transition_to(State.CONFIRMED)).alias("placed_order"),
        )
    )
    return (
        union_by_name([otp_flags, activity_flags])
        .groupBy("month", channel_name("registration_source").alias("source"))
        .agg(*(F.count_if(step).alias(step) for step in STEPS))
    )


def _get_cohort_events(
    extract: Extract, cohort: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return cart edits and confirmations for the cohort's orders, pruning the log scan to their ID range."""
    orders = extract.orders.join(cohort, "user_id").select(
        "order_id", "month", "registration_source"
    )
    orders, in_id_range = store_with_key_range(
        scratch, orders, "order_id", "cohort-orders"
    )
    is_cart_edit = (F.col("from_state") == State.CART) & is_transition_to(State.CART)
    return (
        extract.where_order(in_id_range)
        .log.filter(
            (is_cart_edit | is_transition_to(State.CONFIRMED))
            & F.col("modified_by_id").isNotNull()
        )
        .filter(F.col("channel").isin(*SELF_SERVICE_CHANNELS))
        .select(
            "order_id",
            F.col("channel").alias("registration_source"),
            "modified_by_id",
            "to_state",
        )
        .join(orders, ["order_id", "registration_source"])
    )


def _funnel_month(time: Column) -> Column:
    """Return a timestamp's local month, or null at the exact month start, since both funnel bounds are exclusive."""
    month = local_month(time)
    return F.when(to_local(time) > month.cast("timestamp_ntz"), month)


def _in_sign_up_month(time: Column) -> Column:
    return _funnel_month(time) == F.col("month")


def _aggregate_funnel_steps(
    df: DataFrame, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate and unpivot to one row per step, in the given order, even if the input is empty."""
    totals = df.agg(*(expr.alias(step) for step, expr in agg_exprs.items()))
    return totals.unpivot([], list(agg_exprs), "step", "user_count")
