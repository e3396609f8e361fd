"""Customer loyalty reports: tier segmentation, reorder cohorts and active customer counts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestle.functions.labels import channel_name
from pestle.functions.money import paise_to_rupees, sum_as_rupees
from pestle.functions.times import local_day, local_month, truncate_to_month
from pestle.operators.confirmations import confirmations, confirmed_orders
from pestle.sources.extract import Extract

SEGMENT_WINDOW_START = datetime(2023, 12, 31, 18, 31)

# Minimum number of active months for each tier, highest tier first.
GRADE_THRESHOLDS = {"Platinum": 10, "Diamond": 7, "Gold": 5, "Silver": 3}
GRADING_TICKET_THRESHOLD_RUPEES = 500

# A HyperLogLog sketch with 2^14 buckets has a standard error below 1%.
SKETCH_BUCKET_BITS = 14


def user_segments(
    spark: SparkSession, data_dir: str, *, window_start: datetime = SEGMENT_WINDOW_START
) -> DataFrame:
    """Segment customers into Platinum, Diamond, Gold, Silver or Others by active months and average ticket size.

    Each confirmation counts as an order in its UTC month. Average ticket size is the unweighted mean
    of the monthly average order values. Guest orders are grouped under a null ``user_id``.
    """
    extract = Extract(spark, data_dir)
    orders = extract.orders.select(
        "order_id", "user_id", "order_total_paise", F.lit(True).alias("order_exists")
    )
    monthly_totals = (
        confirmations(extract.log, after=window_start)
        .join(orders, "order_id", "left")
        .groupBy("user_id", truncate_to_month("confirmed_at"))
        .agg(
            F.count("order_exists").alias("orders"),
            F.count("order_total_paise").alias("priced_orders"),
            F.sum("order_total_paise").alias("paise"),
        )
    )
    # Use decimals so that floating-point summation order cannot push an average of exactly 500 over the threshold.
    mean_paise = F.try_divide(
        F.col("paise").cast("decimal(20,0)"), F.col("priced_orders")
    )
    return (
        monthly_totals.groupBy("user_id")
        .agg(
            F.avg("orders").alias("avg_monthly_orders"),
            F.sum("orders").alias("total_orders"),
            F.count("*").alias("active_months"),
            (F.avg(mean_paise).cast("double") / 100).alias("avg_ticket_size"),
            paise_to_rupees(F.sum("paise")).alias("customer_yearly_value"),
        )
        .withColumn("user_category", _customer_grade())
    )


def reorder_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first-order month."""
    extract = Extract(spark, data_dir)
    monthly_totals = (
        confirmed_orders(extract.log)
        .join(extract.orders.filter(F.col("user_id").isNotNull()), "order_id")
        .groupBy("user_id", local_month("confirmed_at").alias("month"))
        .agg(
            F.count("*").alias("order_count"), F.sum("order_total_paise").alias("paise")
        )
    )
    # Partitions of both windows hold one row per month. A cohort peaks in its first month, so the max is its size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_totals.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("buyers"),
            F.sum("order_count").alias("order_count"),
            sum_as_rupees("paise").alias("order_value"),
        )
        .withColumn("retention", F.col("buyers") / cohort_size)
    )


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per local month and channel, with 'All' rows for the totals.

    One HyperLogLog sketch is built per month and channel. The totals merge those sketches, so they
    count each customer once without rescanning the orders.
    """
    extract = Extract(spark, data_dir)
    month = F.date_format(local_day("confirmed_at"), "yyyy-MM")
    sketches = (
        confirmations(extract.log)
        .join(extract.orders.filter(F.col("user_id").isNotNull()), "order_id")
        .groupBy(month.alias("month"), channel_name().alias("channel_name"))
        .agg(
            F.count("*").alias("confirmations"),
            F.hll_sketch_agg("user_id", SKETCH_BUCKET_BITS).alias("sketch"),
        )
    )
    return (
        sketches.cube("month", "channel_name")
        .agg(
            F.sum("confirmations").alias("confirmations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .fillna("All", ["month", "channel_name"])
    )


def _customer_grade() -> Column:
    is_eligible = (F.col("avg_monthly_orders") >= 1) & (
        F.col("avg_ticket_size") > GRADING_TICKET_THRESHOLD_RUPEES
    )
    tiers = (
        F.when(is_eligible & (F.col("active_months") >= months), tier)
        for tier, months in GRADE_THRESHOLDS.items()
    )
    return F.coalesce(*tiers, F.lit("Others"))
