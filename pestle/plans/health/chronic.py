"""Reports on customers who buy chronic medicines and their refill due dates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import Property, State
from pestle.functions.lists import entry_count, property_values
from pestle.functions.times import local_day
from pestle.operators.confirmations import confirmed_orders
from pestle.settings import AS_OF, HOME_CITY_ID
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract

ACUTE = "Acute"
CHRONIC = "Chronic"


def acute_chronic_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_start: datetime = datetime(2015, 12, 31, 18, 30),
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """Publish the master table classifying customers as chronic, or as acute if they bought only acute medicines.

    Guest orders are grouped under a null ``user_id``.
    """
    extract = Extract(spark, data_dir)
    categories = property_values(Property.ACUTE_CHRONIC)
    is_chronic = F.when(F.array_contains(categories, CHRONIC), True).when(
        F.array_contains(categories, ACUTE), False
    )
    classified_variants = extract.variants.select(
        "variant_id", is_chronic.alias("is_chronic")
    ).dropna()
    classified_customers = (
        extract.lines.join(classified_variants, "variant_id")
        .groupBy("order_id")
        .agg(F.bool_or("is_chronic").alias("is_chronic"))
        .join(extract.orders.filter(F.col("city_id") == city_id), "order_id")
        .join(confirmed_orders(extract.log, since=window_start), "order_id")
        .groupBy("user_id")
        .agg(
            F.when(F.bool_or("is_chronic"), CHRONIC)
            .otherwise(ACUTE)
            .alias("acute_chronic")
        )
    )
    return publish(
        classified_customers, Outputs(spark, output_dir, "acute_chronic_master").table()
    )


def chronic_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a phone number who have ever added a chronic medicine to an order or cart."""
    extract = Extract(spark, data_dir)
    chronic_order_ids = _get_chronic_order_lines(extract).select("order_id").distinct()
    user_ids = (
        extract.orders.join(chronic_order_ids, "order_id").select("user_id").distinct()
    )
    users_with_phone = extract.users.filter(entry_count(F.col("phones.number")) > 0)
    return users_with_phone.join(user_ids, "user_id", "left_semi").select(
        "user_id", F.lit(CHRONIC).alias("property_value")
    )


def chronic_refill_due(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a call list of overdue chronic medicine refills per customer and product variant.

    The due date is the last delivered purchase plus the mean purchase interval, rounded down to
    whole days. Computing the interval requires purchases on at least two distinct days.
    """
    extract = Extract(spark, data_dir)
    delivered_orders = extract.orders.filter(
        (F.col("state") == State.DELIVERED) & F.col("user_id").isNotNull()
    )
    purchase_days = (
        _get_chronic_order_lines(extract)
        .join(delivered_orders, "order_id")
        .join(confirmed_orders(extract.log), "order_id")
        .select("user_id", "variant_id", local_day("confirmed_at").alias("day"))
        .distinct()
    )
    span_days = F.datediff("last_purchase", "first_purchase")
    return (
        purchase_days.groupBy("user_id", "variant_id")
        .agg(
            F.count("*").cast("int").alias("purchase_days"),
            F.min("day").alias("first_purchase"),
            F.max("day").alias("last_purchase"),
        )
        .withColumn(
            "usual_gap_days",
            F.floor(F.try_divide(span_days, F.col("purchase_days") - 1)).cast("int"),
        )
        .withColumn("due_on", F.date_add("last_purchase", "usual_gap_days"))
        .filter(F.col("due_on") < as_of.date())
        .drop("first_purchase")
    )


def _get_chronic_order_lines(extract: Extract) -> DataFrame:
    chronic_variants = extract.variants.filter(
        F.array_contains(property_values(Property.ACUTE_CHRONIC), CHRONIC)
    )
    return extract.lines.join(chronic_variants, "variant_id", "left_semi")
