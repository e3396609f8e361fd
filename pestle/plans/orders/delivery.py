"""Delivery slot adherence and delivery time metrics per fulfilment centre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.slots import delivery_flag, slot_end, slot_start
from pestle.functions.times import truncate_to_month, seconds_between
from pestle.operators.timeline import latest_milestones
from pestle.sources.extract import Extract

FLAG_COUNTS = {
    "undelivered": "Undelivered",
    "early": "Early",
    "delayed": "Delay",
    "between_slot": "Between Slot",
}
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def delivery_slot_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time, late and undelivered orders per fulfilment centre and month.

    A delivered order whose slot cannot be parsed counts as on time.
    """
    orders = (
        _get_deliveries(Extract(spark, data_dir))
        .withColumns({"slot_start": slot_start(), "slot_end": slot_end()})
        .withColumn("flag", delivery_flag("delivered_date", "slot_start", "slot_end"))
    )
    delay_seconds = F.when(
        F.col("flag") == "Delay", seconds_between("slot_end", "delivered_date")
    )
    return orders.groupBy(
        "fulfillment_center_id", truncate_to_month("confirmed_on").alias("month")
    ).agg(
        F.count("*").alias("order_count"),
        *(
            F.count_if(F.col("flag") == flag).alias(name)
            for name, flag in FLAG_COUNTS.items()
        ),
        (F.avg(delay_seconds).cast("double") / 60).alias("avg_delay_minutes"),
    )


def approx_delivery_percentiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from confirmation to delivery for each fulfilment centre.

    The relative rank error is at most 1 / ``accuracy``. Sketches are built per task and merged,
    which avoids sorting all of a high-volume centre's orders in a single partition.
    """
    delivery_hours = (
        seconds_between("confirmed_on", "delivered_date").cast("double") / 3600
    )
    return (
        _get_deliveries(Extract(spark, data_dir))
        .filter(F.col("delivered_date") >= F.col("confirmed_on"))
        .groupBy("fulfillment_center_id")
        .agg(
            F.count("*").alias("delivered_count"),
            F.percentile_approx(
                delivery_hours, list(QUANTILES.values()), accuracy
            ).alias("estimates"),
        )
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def _get_deliveries(extract: Extract) -> DataFrame:
    """Return confirmed orders with their latest confirmation and delivery timestamps in local time."""
    return (
        extract.log.filter(F.col("to_state").isin(State.CONFIRMED, State.DELIVERED))
        .groupBy("order_id")
        .agg(*latest_milestones("confirmed_on", "delivered_date"))
        .filter(F.col("confirmed_on").isNotNull())
        .join(extract.orders, "order_id")
    )
