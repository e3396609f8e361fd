"""Invoice line exports and shipped quantities."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.functions.text import concat_display_key
from pestle.functions.times import in_time_range
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract


def invoice_items_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_start: datetime = datetime(2024, 1, 31, 18, 30),
) -> DataFrame:
    """Export the invoice lines created after ``window_start`` to CSV, with a composite order and invoice key.

    CSV cannot distinguish empty strings from nulls, so the returned DataFrame reads the extract, not the export.
    """
    invoices = Extract(spark, data_dir).invoices
    lines = invoices.select(
        "invoice_id",
        "order_id",
        concat_display_key("order_id", "invoice_id").alias("order_invoice_key"),
        F.inline("invoice_items"),
    ).filter(in_time_range("created_at", after=window_start))
    publish(lines, Outputs(spark, output_dir, "invoice_items_export").csv())
    return lines


def shipped_quantity(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: datetime = datetime(2024, 2, 29, 18, 30),
    lines_after: datetime | None = None,
) -> DataFrame:
    """Sum invoiced and shipped quantities per order and SKU for invoices created after ``window_start``.

    If ``lines_after`` is given, only invoice lines created after that time are included.
    """
    invoices = Extract(spark, data_dir).invoices.filter(
        in_time_range("created_at", after=window_start)
    )
    return (
        invoices.select("order_id", F.inline("invoice_items"))
        .filter(in_time_range("created_at", after=lines_after))
        .groupBy("order_id", "sku")
        .agg(
            concat_display_key("order_id", "sku").alias("order_sku"),
            F.sum("quantity").alias("qty"),
            F.sum("shipped_qty").alias("shipped_qty"),
        )
    )
