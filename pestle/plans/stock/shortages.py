"""Reports on bounces: ordered items that the first-choice store could not supply."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions import labels
from pestle.functions.columns import sum_or_zero
from pestle.functions.text import variant_id_to_sku, sku_to_variant_id
from pestle.functions.times import local_month, to_local
from pestle.operators.confirmations import prune_to_confirmed_id_range, confirmations
from pestle.operators.fan_out import fan_out
from pestle.operators.frames import union_by_name
from pestle.operators.joins import having_match, lookup, summarise
from pestle.periods import local_month_start
from pestle.settings import AS_OF, DEPOT_CODES, UTC_OFFSET
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import Target, publish
from pestle.sources.extract import Extract
from pestle.storage import Scratch

BOUNCE_REPORT_TABLES = (
    "order_deficit_logs",
    "order_status_logs",
    "pharmacy_orders",
    "product_variants",
    "warehouses",
    "line_items",
)
QUANTITY_COLUMNS = ("ordered_qty", "shipped_qty", "bounced_qty")


class BouncedOrders(NamedTuple):
    """Bounce report inputs other than the status log: ``shortages`` and the affected orders' ``lines``."""

    shortages: DataFrame
    lines: DataFrame


def bounced_items_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    confirmation_log: DataFrame | None = None,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
) -> DataFrame:
    """Publish items bounced in recent months with their ordered quantity, as a table and CSV.

    Bounces are joined to line items on the variant's stored SKU, so one with an outdated SKU has
    no ordered quantity. ``window_start`` defaults to the start of the local month two months
    before ``as_of``. A scheduled run passes the ``confirmation_log`` shared by its reports.
    """
    extract = Extract(spark, data_dir).validate(*BOUNCE_REPORT_TABLES)
    outputs = Outputs(spark, output_dir, "bounced_items_report")
    start = window_start or local_month_start(as_of, months_back=2)
    return publish_bounced_items(
        extract, [outputs.table(), outputs.csv()], start, confirmation_log
    )


def publish_bounced_items(
    extract: Extract,
    targets: Sequence[Target],
    window_start: datetime,
    confirmation_log: DataFrame | None = None,
    bounced_orders: BouncedOrders | None = None,
) -> DataFrame:
    """Publish the rows of :func:`bounced_items_report` to the targets.

    Pass ``confirmation_log`` and ``bounced_orders`` if already materialized. The latter must cover the window.
    """
    log = extract.log if confirmation_log is None else confirmation_log
    confirmed = _get_confirmations_after(log, window_start)
    if bounced_orders is None:
        pruned_extract = prune_to_confirmed_id_range(extract, log, after=window_start)
        bounces = _get_bounces(pruned_extract, confirmed)
        lines = pruned_extract.lines
    else:
        bounces = bounced_orders.shortages.join(confirmed, "order_id")
        lines = bounced_orders.lines
    ordered_items = lines.select(
        "order_id",
        variant_id_to_sku("variant_id").alias("sku"),
        F.col("quantity").alias("order_qty"),
    )
    item_columns = ("order_id", "status", "sku", "name")
    shortage_columns = ("deficit_quantity", "level_1_store", "pincode", "confirmed_on")
    bounces = bounces.withColumn("status", labels.status()).select(
        *item_columns, *shortage_columns
    )
    with Scratch(extract.spark) as scratch:
        report_df = fan_out(
            scratch.store(bounces, "bounces"),
            ["order_id", "sku"],
            ordered_items,
            store=scratch.store,
        )
        return publish(
            report_df.select(*item_columns, "order_qty", *shortage_columns).hint(
                "rebalance"
            ),
            *targets,
        )


def materialize_bounced_orders(
    extract: Extract,
    window_start: datetime,
    scratch: Scratch,
    confirmation_log: DataFrame,
) -> BouncedOrders:
    """Materialize the window's bounces and their orders' lines for reuse across :func:`publish_bounced_items` calls."""
    pruned_extract = prune_to_confirmed_id_range(
        extract, confirmation_log, after=window_start
    )
    confirmed_orders = summarise(
        confirmations(confirmation_log, after=window_start), "order_id"
    )
    columns = (
        "order_id",
        "state",
        "sku",
        "name",
        "deficit_quantity",
        "level_1_store",
        "pincode",
    )
    shortages = scratch.store(
        _get_bounces(pruned_extract, confirmed_orders).select(*columns), "shortages"
    )
    lines = having_match(pruned_extract.lines, shortages, "order_id").select(
        "order_id", "variant_id", "quantity"
    )
    return BouncedOrders(shortages, scratch.store(lines, "bounced-lines"))


def bounced_items_recent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    local_window_start: datetime | None = None,
) -> DataFrame:
    """Publish items bounced in recent hours with their order channel, as a table and CSV.

    ``local_window_start`` is in local time. It defaults to ``as_of`` minus 12 hours without time zone
    conversion, so the default window extends back by an additional ``UTC_OFFSET``.
    """
    start = (local_window_start or as_of - timedelta(hours=12)) - UTC_OFFSET
    pruned_extract = prune_to_confirmed_id_range(Extract(spark, data_dir), after=start)
    report_df = _get_bounces(
        pruned_extract, _get_confirmations_after(pruned_extract.log, start)
    ).select(
        "order_id",
        "state",
        "sku",
        "name",
        "deficit_quantity",
        "level_1_store",
        "pincode",
        "confirmed_on",
        F.lower(labels.channel_name()).alias("channel"),
    )
    outputs = Outputs(spark, output_dir, "bounced_items_recent")
    return publish(report_df, outputs.table(), outputs.csv())


def bounced_stock_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
) -> DataFrame:
    """Report whether current store stock, alone or with depot stock, covers each item bounced this month.

    Rows are evaluated independently: depot stock is not reserved for any one store.
    """
    extract = Extract(spark, data_dir)
    confirmed = confirmations(
        extract.log, after=window_start or local_month_start(as_of)
    )
    shortages = extract.shortages.filter(
        F.col("warehouse_id").isNotNull() & F.col("variant_id").isNotNull()
    )
    demand = (
        having_match(shortages, confirmed, "order_id")
        .groupBy("warehouse_id", "variant_id")
        .agg(
            F.count_distinct("order_id").alias("bounced_orders"),
            sum_or_zero("deficit_quantity").alias("bounced_qty"),
        )
    )

    depots = extract.warehouses.filter(F.col("code").isin(*DEPOT_CODES))
    depot_stock = _get_on_hand_stock(
        extract.stock.join(depots, "warehouse_id", "left_semi")
    )
    depot_totals = depot_stock.groupBy("variant_id").agg(
        F.sum("on_hand").alias("in_all_depots")
    )
    own_depot_quantity = F.when(F.col("is_depot"), F.col("on_hand")).otherwise(0)
    coverage = (
        F.when(F.col("store_stock") >= F.col("bounced_qty"), "store")
        .when(
            F.col("store_stock") + F.col("depot_stock") >= F.col("bounced_qty"), "depot"
        )
        .otherwise("none")
    )
    return (
        demand.join(
            _get_on_hand_stock(extract.stock), ["warehouse_id", "variant_id"], "left"
        )
        .join(depot_totals, "variant_id", "left")
        .join(
            lookup(depots, "warehouse_id", is_depot=F.lit(True)), "warehouse_id", "left"
        )
        .fillna(0, ["on_hand", "in_all_depots"])
        .select(
            *demand.columns,
            F.col("on_hand").alias("store_stock"),
            (F.col("in_all_depots") - own_depot_quantity).alias("depot_stock"),
        )
        .withColumn("cover", coverage)
    )


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered, shipped and bounced quantities of invoiced orders per store and local month.

    Shipments and bounces with no matching line item in the order are ignored.
    """
    extract = Extract(spark, data_dir)
    ordered = extract.lines.select(
        "order_id", "variant_id", F.col("quantity").alias("ordered_qty")
    )
    shipped = extract.invoices.select("order_id", F.inline("invoice_items")).select(
        "order_id", "sku", "shipped_qty"
    )
    bounced = extract.shortages.select(
        "order_id", "variant_id", F.col("deficit_quantity").alias("bounced_qty")
    )
    # Union the three sources to aggregate them in one shuffle and avoid join fan-out.
    # Rows stay narrow: the key is numeric, and a non-null ordered quantity indicates that a line item exists.
    item_totals = (
        union_by_name(
            [
                ordered.fillna(0, ["ordered_qty"]),
                shipped.withColumn("variant_id", sku_to_variant_id("sku")),
                bounced,
            ]
        )
        .filter(F.col("variant_id").isNotNull())
        .groupBy("order_id", "variant_id")
        .agg(*(F.sum(name).alias(name) for name in QUANTITY_COLUMNS))
        .filter(F.col("ordered_qty").isNotNull())
    )
    orders = extract.orders.select(
        "order_id", "store_id", local_month("created_at").alias("month")
    )
    return (
        item_totals.join(having_match(orders, extract.invoices, "order_id"), "order_id")
        .groupBy("store_id", "month")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(F.zeroifnull("shipped_qty") < F.col("ordered_qty")).alias(
                "short_articles"
            ),
            *(sum_or_zero(name).alias(name) for name in QUANTITY_COLUMNS),
        )
        .withColumn("fill_rate", F.try_divide("shipped_qty", "ordered_qty"))
    )


def _get_confirmations_after(log: DataFrame, start: datetime) -> DataFrame:
    return confirmations(log, after=start).withColumn(
        "confirmed_on", to_local("confirmed_at")
    )


def _get_bounces(extract: Extract, confirmed: DataFrame) -> DataFrame:
    """Return the bounces of placed orders, with one row per bounce and matching ``confirmed`` row."""
    placed_orders = extract.orders.filter(F.col("state") > State.CHECKOUT).select(
        "order_id", "state"
    )
    return (
        extract.shortages.join(confirmed, "order_id")
        .join(placed_orders, "order_id")
        .join(
            lookup(extract.warehouses, "warehouse_id", level_1_store="store_name"),
            "warehouse_id",
            "left",
        )
        .join(extract.variants, "variant_id", "left")
    )


def _get_on_hand_stock(stock: DataFrame) -> DataFrame:
    """Return the maximum recorded quantity per warehouse and variant, floored at 0."""
    quantity = F.greatest(F.max("available_quantity"), F.lit(0)).cast("bigint")
    return stock.groupBy("warehouse_id", "variant_id").agg(quantity.alias("on_hand"))
