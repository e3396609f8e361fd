"""The order report that feeds the dashboards, and its variants."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.functions import labels
from pestle.functions.money import paise_to_whole_rupees
from pestle.operators.fan_out import CELL_COLUMN, fan_out
from pestle.operators.frames import report_columns
from pestle.operators.groups import sort_with_salt, with_row_number
from pestle.periods import local_month_start
from pestle.plans.orders.report_rows import (
    ReportWindow,
    FirstOrderCandidates,
    describe_confirmed_orders,
    find_first_orders,
    with_first_order_flag,
    with_fulfilment,
    with_fulfilment_and_store_responses,
    with_latest_fulfilment,
)
from pestle.settings import AS_OF
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import Target, publish
from pestle.sources.extract import Extract
from pestle.storage import Scratch, materialize

REPORT_TABLES = (
    "order_status_logs",
    "pharmacy_orders",
    "app_users",
    "warehouses",
    "invoices",
)
COUPON_REPORT_TABLES = (*REPORT_TABLES, "order_promotions")
COUPON_MONTHS_BACK = 2
DASHBOARDS = ("summary", "call_centre", "operations")

# Output columns of the order report. Order matters because the dashboards reference them by position.
REPORT_COLUMNS = (
    "order_id",
    "created_by_id",
    "status",
    "city_id",
    "delivery_remarks",
    "payment_method",
    "new_flag",
    "order_value",
    "shipping_charge",
    "detailed_status",
    "out_for_delivery",
    "confirmed_on",
    "channel_name",
    "shipped",
    "fulfillment_center",
    "slot_description",
    "expected_delivery",
    "modified_by",
    "reason",
    "remarks",
    "cancelled_date",
    "delivered_date",
    "channel2",
    "invoiced_amt",
    "shipped_by",
    "exp_delivery_start",
    "exp_delivery_end",
    "delivery_flag",
    "number",
    "user_name",
    "pincode",
    "wallet_amount",
    "order_action",
    "actual_mapped_dc",
    "registration_date",
)

# Order columns included in the coupon redemption summary.
COUPON_USE_COLUMNS = (
    "order_id",
    "created_by_id",
    "status",
    "new_flag",
    "order_value",
    "confirmed_on",
    "channel2",
    "fulfillment_center",
)

# Columns that can differ between rows of the same order after the one-to-many joins.
FAN_OUT_COLUMNS = (
    "shipped",
    "shipped_by",
    "out_for_delivery",
    "delivered_date",
    "cancelled_date",
    "reason",
    "remarks",
    "invoiced_at",
    "invoiced_amt",
    "wallet_amount",
    "number",
)


def order_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    confirmation_log: DataFrame | None = None,
    firsts: DataFrame | None = None,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
    dashboards: Sequence[str] = DASHBOARDS,
    oldest_first: bool = False,
) -> DataFrame:
    """Publish the month's confirmed orders with timeline, channel, slot, invoice, customer and first-order flag.

    Every dashboard gets the same rows, by default newest confirmation first. ``window_start`` defaults
    to the start of the local month of ``as_of``. The window has no upper bound, so orders confirmed after
    ``as_of`` are also included. Each order fans out to one row per combination of milestones, invoices,
    phone numbers and store responses; ``order_duplicate_audit`` lists orders with multiple rows. Scheduled
    runs pass a precomputed ``confirmation_log`` and ``firsts`` (first orders) to reuse them across reports.
    """
    extract = Extract(spark, data_dir).validate(*REPORT_TABLES)
    targets = list(map(Outputs(spark, output_dir, "order_report").table, dashboards))
    start = window_start or local_month_start(as_of)
    return publish_order_report(
        extract, targets, as_of, start, oldest_first, confirmation_log, firsts=firsts
    )


def publish_order_report(
    extract: Extract,
    targets: Sequence[Target],
    as_of: datetime,
    window_start: datetime,
    oldest_first: bool = False,
    confirmation_log: DataFrame | None = None,
    rivals: FirstOrderCandidates | None = None,
    firsts: DataFrame | None = None,
) -> DataFrame:
    """Publish the rows of :func:`order_report` to the targets.

    To reuse materialized inputs, pass ``confirmation_log`` and either ``firsts`` (first orders) or
    ``rivals`` (first-order candidates).
    """
    sort_order = F.asc("confirmed_on") if oldest_first else F.desc("confirmed_on")
    with Scratch(extract.spark) as scratch:
        window = ReportWindow(extract, window_start, scratch, confirmation_log)
        orders, firsts = _materialize_orders_and_first_orders(
            window, as_of, firsts, rivals
        )
        report = (
            with_fulfilment_and_store_responses(orders, window, firsts)
            .transform(with_first_order_flag)
            .orderBy(sort_order, "order_id", CELL_COLUMN)
        )
        return publish(report_columns(report, REPORT_COLUMNS), *targets)


def order_report_coupons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    confirmation_log: DataFrame | None = None,
    firsts: DataFrame | None = None,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
    dashboards: Sequence[str] = ("reorders", "coupons"),
) -> DataFrame:
    """Publish the order report for recent months with redeemed coupons, and return one row per order and coupon.

    The dashboards get all columns of ``order_report``, oldest confirmation first, with rows repeated for
    each promotion. The returned summary excludes the fulfilment details that cause join fan-out.
    ``window_start`` defaults to the start of the local month two months before ``as_of``. Scheduled runs
    pass a precomputed ``confirmation_log`` and ``firsts`` (first orders) to reuse them across reports.
    """
    extract = Extract(spark, data_dir).validate(*COUPON_REPORT_TABLES)
    start = window_start or local_month_start(as_of, COUPON_MONTHS_BACK)
    outputs = Outputs(spark, output_dir, "order_report_coupons")
    with Scratch(spark) as scratch:
        window = ReportWindow(extract, start, scratch, confirmation_log)
        coupons = window.extract.promotions.select(
            "order_id",
            "promotion_id",
            "coupon_code",
            paise_to_whole_rupees("promotion_total_paise").alias("amount_discounted"),
            paise_to_whole_rupees("cash_back_total_paise").alias("cashback"),
        )
        orders, firsts = _materialize_orders_and_first_orders(window, as_of, firsts)
        report = (
            with_fulfilment_and_store_responses(orders, window, coupons, firsts)
            .transform(with_first_order_flag)
            .orderBy("confirmed_on", "order_id", CELL_COLUMN)
        )
        redemptions = with_first_order_flag(
            fan_out(orders, ["order_id"], coupons, firsts, store=scratch.store)
        )
        redemptions = materialize(
            redemptions.select(*COUPON_USE_COLUMNS, *coupons.columns[1:]), "coupon-uses"
        )
        publish(
            report_columns(report, (*REPORT_COLUMNS, "promotion_id", "coupon_code")),
            *map(outputs.table, dashboards),
        )
    return redemptions


def order_report_deduplicated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
) -> DataFrame:
    """Publish the order report with exactly one row per order, so values can be summed without double counting.

    Keeps the latest occurrence of each milestone, sums the invoices and uses the worst store
    response.
    """
    extract = Extract(spark, data_dir).validate(*REPORT_TABLES)
    target = Outputs(spark, output_dir, "order_report_deduplicated").table()
    with Scratch(spark) as scratch:
        window = ReportWindow(
            extract, window_start or local_month_start(as_of), scratch
        )
        report = (
            describe_confirmed_orders(window)
            .withColumn("order_action", labels.worst_order_action())
            .join(find_first_orders(window, as_of), "order_id", "left")
            .transform(with_first_order_flag)
            .transform(with_latest_fulfilment, window)
            .transform(report_columns, REPORT_COLUMNS)
        )
        return publish(
            sort_with_salt(report, F.desc("confirmed_on"), "order_id"), target
        )


def order_detail_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
) -> DataFrame:
    """Return recent months' confirmed orders with full details, numbered per customer, for ad hoc analysis.

    Rows fan out as in ``order_report``, except by store response. ``nth_order`` numbers a customer's
    rows, not orders, and ``new_flag`` marks their first row within the window. ``window_start``
    defaults to the start of the local month two months before ``as_of``.
    """
    start = window_start or local_month_start(as_of, months_back=2)
    shared_columns = [
        name for name in REPORT_COLUMNS if name not in ("new_flag", "order_action")
    ]
    detail_columns = (
        "auto_completed",
        "doctor_names",
        "customer_id",
        "invoiced_at",
        "registration_source",
    )
    sort_columns = [
        "confirmed_on",
        "order_id",
        *map(F.asc_nulls_last, FAN_OUT_COLUMNS),
        CELL_COLUMN,
    ]
    with Scratch(spark) as scratch:
        window = ReportWindow(Extract(spark, data_dir), start, scratch)
        [orders] = window.store(describe_confirmed_orders)
        report = with_fulfilment(orders, window).select(
            *shared_columns, *detail_columns, CELL_COLUMN
        )
        numbered_report = with_row_number(
            report, "created_by_id", sort_columns, "nth_order"
        ).drop(CELL_COLUMN)
    return numbered_report.withColumn(
        "new_flag", labels.first_order_label(F.col("nth_order") == 1)
    )


def _materialize_orders_and_first_orders(
    window: ReportWindow,
    as_of: datetime,
    firsts: DataFrame | None,
    rivals: FirstOrderCandidates | None = None,
) -> list[DataFrame]:
    """Materialize the window's orders and first orders, reusing ``firsts`` if given.

    ``firsts`` may be computed over a longer window, since it flags the same orders.
    """
    if firsts is None:
        return window.store(
            describe_confirmed_orders,
            partial(find_first_orders, as_of=as_of, rivals=rivals),
        )
    return [*window.store(describe_confirmed_orders), firsts]
