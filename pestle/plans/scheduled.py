"""Single entry point for the scheduled reports. Scheduling is left to an external tool such as cron."""

import logging
import threading
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.functions.times import at
from pestle.operators.confirmations import store_confirmation_log
from pestle.periods import local_month_start
from pestle.plans.carts.abandoned import CART_TABLES, cart_abandoned_report
from pestle.plans.orders.report import (
    COUPON_MONTHS_BACK,
    COUPON_REPORT_TABLES,
    REPORT_TABLES,
    order_report,
    order_report_coupons,
)
from pestle.plans.orders.report_rows import ReportWindow, find_first_orders
from pestle.plans.sales.items import SALES_TABLES, brand_list_sales, item_sales_report
from pestle.plans.stock.shortages import BOUNCE_REPORT_TABLES, bounced_items_report
from pestle.settings import AS_OF
from pestle.sinks.incremental import KeyedTable
from pestle.sinks.outputs import Outputs
from pestle.sources.extract import Extract
from pestle.storage import Scratch, create_scratch_folder
from pestle.threads import map_concurrently

logger = logging.getLogger(__name__)

# Each report's job and required tables, in submission order. The two order reports are spaced apart
# because building both of their large query plans concurrently is memory-intensive.
SCHEDULED_REPORTS = {
    "order_report": (order_report, REPORT_TABLES),
    "item_sales_report": (item_sales_report, SALES_TABLES),
    "brand_list_sales": (brand_list_sales, SALES_TABLES),
    "cart_abandoned_report": (cart_abandoned_report, CART_TABLES),
    "bounced_items_report": (bounced_items_report, BOUNCE_REPORT_TABLES),
    "order_report_coupons": (order_report_coupons, COUPON_REPORT_TABLES),
}
# Reports that flag first orders, and all reports that read confirmations from the status log.
ORDER_REPORTS = {"order_report", "order_report_coupons"}
CONFIRMATION_REPORTS = {
    *ORDER_REPORTS,
    "item_sales_report",
    "brand_list_sales",
    "bounced_items_report",
}

STATUS_PUBLISHED = "published"
STATUS_FAILED = "failed"


def scheduled_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    reports: Sequence[str] = tuple(SCHEDULED_REPORTS),
    concurrency: int = 3,
) -> DataFrame:
    """Run and publish the scheduled reports for an as-of time, and return the run log.

    A failed report is logged and recorded as 'failed' without stopping the others. Each outcome is
    persisted immediately, and reports already published for ``as_of`` are skipped, so calling this
    again resumes an interrupted run. If another run is active, this one does nothing and raises
    :class:`~pestle.errors.RunActiveError`.
    """
    if not reports or not set(reports) <= set(SCHEDULED_REPORTS):
        raise ValueError(
            f"reports must be one or more of {', '.join(SCHEDULED_REPORTS)}; got {list(reports)}"
        )
    extract = Extract(spark, data_dir).validate(
        *sorted({table for name in reports for table in SCHEDULED_REPORTS[name][1]})
    )

    output_dir = output_dir or create_scratch_folder(spark, "trial")
    outputs = Outputs(spark, output_dir, "scheduled_reports_run")
    run_log = outputs.keyed(["as_of", "report"], "run_record")
    run_log_lock = threading.Lock()

    def run_and_record(name: str) -> None:
        entry = _build_run_log_entry(
            spark,
            name,
            as_of,
            _run_report(
                spark, name, data_dir, output_dir, as_of, **shared_inputs[name]
            ),
        )
        with run_log_lock:
            run_log.upsert(entry, position=(run_log.position or 0) + 1)

    with outputs.lock(), Scratch(spark) as scratch:
        published_reports = _get_published_reports(run_log, as_of)
        pending_reports = [
            name for name in dict.fromkeys(reports) if name not in published_reports
        ]
        shared_inputs = _materialize_shared_inputs(
            extract, pending_reports, as_of, scratch
        )
        map_concurrently(spark, run_and_record, pending_reports, concurrency)
    return run_log.read().filter(
        (F.col("as_of") == at(as_of)) & F.col("report").isin(*reports)
    )


def _materialize_shared_inputs(
    extract: Extract, reports: Sequence[str], as_of: datetime, scratch: Scratch
) -> dict[str, dict[str, DataFrame]]:
    """Materialize inputs used by two or more reports, and return them as extra keyword arguments per report."""
    shared_inputs = {name: {} for name in reports}
    consumers = CONFIRMATION_REPORTS.intersection(reports)
    if len(consumers) < 2:
        return shared_inputs
    try:
        confirmation_log = store_confirmation_log(extract.log, scratch)
        for name in consumers:
            shared_inputs[name]["confirmation_log"] = confirmation_log
        if ORDER_REPORTS <= consumers:
            # The coupon report's window contains the order report's window.
            window = ReportWindow(
                extract,
                local_month_start(as_of, COUPON_MONTHS_BACK),
                scratch,
                confirmation_log,
            )
            first_orders = scratch.store(
                find_first_orders(window, as_of), "first-orders"
            )
            for name in ORDER_REPORTS:
                shared_inputs[name]["firsts"] = first_orders
    except Exception:
        logger.exception(
            "a shared step failed for %s, so each report tries it alone", as_of
        )
    return shared_inputs


def _run_report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    **shared_inputs: DataFrame,
) -> int | None:
    """Run a report and return its row count, or None if it fails."""
    job, _ = SCHEDULED_REPORTS[name]
    try:
        return job(spark, data_dir, output_dir, as_of=as_of, **shared_inputs).count()
    except Exception:
        logger.exception("report %s failed for %s", name, as_of)
        return None


def _get_published_reports(run_log: KeyedTable, as_of: datetime) -> set[str]:
    if run_log.position is None:
        return set()
    entries = run_log.read().filter(
        (F.col("as_of") == at(as_of)) & (F.col("outcome") == STATUS_PUBLISHED)
    )
    # Safe to collect: each as-of time has at most one entry per scheduled report.
    return {entry["report"] for entry in entries.collect()}


def _build_run_log_entry(
    spark: SparkSession, name: str, as_of: datetime, row_count: int | None
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.lit(name).alias("report"),
        at(as_of).alias("as_of"),
        F.lit(row_count).cast("bigint").alias("row_count"),
        F.lit(STATUS_FAILED if row_count is None else STATUS_PUBLISHED).alias(
            "outcome"
        ),
    )
