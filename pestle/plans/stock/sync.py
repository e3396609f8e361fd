"""Reports that monitor stock and order synchronization with external systems."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import SyncStatus
from pestle.functions.columns import null_as_false
from pestle.functions.labels import label
from pestle.functions.lists import typed_array_literal
from pestle.functions.text import contains_all
from pestle.functions.times import in_time_range
from pestle.periods import day_bounds, start_of_day
from pestle.settings import AS_OF, MONITORED_SYSTEMS
from pestle.sources.extract import Extract, filter_time_range

TODAY = AS_OF.date()
YESTERDAY = TODAY - timedelta(days=1)
UNFINISHED_STATUSES = {SyncStatus.PENDING: "pending", SyncStatus.FAILURE: "failure"}


def stock_sync_status(
    spark: SparkSession, data_dir: str, *, day: date = TODAY
) -> DataFrame:
    """Return the latest stock sync time per ERP store code, and whether it was on or after the UTC ``day``."""
    stores = _aggregate_by_erp_code(_get_latest_syncs(Extract(spark, data_dir)))
    return stores.withColumn(
        "synced_today",
        null_as_false(in_time_range("last_synced_date", since=start_of_day(day))),
    )


def stores_synced_today(
    spark: SparkSession, data_dir: str, *, day: date = TODAY
) -> DataFrame:
    """List the ERP store codes whose stock was synced on or after the UTC ``day``.

    Unlike in ``stock_sync_status``, the code and name come only from warehouses that synced.
    """
    return _aggregate_by_erp_code(
        _get_latest_syncs(Extract(spark, data_dir)).filter(
            in_time_range("last_synced_at", since=start_of_day(day))
        )
    )


def stores_not_synced(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = TODAY,
    expected_ids: Sequence[int] | None = None
) -> DataFrame:
    """List the stores that were expected to sync their stock on the UTC ``day`` but have not.

    Checks ``expected_ids`` if given, including unknown ids, and otherwise the warehouses marked ``must_sync``.
    If several synced stores share an ERP code, only the one with the highest id counts as synced.
    """
    extract = Extract(spark, data_dir)
    if expected_ids is None:
        expected_stores = extract.warehouses.filter("must_sync")
    else:
        ids_df = spark.range(1).select(
            F.explode(typed_array_literal(sorted(set(expected_ids)), "bigint")).alias(
                "warehouse_id"
            )
        )
        expected_stores = ids_df.join(extract.warehouses, "warehouse_id", "left")
    synced_stores = (
        _get_latest_syncs(extract)
        .filter(in_time_range("last_synced_at", since=start_of_day(day)))
        .groupBy("erp_code")
        .agg(F.max("warehouse_id").alias("warehouse_id"))
    )
    return expected_stores.join(synced_stores, "warehouse_id", "left_anti").select(
        "warehouse_id", "code", "store_name"
    )


def sync_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = YESTERDAY,
    systems: Sequence[str] = MONITORED_SYSTEMS
) -> DataFrame:
    """List the pending and failed calls to external systems that were last updated on the UTC ``day``."""
    start, end = day_bounds(day)
    calls = filter_time_range(
        Extract(spark, data_dir).sync_calls, "updated_at", since=start, before=end
    )
    return calls.filter(
        F.col("status").isin(*UNFINISHED_STATUSES) & F.col("type").isin(*systems)
    ).select(
        "sync_id",
        "type",
        "type_order_id",
        label("status", UNFINISHED_STATUSES).alias("sync_status"),
        "order_id",
        "type_of_api",
        "created_at",
        "updated_at",
        "error_message",
        "retry_counts",
    )


def sync_request_search(
    spark: SparkSession,
    data_dir: str,
    *,
    texts: Sequence[str] = ("item_code: E0000001", "077020")
) -> DataFrame:
    """Find the stock sync requests that contain all of ``texts``, typically an item code and a store's ERP code."""
    calls = Extract(spark, data_dir).sync_calls
    return calls.filter(contains_all("parameters", texts)).select(
        "sync_id", "status", "created_at", "parameters"
    )


def _get_latest_syncs(extract: Extract) -> DataFrame:
    """Return the latest sync per warehouse id in the stock table, aggregating first to keep the join small."""
    latest_syncs = extract.stock.groupBy("warehouse_id").agg(
        F.max("last_synced_at").alias("last_synced_at")
    )
    return latest_syncs.join(extract.warehouses, "warehouse_id", "left")


def _aggregate_by_erp_code(latest_syncs: DataFrame) -> DataFrame:
    return latest_syncs.groupBy("erp_code").agg(
        F.max("code").alias("dc_code"),
        F.max("store_name").alias("warehouse"),
        F.max("last_synced_at").alias("last_synced_date"),
    )
