"""Integrity checks to run on a new extract before building reports from it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.columns import sum_or_zero
from pestle.functions.slots import slot_end, slot_start
from pestle.operators.frames import union_by_name
from pestle.operators.joins import lookup
from pestle.operators.timeline import latest_state_change, is_transition_to
from pestle.sources.extract import Extract

CHECKED_TABLES = (
    "order_status_logs",
    "pharmacy_orders",
    "app_users",
    "line_items",
    "product_variants",
)


def source_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that cause missing, blank or duplicate report rows, one row per check.

    Invalid rows are only counted. A missing table or column, or a column type mismatch, raises
    :class:`~pestle.errors.SchemaError` naming the table or column.
    """
    extract = Extract(spark, data_dir).validate(*CHECKED_TABLES)
    return union_by_name(
        [
            _check_status_log(extract),
            _check_duplicate_log_rows(extract),
            _check_orders(extract),
            _check_line_items(extract),
        ]
    )


def _check_status_log(extract: Extract) -> DataFrame:
    is_confirmation = is_transition_to(State.CONFIRMED)
    order_stats = (
        extract.log.groupBy("order_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_confirmation).alias("confirmations"),
            F.count_if(is_confirmation & F.col("modified_by_id").isNull()).alias(
                "anonymous"
            ),
            latest_state_change()["to_state"].alias("logged_state"),
        )
        .join(
            lookup(extract.orders, "order_id", state="state", found=F.lit(True)),
            "order_id",
            "left",
        )
    )
    has_state_mismatch = F.col("found") & ~F.col("state").eqNullSafe(
        F.col("logged_state")
    )
    return _aggregate_checks(
        order_stats,
        {
            "log_without_order": _orphan_row_counts(),
            "confirmation_without_user": (
                sum_or_zero("confirmations"),
                sum_or_zero("anonymous"),
            ),
            "state_behind_log": (F.count("found"), F.count_if(has_state_mismatch)),
        },
    )


def _check_duplicate_log_rows(extract: Extract) -> DataFrame:
    distinct_rows = extract.log.groupBy(*extract.log.columns).agg(
        F.count("*").alias("rows")
    )
    return _aggregate_checks(
        distinct_rows,
        {"log_repeated": (sum_or_zero("rows"), sum_or_zero(F.col("rows") - 1))},
    )


def _check_orders(extract: Extract) -> DataFrame:
    has_slot = F.col("slot_date").isNotNull() & F.col("slot_description").isNotNull()
    buyer_stats = (
        extract.orders.groupBy("user_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(has_slot).alias("slots"),
            F.count_if(has_slot & (slot_start().isNull() | slot_end().isNull())).alias(
                "unreadable"
            ),
        )
        .join(lookup(extract.users, "user_id", found=F.lit(True)), "user_id", "left")
    )
    return _aggregate_checks(
        buyer_stats,
        {
            "order_without_buyer": _orphan_row_counts(),
            "slot_unreadable": (sum_or_zero("slots"), sum_or_zero("unreadable")),
        },
    )


def _check_line_items(extract: Extract) -> DataFrame:
    variant_stats = (
        extract.lines.groupBy("variant_id")
        .agg(F.count("*").alias("rows"))
        .join(
            lookup(extract.variants, "variant_id", found=F.lit(True)),
            "variant_id",
            "left",
        )
    )
    return _aggregate_checks(
        variant_stats, {"line_without_variant": _orphan_row_counts()}
    )


def _orphan_row_counts() -> tuple[Column, Column]:
    return sum_or_zero("rows"), sum_or_zero("rows", F.col("found").isNull())


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute the checked and failed row counts for all checks in one pass."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            checked_count.alias("checked"),
            failed_count.alias("failed"),
        )
        for name, (checked_count, failed_count) in checks.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
