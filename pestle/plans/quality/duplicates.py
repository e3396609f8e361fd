"""Audits of double counting caused by duplicate source rows and join fan-out."""

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.columns import ColumnOrName, sum_or_zero
from pestle.functions.lists import (
    ASSIGNMENT_ACTIONS,
    assignment_times,
    entry_count,
    active_phone_numbers,
)
from pestle.functions.money import paise_to_rupees
from pestle.functions.times import in_time_range
from pestle.operators.confirmations import prune_to_confirmed_id_range, confirmed_orders
from pestle.operators.joins import lookup
from pestle.operators.timeline import is_transition_to
from pestle.operators.wallets import is_credit, is_debit
from pestle.periods import local_month_start
from pestle.settings import AS_OF, START_OF_2024
from pestle.sources.extract import Extract

LOG_COUNT_STATES = {
    "shipped_rows": State.SHIPPED,
    "out_rows": State.OUT_FOR_DELIVERY,
    "delivered_rows": State.DELIVERED,
    "cancelled_rows": State.CANCELLED,
}
ROW_COUNT_COLUMNS = (*LOG_COUNT_STATES, "invoice_rows", "phone_rows", "promotion_rows")


def order_duplicate_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None
) -> DataFrame:
    """Find orders with multiple rows in the published order report with coupons, and break down the fan-out.

    ``report_rows`` is the product of the order's row counts in each of the report's joins, computed without
    building those rows. ``overstated_value`` is the amount by which they inflate a sum over the report.
    """
    start = window_start or local_month_start(as_of, months_back=2)
    extract = prune_to_confirmed_id_range(Extract(spark, data_dir), after=start)
    log_counts = (
        extract.log.filter(F.col("to_state").isin(*LOG_COUNT_STATES.values()))
        .groupBy("order_id")
        .agg(
            *(
                F.count_if(is_transition_to(state)).alias(name)
                for name, state in LOG_COUNT_STATES.items()
            )
        )
    )
    assignment_factor = _join_fanout(
        entry_count(assignment_times(action)) for action in ASSIGNMENT_ACTIONS
    )
    return (
        confirmed_orders(extract.log, after=start)
        .join(log_counts, "order_id", "left")
        .join(
            extract.invoices.groupBy("order_id").agg(
                F.count("*").alias("invoice_rows")
            ),
            "order_id",
            "left",
        )
        .join(
            extract.promotions.groupBy("order_id").agg(
                F.count("*").alias("promotion_rows")
            ),
            "order_id",
            "left",
        )
        .join(extract.orders, "order_id", "left")
        .withColumn("assignment_factor", assignment_factor)
        .join(
            lookup(
                extract.users, "user_id", phone_rows=entry_count(active_phone_numbers())
            ),
            "user_id",
            "left",
        )
        .fillna(0, list(ROW_COUNT_COLUMNS))
        .withColumn(
            "report_rows", _join_fanout([*ROW_COUNT_COLUMNS, "assignment_factor"])
        )
        .filter(F.col("report_rows") > 1)
        .select(
            "order_id",
            *ROW_COUNT_COLUMNS,
            "assignment_factor",
            "report_rows",
            paise_to_rupees(
                F.col("order_total_paise") * (F.col("report_rows") - 1)
            ).alias("overstated_value"),
        )
    )


def wallet_double_count_audit(
    spark: SparkSession, data_dir: str, *, window_start: datetime = START_OF_2024
) -> DataFrame:
    """Find wallets whose totals are inflated by joining every credit to every debit before summing.

    Spreadsheets that join credits to debits show the ``paired`` totals; ``wallet_credit_debit`` shows the
    correct ones. The paired totals are derived from posting counts, without running the join.
    """
    postings = Extract(spark, data_dir).postings.filter(
        in_time_range("created_at", after=window_start)
    )
    return (
        postings.groupBy("user_id")
        .agg(
            F.count_if(is_credit()).alias("credits"),
            F.count_if(is_debit()).alias("debits"),
            sum_or_zero("points", is_credit()).alias("credited"),
            sum_or_zero("points", is_debit()).alias("debited"),
        )
        .filter(F.col("credits") > 0)
        .withColumn("paired_credited", F.col("credited") * _join_fanout(["debits"]))
        .withColumn("paired_debited", F.col("debited") * F.col("credits"))
        .filter(
            (F.col("paired_credited") != F.col("credited"))
            | (F.col("paired_debited") != F.col("debited"))
        )
    )


def wallet_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits and debits that were posted more than once under different ids, so that they can be reversed.

    Duplicates match on wallet, type, points, summary and timestamp. ``transaction_id`` is the posting to keep,
    and ``excess_points`` is the total of the remaining duplicates.
    """
    postings = Extract(spark, data_dir).postings.filter(is_credit() | is_debit())
    return (
        postings.groupBy(
            "user_id", "transaction_type", "points", "summary", "created_at"
        )
        .agg(
            F.min("transaction_id").alias("transaction_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("excess_points", F.col("points") * (F.col("copies") - 1))
    )


def _join_fanout(match_counts: Iterable[ColumnOrName]) -> Column:
    """Return the number of rows produced by left joins with the given match counts."""
    return math.prod(F.greatest(count, F.lit(1)) for count in match_counts)
