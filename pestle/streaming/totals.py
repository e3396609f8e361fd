"""Streaming jobs that maintain running totals."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import SyncStatus
from pestle.functions.columns import sum_or_zero
from pestle.functions.times import in_time_range
from pestle.operators.wallets import is_credit, is_debit
from pestle.settings import START_OF_2024, MONITORED_SYSTEMS
from pestle.sinks.outputs import Outputs
from pestle.sources.extract import Extract
from pestle.streaming.runner import apply_batches


def stream_wallet_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_start: datetime = START_OF_2024,
    files_per_batch: int | None = None,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Maintain each wallet's credit and debit totals since ``window_start`` as transactions arrive.

    Transaction IDs are unique and the checkpoint ensures each file is ingested once, so no deduplication is needed.
    """
    transactions = Extract(spark, data_dir).stream(
        "wallet_transactions", files_per_batch
    )
    credit_total = sum_or_zero("points", is_credit())
    debit_total = sum_or_zero("points", is_debit())
    totals = (
        transactions.filter(
            in_time_range("created_at", after=window_start) & (is_credit() | is_debit())
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("transaction_count"),
            credit_total.alias("total_credit_points"),
            debit_total.alias("total_debit_points"),
            (credit_total - debit_total).alias("balance"),
            F.max("created_at").alias("last_transaction_at"),
        )
    )
    outputs = Outputs(spark, output_dir, "stream_wallet_totals")
    table = outputs.keyed(["user_id"])
    apply_batches(totals, outputs, table.upsert, poll_every)
    return table.read()


def stream_sync_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    systems: Sequence[str] = MONITORED_SYSTEMS,
    files_per_batch: int | None = None,
    poll_every: timedelta | None = None,
) -> DataFrame:
    """Maintain counts of pending, successful and failed calls per external system and UTC day."""
    calls = Extract(spark, data_dir).stream("sync_services", files_per_batch)
    is_failure = F.col("status") == SyncStatus.FAILURE
    counts = (
        calls.filter(F.col("type").isin(*systems))
        .groupBy(F.col("updated_at").cast("date").alias("day"), "type")
        .agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(F.col("status") == status).alias(status.name.lower())
                for status in SyncStatus
            ),
            sum_or_zero("retry_counts", is_failure).alias("failed_retries"),
            F.max(F.when(is_failure, F.col("updated_at"))).alias("last_failure_at"),
        )
    )
    outputs = Outputs(spark, output_dir, "stream_sync_failures")
    table = outputs.keyed(["day", "type"])
    apply_batches(counts, outputs, table.upsert, poll_every)
    return table.read()
