"""Reports on stored wallet balances and their reconciliation against postings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.functions.columns import null_as_false, sum_or_zero
from pestle.functions.times import in_time_range
from pestle.operators.joins import having_match
from pestle.operators.wallets import is_credit, is_debit, get_user_wallets
from pestle.settings import FIRST_ORDER_CAMPAIGN, START_OF_2024
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract

SUMMARY_SEPARATOR = ", "


def wallet_balance_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all wallets with a positive balance to CSV."""
    users = Extract(spark, data_dir).users
    funded_wallets = get_user_wallets(users).filter(F.col("available_points") > 0)
    return publish(
        funded_wallets, Outputs(spark, output_dir, "wallet_balance_export").csv()
    )


def agent_wallets(
    spark: SparkSession, data_dir: str, *, role: str = "agent"
) -> DataFrame:
    """List users whose roles contain ``role`` with their wallet balances, flagging positive balances."""
    agents = Extract(spark, data_dir).users.filter(F.col("roles").contains(role))
    return agents.select(
        "user_id",
        F.col("wallet").isNotNull().alias("has_wallet"),
        "wallet.*",
        null_as_false(F.col("wallet.available_points") > 0).alias("has_balance"),
    )


def first_order_promotion_wallets(
    spark: SparkSession, data_dir: str, *, campaign: str = FIRST_ORDER_CAMPAIGN
) -> DataFrame:
    """Return the wallets of users who applied a first-order promotion to any order or cart."""
    extract = Extract(spark, data_dir)
    promo_orders = having_match(
        extract.orders,
        extract.promotions.filter(F.col("campaign") == campaign),
        "order_id",
    )
    return having_match(get_user_wallets(extract.users), promo_orders, "user_id")


def wallet_credit_debit(
    spark: SparkSession, data_dir: str, *, window_start: datetime = START_OF_2024
) -> DataFrame:
    """Report credit totals, debit totals and stored balances for each wallet credited after ``window_start``.

    Credits and debits use conditional aggregation rather than a join, so each posting counts once.
    Balances are included only if the wallet was updated in the window. The two summary columns grow
    with a wallet's postings, and Spark strings are limited to 2 GB; dropping these columns from the
    result skips computing them.
    """
    extract = Extract(spark, data_dir)
    # Summaries repeat often. Pre-aggregate to reduce skew: a hot key's task gets one row per summary, not per posting.
    totals_by_summary = (
        extract.postings.filter(
            in_time_range("created_at", after=window_start) & (is_credit() | is_debit())
        )
        .groupBy("user_id", "transaction_type", "summary")
        .agg(F.sum("points").alias("points"), F.count("*").alias("postings"))
    )
    totals_by_user = (
        totals_by_summary.groupBy("user_id")
        .agg(
            F.bool_or(is_credit()).alias("was_credited"),
            sum_or_zero("points", is_credit()).alias("total_credit_points"),
            sum_or_zero("points", is_debit()).alias("total_debit_points"),
            _concat_summaries(is_credit()).alias("credit_transaction_summary"),
            _concat_summaries(is_debit()).alias("debit_transaction_summary"),
        )
        .filter("was_credited")
    )
    balances = get_user_wallets(extract.users).filter(
        in_time_range("updated_at", after=window_start)
    )
    return totals_by_user.join(balances, "user_id", "left").select(
        "user_id",
        "total_credit_points",
        "total_debit_points",
        "earned_points",
        "spent_points",
        "available_points",
        "updated_at",
        "credit_transaction_summary",
        "debit_transaction_summary",
    )


def wallet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets whose stored balance does not match their postings.

    The ``finding`` is 'no_wallet' for postings without a wallet, 'no_balance' for a wallet without
    a stored balance, and otherwise 'mismatch'.
    """
    extract = Extract(spark, data_dir)
    posting_totals = extract.postings.groupBy("user_id").agg(
        sum_or_zero("points", is_credit()).alias("credited"),
        sum_or_zero("points", is_debit()).alias("debited"),
    )
    stored_balances = get_user_wallets(extract.users).select(
        "user_id", "available_points", F.lit(True).alias("has_wallet")
    )
    finding = (
        F.when(F.col("has_wallet").isNull(), "no_wallet")
        .when(F.col("available_points").isNull(), "no_balance")
        .when(F.col("difference") != 0, "mismatch")
    )
    return (
        posting_totals.join(stored_balances, "user_id", "full")
        .fillna(0, ["credited", "debited"])
        .withColumn(
            "difference",
            F.col("available_points") - (F.col("credited") - F.col("debited")),
        )
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .drop("has_wallet")
    )


def _concat_summaries(condition: Column) -> Column:
    """Aggregate matching non-null summaries into one string, in sorted order and repeated once per posting."""
    summary_counts = F.sort_array(
        F.collect_list(
            F.when(
                condition & F.col("summary").isNotNull(),
                F.struct("summary", "postings"),
            )
        )
    )
    return F.when(
        F.array_size(summary_counts) > 0,
        F.array_join(F.transform(summary_counts, _repeat_summary), SUMMARY_SEPARATOR),
    )


def _repeat_summary(text: Column) -> Column:
    repeated_suffix = F.repeat(
        F.concat(F.lit(SUMMARY_SEPARATOR), text["summary"]),
        (text["postings"] - 1).cast("int"),
    )
    return F.concat(text["summary"], repeated_suffix)
