"""Predict the cancellation risk of newly confirmed orders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import Channel, State
from pestle.functions.columns import null_as_false
from pestle.functions.times import in_time_range
from pestle.models.scoring import fit_logistic_regression, log_scale
from pestle.operators.timeline import is_transition_to
from pestle.sources.extract import Extract
from pestle.storage import materialize

# Any other or missing payment method falls into the reference category.
PAYMENT_METHODS = ("cod", "upi", "card", "wallet")


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: datetime = datetime(2024, 11, 30, 18, 30)
) -> DataFrame:
    """Predict at confirmation which orders will be cancelled, so that the call centre can intervene.

    Trains on the orders confirmed before ``cut_off`` and the cancellations known by then, and scores
    the orders confirmed since. Features cover payment method, channel, totals, lines and shortages,
    and exclude anything after the first confirmation. ``cancelled`` is the actual outcome, included
    for evaluating the scores.
    """
    orders = materialize(
        orders_at_confirmation(Extract(spark, data_dir)), "confirmed-orders"
    )
    train_df = orders.filter(in_time_range("confirmed_at", before=cut_off)).withColumn(
        "known_cancelled", null_as_false(in_time_range("cancelled_at", before=cut_off))
    )
    score = fit_logistic_regression(train_df, "known_cancelled", _build_features())
    return orders.filter(in_time_range("confirmed_at", since=cut_off)).select(
        "order_id",
        "confirmed_at",
        F.col("cancelled_at").isNotNull().alias("cancelled"),
        score.alias("cancel_score"),
    )


def orders_at_confirmation(extract: Extract) -> DataFrame:
    """Return one row per confirmed order: its attributes at first confirmation and its first cancellation time."""
    first_confirmation = F.min(
        F.when(
            is_transition_to(State.CONFIRMED), F.struct("state_changed_on", "channel")
        )
    )
    return (
        extract.log.filter(F.col("to_state").isin(State.CONFIRMED, State.CANCELLED))
        .groupBy("order_id")
        .agg(
            first_confirmation["state_changed_on"].alias("confirmed_at"),
            first_confirmation["channel"].alias("channel"),
            F.min(
                F.when(is_transition_to(State.CANCELLED), F.col("state_changed_on"))
            ).alias("cancelled_at"),
        )
        .filter(F.col("confirmed_at").isNotNull())
        .join(
            extract.orders.select("order_id", "payment_method", "order_total_paise"),
            "order_id",
        )
        .join(
            extract.lines.groupBy("order_id").agg(F.count("*").alias("lines")),
            "order_id",
            "left",
        )
        .join(
            extract.shortages.groupBy("order_id").agg(F.count("*").alias("shortages")),
            "order_id",
            "left",
        )
    )


def _build_features() -> list[Column]:
    return [
        *(F.lower("payment_method") == method for method in PAYMENT_METHODS),
        *(F.col("channel") == channel for channel in Channel),
        F.col("shortages").isNotNull(),
        log_scale("shortages"),
        log_scale("lines"),
        log_scale(F.col("order_total_paise") / 100),
    ]
