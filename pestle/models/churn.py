"""Predict the churn risk of buyers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.functions.times import at, seconds_between
from pestle.models.scoring import fit_logistic_regression, log_scale
from pestle.operators.confirmations import confirmations
from pestle.settings import START_OF_2024
from pestle.sources.extract import Extract
from pestle.storage import materialize

SECONDS_PER_DAY = 86_400


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_at: datetime = START_OF_2024,
    score_at: datetime = datetime(2024, 8, 31, 18, 30),
    horizon: timedelta = timedelta(days=180),
) -> DataFrame:
    """Train a churn model on buyers as of ``learn_at`` and score buyers as of ``score_at``.

    A buyer has churned at a cut-off if they purchased before it but not within ``horizon`` after it.
    The features are recency, frequency and monetary value (RFM) before the cut-off.
    ``churned`` is the outcome observed in the available data, included for evaluating the scores.
    """
    if learn_at + horizon > score_at:
        raise ValueError("the outcomes to learn from must be known by score_at")
    buyers = materialize(
        buyer_histories(Extract(spark, data_dir), [learn_at, score_at], horizon),
        "buyer-histories",
    )
    score = fit_logistic_regression(
        buyers.filter(F.col("cut_off") == at(learn_at)), "churned", _build_features()
    )
    return buyers.filter(F.col("cut_off") == at(score_at)).select(
        "user_id", "last_purchase_at", "churned", score.alias("churn_score")
    )


def buyer_histories(
    extract: Extract, cut_offs: list[datetime], horizon: timedelta
) -> DataFrame:
    """Aggregate prior purchases and the churn label per cut-off and existing buyer, in a single pass."""
    purchased_at = F.col("confirmed_at")
    cut_off = F.col("cut_off")
    is_before_cut_off = purchased_at < cut_off
    return (
        confirmations(extract.log, before=max(cut_offs) + horizon)
        .join(extract.orders.filter(F.col("user_id").isNotNull()), "order_id")
        .withColumn("cut_off", F.explode(F.array(*map(at, cut_offs))))
        .groupBy("cut_off", "user_id")
        .agg(
            F.max(F.when(is_before_cut_off, purchased_at)).alias("last_purchase_at"),
            F.count_if(is_before_cut_off).alias("purchases"),
            F.count_if(
                is_before_cut_off & (purchased_at >= cut_off - F.lit(horizon))
            ).alias("recent_purchases"),
            F.avg(F.when(is_before_cut_off, F.col("order_total_paise"))).alias(
                "mean_paise"
            ),
            (
                ~F.bool_or(
                    ~is_before_cut_off & (purchased_at < cut_off + F.lit(horizon))
                )
            ).alias("churned"),
        )
        .filter(F.col("purchases") > 0)
    )


def _build_features() -> list[Column]:
    recency_days = (
        seconds_between("last_purchase_at", "cut_off").cast("double") / SECONDS_PER_DAY
    )
    return [
        F.sqrt(recency_days),
        log_scale("purchases"),
        log_scale("recent_purchases"),
        log_scale(F.col("mean_paise") / 100),
    ]
