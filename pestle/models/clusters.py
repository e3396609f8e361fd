"""Segment buyers by clustering, as a counterpart to the rule-based grades."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.functions.money import sum_as_rupees
from pestle.models.scoring import log_scale
from pestle.operators.confirmations import confirmed_orders
from pestle.plans.customers.segments import SEGMENT_WINDOW_START
from pestle.settings import AS_OF
from pestle.sources.extract import Extract
from pestle.storage import materialize

RFM_COLUMNS = ("recency_days", "order_count", "order_value")


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime = SEGMENT_WINDOW_START,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster buyers by recency, order count and spend with k-means.

    The three features are log-scaled, so that a few very large accounts do not dominate the clusters,
    and standardised to give them equal weight. Cluster ids are unordered.
    """
    extract = Extract(spark, data_dir)
    buyers = materialize(
        confirmed_orders(extract.log, after=window_start)
        .join(extract.orders.filter(F.col("user_id").isNotNull()), "order_id")
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of.date()), F.max("confirmed_at").cast("date")).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            sum_as_rupees("order_total_paise").alias("order_value"),
        ),
        "buyer-measures",
    )
    if buyers.isEmpty():
        return buyers.withColumn("cluster", F.lit(0))
    features_df = buyers.withColumn(
        "features",
        array_to_vector(_standardise(buyers, [log_scale(c) for c in RFM_COLUMNS])),
    )
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(
        k=clusters, seed=seed, tol=0.01, solver="row", predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _standardise(df: DataFrame, columns: list[Column]) -> Column:
    """Return an array of the columns scaled to zero mean and unit variance over ``df``. Constant columns become 0."""
    means, stddevs = df.agg(
        F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    ).first()
    column_stats = zip(columns, means, stddevs, strict=True)
    return F.array(
        *(
            (column - mean) / stddev if stddev else F.lit(0.0)
            for column, mean, stddev in column_stats
        )
    )
