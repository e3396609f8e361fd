"""Best-selling variants by share of line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.operators.confirmations import confirmations
from pestle.operators.joins import having_match
from pestle.sources.extract import Extract
from pestle.storage import materialize


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find variants that account for at least ``min_share`` of the line items in confirmed orders.

    Approximate counts would suffice, but these are exact: partial aggregation shuffles at most one count
    per variant from each task, so a sketch would save little.
    """
    extract = Extract(spark, data_dir)
    lines = extract.lines.filter(F.col("variant_id").isNotNull())
    line_counts = (
        having_match(lines, confirmations(extract.log), "order_id")
        .groupBy("variant_id")
        .agg(F.count("*").alias("line_count"))
        .transform(materialize, "line-counts")
    )
    total_line_count = line_counts.agg(F.sum("line_count")).scalar()
    return (
        line_counts.filter(F.col("line_count") / total_line_count >= min_share)
        .join(extract.variants, "variant_id", "left")
        .select("variant_id", "product_name", "line_count")
    )
