"""Sales for a user-supplied list of variants."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.functions.columns import sum_or_zero
from pestle.functions.money import paise_to_rupees
from pestle.functions.times import to_local
from pestle.operators.confirmations import prune_to_confirmed_id_range, confirmed_orders
from pestle.operators.joins import lookup, summarise
from pestle.periods import local_month_start
from pestle.settings import AS_OF, HOME_CITY_ID
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract
from pestle.sources.id_lists import read_id_list

SUM_COLUMNS = ("quantity", "total_paise", "discount_amount_paise")


def listed_article_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    variant_list: str | DataFrame,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """Publish the city's sales per listed variant as a table and CSV, including unsold and unknown variants.

    ``variant_list`` is a CSV file or table of any size with a ``variant_id`` column. Each line item
    counts once, even if its variant is listed or its order is confirmed multiple times. ``window_start``
    defaults to the start of the local month two months before ``as_of``.
    """
    start = window_start or local_month_start(as_of, months_back=2)
    extract = prune_to_confirmed_id_range(Extract(spark, data_dir), since=start)
    listed_ids = read_id_list(spark, variant_list, "variant_id").dropna()
    listed_variants = summarise(
        listed_ids, "variant_id", F.count("*").alias("times_listed")
    )
    sales = (
        extract.lines.join(listed_variants, "variant_id", "left_semi")
        .join(
            extract.orders.filter(F.col("city_id") == city_id), "order_id", "left_semi"
        )
        .join(confirmed_orders(extract.log, since=start), "order_id")
        .groupBy("variant_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            *(sum_or_zero(name).alias(name) for name in SUM_COLUMNS),
            F.max("confirmed_at").alias("confirmed_at"),
        )
    )
    variant_lookup = lookup(
        extract.variants,
        "variant_id",
        known=F.lit(True),
        product_name="product_name",
        category="category",
    )
    report = (
        listed_variants.join(variant_lookup, "variant_id", "left")
        .join(sales, "variant_id", "left")
        .fillna(0, ["order_count", *SUM_COLUMNS])
        .select(
            "variant_id",
            "times_listed",
            F.col("known").isNotNull().alias("is_known"),
            "product_name",
            "category",
            "order_count",
            "quantity",
            paise_to_rupees("total_paise").alias("total_price"),
            paise_to_rupees("discount_amount_paise").alias("discount"),
            to_local("confirmed_at").alias("last_sold_on"),
        )
    )
    outputs = Outputs(spark, output_dir, "listed_article_sales")
    return publish(report, outputs.table(), outputs.csv())
