"""Reports by disease profile, the medical condition that a product treats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import Property
from pestle.functions.lists import property_values
from pestle.operators.groups import with_descending_rank
from pestle.settings import HOME_CITY_ID
from pestle.sources.extract import Extract
from pestle.storage import materialize

CAMPAIGN_PROFILES = ("Cardiovascular disease", "Diabetic", "Gastro Intestinal Disorder")


def disease_profile_users(
    spark: SparkSession, data_dir: str, *, profiles: Sequence[str] = CAMPAIGN_PROFILES
) -> DataFrame:
    """Return contact details of users whose orders or carts contain products for the given disease profiles.

    The result has one row per user, profile and distinct phone number, including deleted numbers.
    """
    extract = Extract(spark, data_dir)
    variant_profiles = _explode_disease_profiles(extract.variants).filter(
        F.col("disease_profile").isin(*profiles)
    )
    order_profiles = (
        extract.lines.join(variant_profiles, "variant_id")
        .select("order_id", "disease_profile")
        .distinct()
    )
    user_profiles = (
        order_profiles.join(extract.orders, "order_id")
        .select("user_id", "disease_profile")
        .distinct()
    )
    return user_profiles.join(extract.users, "user_id").select(
        "user_id",
        "disease_profile",
        "name",
        "email",
        F.explode(F.array_distinct("phones.number")).alias("number"),
    )


def disease_profile_counts(
    spark: SparkSession, data_dir: str, *, city_id: int = HOME_CITY_ID
) -> DataFrame:
    """Rank disease profiles by the number of matching line items in the city's orders and carts.

    Guest line items are not counted, but their profiles still appear in the result.
    """
    extract = Extract(spark, data_dir)
    counts = (
        extract.lines.join(
            extract.orders.filter(F.col("city_id") == city_id), "order_id"
        )
        .groupBy("variant_id")
        .agg(F.count("user_id").alias("line_count"))
        .join(_explode_disease_profiles(extract.variants), "variant_id")
        .groupBy("disease_profile")
        .agg(F.sum("line_count").alias("line_count"))
    )
    return with_descending_rank(
        materialize(counts, "profile-counts"), "line_count", "profile_rank"
    )


def _explode_disease_profiles(variants: DataFrame) -> DataFrame:
    return variants.select(
        "variant_id",
        F.explode(property_values(Property.DISEASE_PROFILE)).alias("disease_profile"),
    )
