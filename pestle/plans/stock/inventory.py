"""Reports on warehouse inventory, service areas and product variant master data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import Property
from pestle.functions.columns import null_as_false, sum_or_zero
from pestle.functions.lists import property_values
from pestle.functions.text import variant_id_to_sku
from pestle.operators.joins import lookup
from pestle.settings import DEPOT_CODES, HOME_CITY_ID
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract

PROPERTY_COLUMNS = {
    "item_code": Property.ITEM_CODE,
    "qty_per_pack": Property.QUANTITY_PER_PACK,
    "d_profile": Property.DISEASE_PROFILE,
    "acute_chronic": Property.ACUTE_CHRONIC,
}


def warehouse_stock_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    warehouse_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Export stock to CSV, partitioned by warehouse, and return a manifest summarizing each partition.

    If ``warehouse_ids`` is given, only those partitions are overwritten.
    """
    stock = Extract(spark, data_dir).stock
    # Spark omits partition columns from the data files, so partition by a copy of the id.
    export_df = stock.select(
        "variant_id",
        "warehouse_id",
        "available_quantity",
        "last_synced_at",
        F.col("warehouse_id").alias("warehouse"),
    )
    target = Outputs(spark, output_dir, "warehouse_stock_export").partitioned(
        "warehouse", "csv"
    )
    target.replace(export_df, warehouse_ids)
    return (
        target.read()
        .groupBy("warehouse_id")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("available_quantity").alias("total_quantity"),
            F.min("last_synced_at").alias("oldest_sync"),
            F.max("last_synced_at").alias("newest_sync"),
        )
    )


def inventory_dump(
    spark: SparkSession, data_dir: str, *, warehouse_codes: Sequence[str] = DEPOT_CODES
) -> DataFrame:
    """List depot stock, repeating each row for each of the variant's ERP item codes."""
    extract = Extract(spark, data_dir)
    depots = lookup(
        extract.warehouses.filter(F.col("code").isin(*warehouse_codes)),
        "warehouse_id",
        warehouse="code",
    )
    item_codes = lookup(
        extract.variants,
        "variant_id",
        item_code=F.explode(property_values(Property.ITEM_CODE)),
    )
    return (
        extract.stock.join(depots, "warehouse_id")
        .join(item_codes, "variant_id", "left")
        .select(
            variant_id_to_sku("variant_id").alias("sku"),
            "warehouse",
            "available_quantity",
            "item_code",
            "last_synced_at",
        )
    )


def variant_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot property entries into one row per variant with item code, pack size and disease classes.

    If a property has conflicting values, the maximum is used and ``conflicting`` is set.
    """
    values_by_column = {
        name: property_values(property_id)
        for name, property_id in PROPERTY_COLUMNS.items()
    }
    conflict_flags = (
        null_as_false(F.array_min(values) != F.array_max(values))
        for values in values_by_column.values()
    )
    return Extract(spark, data_dir).variants.select(
        "variant_id",
        "sku",
        *(F.array_max(values).alias(name) for name, values in values_by_column.items()),
        F.greatest(*conflict_flags).alias("conflicting"),
    )


def variant_property_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    property_ids: Sequence[int] = (Property.ITEM_CODE, Property.QUANTITY_PER_PACK),
) -> DataFrame:
    """List raw entries of the given properties, including duplicates and conflicts, for ERP reconciliation."""
    entries = Extract(spark, data_dir).variants.select(
        "variant_id", F.inline("properties")
    )
    return entries.filter(F.col("property_id").isin(*property_ids))


def area_warehouse_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """Publish the city's pincode-to-warehouse mapping with fulfillment level and delivery turnaround time.

    The table is loaded from the CSV export, so the two are always consistent.
    """
    warehouses = Extract(spark, data_dir).warehouses
    mapping = (
        warehouses.select(
            "warehouse_id", "store_name", "erp_code", F.inline("service_areas")
        )
        .filter(F.col("city_id") == city_id)
        .select(
            "pincode",
            "city_id",
            F.col("fulfillment_center_level").alias("level"),
            F.col("name").alias("area_name"),
            "warehouse_id",
            "store_name",
            "erp_code",
            "delivery_tat",
        )
    )
    outputs = Outputs(spark, output_dir, "area_warehouse_mapping")
    exported_mapping = publish(mapping, outputs.csv())
    return publish(exported_mapping, outputs.table())
