"""Inventory of an extract's physical schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract
from pestle.sources.schemas import SCHEMAS
from pestle.threads import map_concurrently


def schema_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each table's top-level columns in stored order, using file schemas rather than declared schemas.

    Writes the inventory as CSV, and a ``column_lists`` table with one ordered array of names per table.
    Only file footers are read.
    """
    tables = sorted(SCHEMAS)
    columns = map_concurrently(spark, Extract(spark, data_dir).stored_columns, tables)
    column_lists = spark.createDataFrame(
        [(table, list(names)) for table, names in zip(tables, columns, strict=True)],
        "table_name string, column_names array<string>",
    )
    outputs = Outputs(spark, output_dir, "schema_inventory")
    inventory = (
        publish(column_lists, outputs.table("column_lists"))
        .select(
            "table_name", F.posexplode("column_names").alias("index", "column_name")
        )
        .select(
            "table_name", "column_name", (F.col("index") + 1).alias("ordinal_position")
        )
    )
    return publish(inventory.orderBy("table_name", "ordinal_position"), outputs.csv())
