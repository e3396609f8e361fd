"""CSV export of the order extract for teams that work outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.csv_files import read_csv
from pestle.sources.extract import Extract

EXPORTED_COLUMNS = (
    "id",
    "user_id",
    "state",
    "city_id",
    "slot_date",
    "slot_description",
    "pincode",
    "delivery_remarks",
    "payment_method",
    "auto_completed",
    "order_total_paise",
    "doctor_names",
    "created_at",
)


def orders_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all orders to CSV and read them back, preserving data types and free-text fields."""
    orders = Extract(spark, data_dir).table("pharmacy_orders").select(*EXPORTED_COLUMNS)
    csv_target = Outputs(spark, output_dir, "orders_csv_round_trip").csv()
    publish(orders, csv_target)
    return read_csv(spark, csv_target.current_folder(), orders.schema)
