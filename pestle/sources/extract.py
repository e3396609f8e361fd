"""Reader for an extract: a folder with one Parquet file or directory, ``<table>.parquet``, per table."""

import copy
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.errors import SchemaError
from pestle.functions.times import in_time_range
from pestle.sources.schemas import SCHEMAS
from pestle.storage import Folder, join_path
from pestle.threads import map_concurrently

DAY_PARTITION_COLUMN = "utc_day"
# Tables that may be partitioned as ``utc_day=<day>``, mapped to the timestamp column the day is derived from.
PARTITION_SOURCE_COLUMNS = {
    "order_status_logs": "state_changed_on",
    "sync_services": "updated_at",
}


def filter_time_range(
    rows: DataFrame, timestamp_column: str, **bounds: datetime | None
) -> DataFrame:
    """Filter log or sync rows to a time range, with partition pruning if the table is partitioned by day.

    ``timestamp_column`` is the table's entry in ``PARTITION_SOURCE_COLUMNS``. ``bounds`` are passed to
    :func:`in_time_range`.
    """
    rows = rows.filter(in_time_range(timestamp_column, **bounds))
    for bound_type, bound in bounds.items():
        if bound is not None and DAY_PARTITION_COLUMN in rows.columns:
            day = (
                bound - timedelta(microseconds=1) if bound_type == "before" else bound
            ).date()
            rows = rows.filter(
                F.col(DAY_PARTITION_COLUMN) >= day
                if bound_type in ("after", "since")
                else F.col(DAY_PARTITION_COLUMN) <= day
            )
    return rows


class Extract:
    """Reads the source tables with their declared schemas.

    Spark fills a declared column with nulls if it is missing from the files, which would silently blank
    a dashboard. Each table is therefore validated against its declared schema on first read.

    The table properties rename each table's ``id`` to the matching foreign key name (``order_id``,
    ``user_id`` and so on), so that reports can join by column name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._order_filter: Column | None = None
        self._logged_through: datetime | None = None
        self._validated: set[str] = set()
        self._tables: dict[str, DataFrame] = {}

    def where_order(self, order_filter: Column) -> "Extract":
        """Return a copy of the extract with an ``order_id`` filter applied to the orders and their child tables."""
        filtered_extract = copy.copy(self)
        filtered_extract._order_filter = (
            order_filter
            if self._order_filter is None
            else self._order_filter & order_filter
        )
        return filtered_extract

    def as_seen_at(self, as_of: datetime) -> "Extract":
        """Return a copy of the extract that excludes log rows that arrived after ``as_of``."""
        filtered_extract = copy.copy(self)
        filtered_extract._logged_through = as_of
        return filtered_extract

    def table(self, name: str) -> DataFrame:
        """Read a table with its source column names. Files are listed once, so a job sees a consistent snapshot."""
        if name not in self._tables:
            self.validate(name)
            # If two threads race here, both use the first cached file listing.
            self._tables.setdefault(
                name, self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
            )
        return self._tables[name]

    def stored_columns(self, name: str) -> dict[str, str]:
        """Return the actual column names and types of a table's files, in stored order."""
        try:
            return {
                column: dtype
                for column, dtype in self.spark.read.parquet(self._path(name)).dtypes
                if column != DAY_PARTITION_COLUMN
            }
        except AnalysisException as error:
            raise SchemaError(
                f"table {name} is missing or unreadable in {self.folder}"
            ) from error

    def validate(self, *names: str) -> "Extract":
        """Validate the schemas of the given tables eagerly, raising one :class:`SchemaError` that lists all errors."""
        pending_tables = [name for name in names if name not in self._validated]
        errors = [
            error
            for table_errors in map_concurrently(
                self.spark, self._faults, pending_tables
            )
            for error in table_errors
        ]
        if errors:
            raise SchemaError("; ".join(errors))
        self._validated.update(pending_tables)
        return self

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files in its folder, which may initially be empty."""
        exists = Folder(self.spark, self.folder).has(f"{name}.parquet")
        if not exists or Folder(self.spark, self._path(name)).names():
            self.validate(name)
        # By default, Spark ignores files modified more than a week before the newest one.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A literal path must be a directory, whereas a glob can also match a single file.
        return reader.parquet(
            join_path(self.folder, f"{{{name}}}.parquet"), recursiveFileLookup=True
        )

    @property
    def log(self) -> DataFrame:
        """One row per order state transition."""
        log_df = self._of_orders(self.table("order_status_logs"))
        return (
            log_df
            if self._logged_through is None
            else log_df.filter(in_time_range("logged_at", through=self._logged_through))
        )

    @property
    def orders(self) -> DataFrame:
        """One row per order or cart, in its current state."""
        return self._of_orders(
            self.table("pharmacy_orders").withColumnRenamed("id", "order_id")
        )

    @property
    def lines(self) -> DataFrame:
        """One row per order line item."""
        return self._of_orders(self.table("line_items"))

    @property
    def shortages(self) -> DataFrame:
        """One row per bounce: an ordered item that was out of stock at the preferred store."""
        return self._of_orders(self.table("order_deficit_logs"))

    @property
    def promotions(self) -> DataFrame:
        """One row per promotion applied to an order."""
        return self._of_orders(self.table("order_promotions"))

    @property
    def invoices(self) -> DataFrame:
        """One row per invoice, with its line items."""
        return self._of_orders(
            self.table("invoices").withColumnRenamed("id", "invoice_id")
        )

    @property
    def users(self) -> DataFrame:
        """One row per user account, with its phone numbers and wallet."""
        return self.table("app_users").withColumnRenamed("id", "user_id")

    @property
    def postings(self) -> DataFrame:
        """One row per wallet transaction."""
        return self.table("wallet_transactions").withColumnRenamed(
            "id", "transaction_id"
        )

    @property
    def variants(self) -> DataFrame:
        """One row per product variant."""
        return self.table("product_variants").withColumnRenamed("id", "variant_id")

    @property
    def stock(self) -> DataFrame:
        """Stock levels by product variant and warehouse."""
        return self.table("warehouse_variants")

    @property
    def warehouses(self) -> DataFrame:
        """One row per store or depot."""
        return self.table("warehouses").withColumnRenamed("id", "warehouse_id")

    @property
    def sync_calls(self) -> DataFrame:
        """One row per call to an external system."""
        return self.table("sync_services").withColumnRenamed("id", "sync_id")

    def _of_orders(self, rows: DataFrame) -> DataFrame:
        return rows if self._order_filter is None else rows.filter(self._order_filter)

    def _path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def _faults(self, name: str) -> list[str]:
        try:
            actual_types = self.stored_columns(name)
        except SchemaError as error:
            return [str(error)]
        errors = []
        for field in SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"column {name}.{field.name} is missing")
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"column {name}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
                )
        return errors
