"""Item-level sales reports.

Each report has one row per line item and order confirmation, repeated for each of the variant's
disease entries. Downstream spreadsheets depend on this fan-out.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import Property
from pestle.functions import labels
from pestle.functions.lists import (
    typed_array_literal,
    active_phone_numbers,
    property_values,
)
from pestle.functions.money import paise_to_rupees
from pestle.functions.times import to_local
from pestle.operators.confirmations import confirmations
from pestle.operators.frames import union_by_name
from pestle.operators.groups import sort_with_salt
from pestle.operators.joins import having_match, in_key_range, lookup
from pestle.periods import financial_year_start, local_month_start
from pestle.settings import AS_OF, HOME_CITY_ID, START_OF_2024, UTC_OFFSET
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import Publication, publish
from pestle.sources.extract import Extract
from pestle.sources.id_lists import read_id_list
from pestle.storage import Scratch
from pestle.threads import map_concurrently

SALES_TABLES = (
    "line_items",
    "order_status_logs",
    "pharmacy_orders",
    "product_variants",
    "warehouses",
    "app_users",
)

LINE_AMOUNT_COLUMNS = {
    "mrp": "mrp_paise",
    "sales_price": "sales_price_paise",
    "total_price": "total_paise",
    "discount": "discount_amount_paise",
}
ITEM_COLUMNS = (
    "ord_id",
    "variant_id",
    "product_name",
    "category",
    "quantity",
    *LINE_AMOUNT_COLUMNS,
)
SALE_COLUMNS = (
    "channel",
    "confirmed_on",
    "status",
    "dc_code",
    "d_profile",
    "acute_chronic",
)
ITEM_SALES_COLUMNS = (*ITEM_COLUMNS, "modified_by", *SALE_COLUMNS)

FOLLOW_UP_PROFILES = (
    "CNS disorder",
    "Cardiovascular disease",
    "Diabetic",
    "Hypertension",
)


def item_sales_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    confirmation_log: DataFrame | None = None,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """Publish the month's item sales with prices, channel, store and disease profile, newest first.

    ``window_start`` defaults to the start of the local month of ``as_of``. If an earlier run is
    still active, raises :class:`~pestle.errors.RunActiveError` without doing any work. A scheduled
    run passes the ``confirmation_log`` shared by its reports.
    """
    outputs = Outputs(spark, output_dir, "item_sales_report")
    with outputs.lock():
        extract = Extract(spark, data_dir).validate(*SALES_TABLES)
        sales = build_item_sales(
            extract,
            window_start or local_month_start(as_of),
            city_id,
            log=confirmation_log,
        )
        report = with_dc_code(sales, extract).select(*ITEM_SALES_COLUMNS)
        return publish(_sort_by_confirmation_desc(report), outputs.table())


def brand_list_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    confirmation_log: DataFrame | None = None,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
    city_id: int = HOME_CITY_ID,
    brand_lists: Sequence[str] = ("own_brand", "generic"),
) -> DataFrame:
    """Publish sales of the variants on each brand list, as one table and one CSV export per list.

    Outputs for all lists are committed together. ``window_start`` defaults to the start of the local month
    two months before ``as_of``. A scheduled run passes the ``confirmation_log`` shared by its reports.
    """
    extract = Extract(spark, data_dir).validate(*SALES_TABLES)
    memberships = F.explode(
        F.array_intersect("brand_lists", typed_array_literal(brand_lists))
    )
    listed_variants = extract.variants.withColumn("brand_list", memberships)
    sale_date = F.col("confirmed_on").cast("date")
    start = window_start or local_month_start(as_of, months_back=2)
    sales = (
        build_item_sales(
            extract, start, city_id, only=listed_variants, log=confirmation_log
        )
        .transform(with_dc_code, extract)
        .select(
            "brand_list",
            *ITEM_SALES_COLUMNS,
            F.dayofmonth(sale_date).alias("day"),
            F.monthname(sale_date).alias("month_name"),
        )
    )
    outputs = Outputs(spark, output_dir, "brand_list_sales")
    with Scratch(spark) as scratch, Publication() as publication:
        materialized_sales = scratch.store(sales, "brand-sales")

        def stage_brand_list(name: str) -> DataFrame:
            report = _sort_by_confirmation_desc(
                materialized_sales.filter(F.col("brand_list") == name)
            )
            return publication.stage(
                report, outputs.table(name), outputs.csv(f"{name}_csv")
            )

        return union_by_name(
            map_concurrently(spark, stage_brand_list, dict.fromkeys(brand_lists))
        )


def monthly_sales_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    window_start: datetime | None = None,
    city_id: int = HOME_CITY_ID,
    utc_offset: timedelta = UTC_OFFSET,
    variant_ids: Sequence[int] | None = None,
    variant_list: str | DataFrame | None = None,
) -> DataFrame:
    """Export the financial year's item sales to CSV, then read the files back and publish them as a table.

    Publishing from the files guarantees that the table matches the export. ``window_start``
    defaults to the start of the financial year of ``as_of``. Use ``variant_ids`` to filter the export
    to a few variants, or ``variant_list`` to filter by the ``variant_id`` column of a CSV file or
    table of any size.
    """
    extract = Extract(spark, data_dir)
    lines = extract.lines
    if variant_ids is not None:
        lines = lines.filter(F.col("variant_id").isin(*variant_ids))
    if variant_list is not None:
        lines = having_match(
            lines, read_id_list(spark, variant_list, "variant_id"), "variant_id"
        )
    start = window_start or financial_year_start(as_of)
    confirmed_lines = _get_confirmed_line_items(
        extract, extract.log, lines, confirmations(extract.log), start, city_id
    )
    labelled_lines = with_dc_code(confirmed_lines, extract).withColumns(
        {
            "channel_1": labels.channel_name(),
            "channel": labels.sales_channel(confirmer_roles=None),
            "confirmed_on": to_local("confirmed_at", utc_offset),
        }
    )
    sales = _join_variants(labelled_lines, extract.variants).select(
        *ITEM_COLUMNS, "channel_1", *SALE_COLUMNS
    )
    outputs = Outputs(spark, output_dir, "monthly_sales_csv")
    with Publication() as publication:
        exported_sales = publication.stage(sales, outputs.csv())
        return publication.stage(exported_sales, outputs.table())


def disease_profile_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    window_start: datetime = START_OF_2024,
    city_id: int = HOME_CITY_ID,
    profiles: Sequence[str] = FOLLOW_UP_PROFILES,
) -> DataFrame:
    """List sales for the given disease profiles with the buyer's name, once per active phone number."""
    extract = Extract(spark, data_dir)
    buyers = lookup(
        extract.users, "user_id", buyer_name="name", numbers=active_phone_numbers()
    )
    matching_variants = extract.variants.filter(
        F.arrays_overlap(
            property_values(Property.DISEASE_PROFILE), typed_array_literal(profiles)
        )
    )
    return (
        build_item_sales(extract, window_start, city_id, only=matching_variants)
        .filter(F.col("d_profile").isin(*profiles))
        .join(buyers, "user_id", "left")
        .select(
            "ord_id",
            "user_id",
            F.explode_outer("numbers").alias("number"),
            F.col("buyer_name").alias("name"),
            "product_name",
            "channel",
            "confirmed_on",
            "d_profile",
            "acute_chronic",
        )
    )


def build_item_sales(
    extract: Extract,
    since: datetime,
    city_id: int,
    only: DataFrame | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Return item sales with variant columns for the city's orders confirmed at or after ``since``.

    Lines with unknown variants are retained with nulls. If ``only`` is given, lines are filtered to those
    variants before any other join. Confirmations are read from ``log``, which defaults to the extract's log.
    """
    log = extract.log if log is None else log
    lines = (
        extract.lines
        if only is None
        else having_match(extract.lines, only, "variant_id")
    )
    confirmers = lookup(
        extract.users, "confirmer_id", modified_by="name", confirmer_roles="roles"
    )
    confirmation_events = confirmations(log).join(confirmers, "confirmer_id", "left")
    sales = _get_confirmed_line_items(
        extract, log, lines, confirmation_events, since, city_id
    ).withColumns(
        {"channel": labels.sales_channel(), "confirmed_on": to_local("confirmed_at")}
    )
    return _join_variants(sales, extract.variants if only is None else only)


def with_dc_code(sales: DataFrame, extract: Extract) -> DataFrame:
    """Add the distribution centre code of the order's store."""
    return sales.join(
        lookup(extract.warehouses, "store_id", dc_code="dc_code"), "store_id", "left"
    )


def line_amounts_in_rupees() -> dict[str, Column]:
    """Return a line item's four amounts in rupees, keyed by report column name."""
    return {
        name: paise_to_rupees(paise_column)
        for name, paise_column in LINE_AMOUNT_COLUMNS.items()
    }


def _get_confirmed_line_items(
    extract: Extract,
    log: DataFrame,
    lines: DataFrame,
    confirmation_events: DataFrame,
    since: datetime,
    city_id: int,
) -> DataFrame:
    """Return line items of the city's orders confirmed at or after ``since``, once per confirmation event."""
    recent_confirmations = confirmations(log, since=since)
    return (
        lines.filter(in_key_range(recent_confirmations, "order_id"))
        .transform(having_match, recent_confirmations, "order_id")
        .join(extract.orders.filter(F.col("city_id") == city_id), "order_id")
        .join(confirmation_events, "order_id")
        .withColumn("status", labels.status())
    )


def _join_variants(sales: DataFrame, variants: DataFrame) -> DataFrame:
    exploded_variants = variants.withColumn(
        "d_profile", F.explode_outer(property_values(Property.DISEASE_PROFILE))
    )
    exploded_variants = exploded_variants.withColumn(
        "acute_chronic", F.explode_outer(property_values(Property.ACUTE_CHRONIC))
    )
    return sales.join(exploded_variants, "variant_id", "left").withColumns(
        {"ord_id": F.col("order_id"), **line_amounts_in_rupees()}
    )


def _sort_by_confirmation_desc(sales: DataFrame) -> DataFrame:
    return sort_with_salt(sales, F.desc("confirmed_on"), "ord_id", "variant_id")
