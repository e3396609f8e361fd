"""App and website carts that were never checked out, for the call centre to follow up."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.money import paise_to_whole_rupees
from pestle.functions.times import at, to_local, in_time_range
from pestle.operators.groups import sort_with_salt
from pestle.operators.joins import add_key_range_filter
from pestle.operators.timeline import is_self_service_cart_edit, is_transition_to
from pestle.periods import utc_month_bounds
from pestle.settings import AS_OF, HOME_CITY_ID
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract

CART_TABLES = ("pharmacy_orders", "order_status_logs", "app_users")

RUN_TIMES = (
    datetime(2025, 1, 31, 4),
    datetime(2025, 2, 1, 4),
    datetime(2025, 2, 7, 4),
    datetime(2025, 2, 14, 4),
    datetime(2025, 2, 21, 4),
    datetime(2025, 2, 28, 4),
)


def cart_abandoned_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """Publish the call list of the month's abandoned carts with buyer contact details, newest first.

    Each cart has one row per combination of cart edit and buyer phone number. The month and the ``day``
    column are based on UTC, although the displayed times are local.
    """
    extract = Extract(spark, data_dir).validate(*CART_TABLES)
    carts = _get_orders_for_month(extract, as_of, city_id).filter(
        F.col("state") == State.CART
    )
    cart_edits = extract.log.filter(is_self_service_cart_edit()).select("order_id")
    report = (
        add_key_range_filter(carts, "order_id")
        .join(cart_edits, "order_id")
        .join(extract.users.select("user_id", "name", "phones"), "user_id", "left")
        .withColumn("phone", F.explode_outer("phones"))
        .select(
            "order_id",
            "cart_created_at",
            "cart_value",
            "name",
            "phone.number",
            to_local("phone.otp_verified_at").alias("cust_registered_date"),
            F.dayofmonth("created_at").alias("day"),
        )
    )
    outputs = Outputs(spark, output_dir, "cart_abandoned_report")
    return publish(
        sort_with_salt(report, F.desc("cart_created_at"), "order_id"),
        outputs.table(),
        outputs.csv(),
    )


def cart_abandoned_monthly_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_times: Sequence[datetime] = RUN_TIMES,
    city_id: int = HOME_CITY_ID,
) -> DataFrame:
    """Maintain a table of the month's abandoned carts: overwrite on day 1, upsert by ``order_id`` on other days.

    Pass today's run time for a daily run, or several run times to backfill. Runs already reflected in
    the table are skipped. A cart that is checked out after being listed remains until the month ends.
    """
    extract = Extract(spark, data_dir)
    cart_table = Outputs(spark, output_dir, "cart_abandoned_monthly_upsert").keyed(
        ["order_id"]
    )
    for run_time in sorted(run_times):
        run_epoch_seconds = int(run_time.replace(tzinfo=UTC).timestamp())
        if not cart_table.has_reached(run_epoch_seconds):
            write = cart_table.replace if run_time.day == 1 else cart_table.upsert
            write(
                get_abandoned_carts_as_of(extract, run_time, city_id), run_epoch_seconds
            )
    return cart_table.read()


def get_abandoned_carts_as_of(
    extract: Extract, run_time: datetime, city_id: int
) -> DataFrame:
    """Return the month's self-service carts that never left the cart state, based on rows logged by ``run_time``."""
    carts = _get_orders_for_month(extract, run_time, city_id).filter(
        in_time_range("created_at", through=run_time)
    )
    abandoned_carts = (
        extract.log.filter(in_time_range("logged_at", through=run_time))
        .groupBy("order_id")
        .agg(
            (
                F.bool_or(is_self_service_cart_edit())
                & F.bool_and(is_transition_to(State.CART))
            ).alias("abandoned")
        )
        .filter("abandoned")
    )
    return (
        add_key_range_filter(carts, "order_id")
        .join(abandoned_carts, "order_id", "left_semi")
        .select(
            "order_id", "cart_created_at", "cart_value", at(run_time).alias("listed_at")
        )
    )


def _get_orders_for_month(extract: Extract, as_of: datetime, city_id: int) -> DataFrame:
    start, end = utc_month_bounds(as_of)
    return (
        extract.orders.filter(
            (F.col("city_id") == city_id)
            & in_time_range("created_at", since=start, before=end)
        )
        .withColumn("cart_created_at", to_local("created_at"))
        .withColumn("cart_value", paise_to_whole_rupees("order_total_paise"))
    )
