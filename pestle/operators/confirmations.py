"""Confirmation events: the log rows that record an order being placed. Most reports build on them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.times import in_time_range
from pestle.operators.groups import first_per_key
from pestle.operators.joins import in_key_range, lookup
from pestle.sources.extract import DAY_PARTITION_COLUMN, Extract, filter_time_range
from pestle.storage import Scratch

# The lookback window for first orders begins at local midnight at the start of 2023.
FIRST_ORDER_HISTORY_START = datetime(2022, 12, 31, 18, 30)


def confirmations(log: DataFrame, **bounds: datetime | None) -> DataFrame:
    """Return all confirmations in a time range, including repeats. See :func:`in_time_range` for ``bounds``.

    Columns: ``order_id``, ``confirmed_at`` (UTC), ``channel`` and ``confirmer_id``.
    """
    filtered_log = filter_time_range(log, "state_changed_on", **bounds)
    return filtered_log.filter(F.col("to_state") == State.CONFIRMED).select(
        "order_id",
        F.col("state_changed_on").alias("confirmed_at"),
        "channel",
        F.col("modified_by_id").alias("confirmer_id"),
    )


def confirmed_orders(
    log: DataFrame, among: DataFrame | None = None, **bounds: datetime | None
) -> DataFrame:
    """Return one row per order confirmed in the time range, with the same columns as :func:`confirmations`.

    The max of each column is taken independently, to match the existing dashboards. For an order
    confirmed twice, the channel and confirmer may not come from the later confirmation.
    If ``among`` is given, returns one row per distinct confirmed order in it, including its columns.
    """
    events = confirmations(log, **bounds)
    keys = ["order_id"]
    if among is not None:
        events = events.join(among, "order_id")
        keys = among.columns
    columns = ("confirmed_at", "channel", "confirmer_id")
    return events.groupBy(*keys).agg(*(F.max(name).alias(name) for name in columns))


def store_confirmation_log(log: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialise only the log rows and columns this module reads, so that several reports share one scan.

    A log partitioned by day is returned unchanged, since partition pruning already avoids a full scan.
    """
    if DAY_PARTITION_COLUMN in log.columns:
        return log
    # Predicate pushdown skips Parquet row groups by date, but not by timestamp.
    day = F.col("state_changed_on").cast("date").alias(DAY_PARTITION_COLUMN)
    columns = ("order_id", "to_state", "state_changed_on", "channel", "modified_by_id")
    return scratch.store(
        log.filter(F.col("to_state") == State.CONFIRMED).select(*columns, day),
        "confirmations",
    )


def prune_to_confirmed_id_range(
    extract: Extract, log: DataFrame | None = None, **bounds: datetime | None
) -> Extract:
    """Filter the extract to the id range of orders confirmed within ``bounds``. ``log`` defaults to ``extract.log``."""
    confirmed = confirmations(extract.log if log is None else log, **bounds)
    return extract.where_order(in_key_range(confirmed, "order_id"))


def get_new_user_orders(
    orders: DataFrame, users: DataFrame, registered_since: datetime
) -> DataFrame:
    """Return ``order_id``, ``user_id`` and ``registered_at`` for the orders and carts of recently registered users."""
    new_users = lookup(
        users.filter(in_time_range("created_at", since=registered_since)),
        "user_id",
        registered_at="created_at",
    )
    return orders.select("order_id", "user_id").join(new_users, "user_id")


def first_confirmed(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Return the earliest of the :func:`confirmed_orders` per ``user_id``, breaking ties by lowest order id.

    Aggregates only the confirmations of the given orders rather than the full history.
    """
    history = confirmed_orders(log, among=orders, after=FIRST_ORDER_HISTORY_START)
    return first_per_key(history, "user_id", ["confirmed_at", "order_id"])
