"""New-order alerts for stores. Message delivery is handled by the outbox consumer."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions.lists import typed_array_literal
from pestle.operators.groups import sort_with_salt, with_row_number
from pestle.operators.joins import lacking_match, lookup, add_key_range_filter
from pestle.operators.timeline import is_new_order, is_transition_to
from pestle.settings import AS_OF
from pestle.sinks.outputs import Outputs
from pestle.sinks.targets import publish
from pestle.sources.extract import Extract, filter_time_range

LOOKBACK_WINDOW = timedelta(minutes=15)

# Placeholders; a deployment passes the real phone numbers.
ADMINISTRATORS = ("000000000001", "000000000002")


def new_order_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    look_back: timedelta = LOOKBACK_WINDOW,
) -> DataFrame:
    """List orders placed in the lookback window (15 minutes by default) and never cancelled, sorted by store."""
    orders = _get_new_orders(Extract(spark, data_dir), as_of - look_back)
    return sort_with_salt(orders, F.asc_nulls_last("store_id"), "order_id")


def new_order_alert_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    look_back: timedelta = LOOKBACK_WINDOW,
    prefix: str = "Recent new orders-",
    administrators: Sequence[str] = ADMINISTRATORS,
    orders_per_message: int = 1,
) -> DataFrame:
    """Write new-order text messages to the outbox, addressed to the administrators and each store's contact.

    Each store's orders are batched into messages by ascending id, separated by commas.
    """
    if orders_per_message < 1:
        raise ValueError("orders_per_message must be at least 1")
    extract = Extract(spark, data_dir)
    numbered_orders = with_row_number(
        _get_new_orders(extract, as_of - look_back),
        "store_id",
        ["order_id"],
        "position",
    )
    message_no = F.ceil(F.col("position") / orders_per_message).cast("int")
    order_batches = numbered_orders.groupBy(
        "store_id", message_no.alias("message_no")
    ).agg(F.sort_array(F.collect_list("order_id")).alias("order_ids"))

    stores = lookup(
        extract.warehouses, "store_id", store_name="store_name", contact="alert_number"
    )
    store_name = F.coalesce("store_name", F.lit("None"))
    order_labels = F.transform(
        "order_ids",
        lambda order_id: F.concat_ws(" ", order_id.cast("string"), store_name),
    )
    messages = order_batches.join(stores, "store_id", "left").select(
        "store_id",
        "message_no",
        F.concat_ws(" ", F.lit(prefix), F.array_join(order_labels, ",")).alias(
            "message"
        ),
        F.array_union(
            typed_array_literal(administrators), F.array_compact(F.array("contact"))
        ).alias("recipients"),
    )
    return publish(
        messages, Outputs(spark, output_dir, "new_order_alert_digest").table("outbox")
    )


def _get_new_orders(extract: Extract, after: datetime) -> DataFrame:
    """Return ``order_id`` and ``store_id`` for each new-order event after the given time, excluding orders ever cancelled."""
    new_order_events = (
        filter_time_range(extract.log, "state_changed_on", after=after)
        .filter(is_new_order())
        .select("order_id")
    )
    orders = add_key_range_filter(new_order_events, "order_id").join(
        extract.orders.select("order_id", "store_id"), "order_id"
    )
    return lacking_match(
        orders, extract.log.filter(is_transition_to(State.CANCELLED)), "order_id"
    )
