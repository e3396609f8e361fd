"""Shared transformations for building the order reports.

A report scans the log at most three times: for the confirmations in its window, for those orders'
milestones, and for the earlier confirmations of their new buyers.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.codes import State
from pestle.functions import labels
from pestle.functions.lists import (
    ASSIGNMENT_ACTIONS,
    assignment_times,
    active_phone_numbers,
)
from pestle.functions.money import paise_to_rupees, paise_to_whole_rupees
from pestle.functions.slots import delivery_flag, slot_end, slot_start
from pestle.functions.times import to_local
from pestle.operators.confirmations import (
    confirmed_orders,
    first_confirmed,
    get_new_user_orders,
)
from pestle.operators.fan_out import fan_out
from pestle.operators.joins import having_match, lookup, store_with_key_range
from pestle.operators.timeline import (
    MILESTONES,
    latest_transition_details,
    latest_milestones,
    get_milestone_events,
)
from pestle.periods import add_months, start_of_day
from pestle.sources.extract import Extract
from pestle.storage import Scratch
from pestle.threads import map_concurrently

# A first order is flagged only if its buyer registered within this many months.
NEW_BUYER_MONTHS = 12
DISPATCH_ROLE = "dispatch"
FULFILMENT_MILESTONES = (
    "shipped",
    "out_for_delivery",
    "delivered_date",
    "cancelled_date",
)


class FirstOrderCandidates(NamedTuple):
    """Materialized candidate ``orders`` for first-order detection, with a predicate for their id range."""

    orders: DataFrame
    in_range: Column


class ReportWindow:
    """Inputs shared by the steps of one report.

    Holds the orders ``confirmed`` after ``start``, the log rows of their ``milestones``, the ``extract``
    pruned to their id range, and the unfiltered ``history``. Confirmations are read from
    ``confirmation_log``, which defaults to the extract's log.
    """

    def __init__(
        self,
        extract: Extract,
        start: datetime,
        scratch: Scratch,
        confirmation_log: DataFrame | None = None,
    ):
        self.confirmation_log = (
            extract.log if confirmation_log is None else confirmation_log
        )
        confirmed = confirmed_orders(self.confirmation_log, after=start)
        self.confirmed, in_range = store_with_key_range(
            scratch, confirmed, "order_id", "confirmed-orders"
        )
        self.extract = extract.where_order(in_range)
        self.history = extract
        self.scratch = scratch
        self.milestones = (
            self.extract.log.filter(
                F.col("to_state").isin(
                    [MILESTONES[name] for name in FULFILMENT_MILESTONES]
                )
            )
            .select(
                "order_id",
                "to_state",
                "state_changed_on",
                "modified_by_id",
                "reason",
                "remarks",
            )
            .join(self.confirmed, "order_id", "left_semi")
        )

    def store(self, *steps: Callable[["ReportWindow"], DataFrame]) -> list[DataFrame]:
        """Materialize independent steps and the milestones concurrently, for use by :func:`with_fulfilment`."""

        def materialize_step(step: Callable[[ReportWindow], DataFrame]) -> DataFrame:
            return self.scratch.store(step(self), "report-part")

        self.milestones, *results = map_concurrently(
            self.extract.spark,
            materialize_step,
            [_get_milestones_with_shippers, *steps],
        )
        return results


def describe_confirmed_orders(window: ReportWindow) -> DataFrame:
    """Return one row per order in the window, with order-level report columns and the buyer's phone ``numbers``.

    Purged orders are retained, as are orders whose buyer, confirmer or store is unknown.
    """
    extract = window.extract
    confirmers = lookup(
        extract.users, "confirmer_id", modified_by="name", confirmer_roles="roles"
    )
    fulfilment_centres = lookup(
        extract.warehouses, "fulfillment_center_id", fulfillment_center="code"
    )
    stores = lookup(extract.warehouses, "store_id", actual_mapped_dc="code")

    # Join the confirmer first, while the rows are still narrow.
    return (
        window.confirmed.join(confirmers, "confirmer_id", "left")
        .join(extract.orders, "order_id", "left")
        .join(fulfilment_centres, "fulfillment_center_id", "left")
        .join(stores, "store_id", "left")
        .select(
            "order_id",
            F.col("user_id").alias("created_by_id"),
            labels.status().alias("status"),
            labels.detailed_status().alias("detailed_status"),
            to_local("confirmed_at").alias("confirmed_on"),
            labels.channel_name().alias("channel_name"),
            labels.sales_channel().alias("channel2"),
            paise_to_rupees("order_total_paise").alias("order_value"),
            paise_to_rupees("shipping_total_paise").alias("shipping_charge"),
            F.col("slot_date").alias("expected_delivery"),
            slot_start().alias("exp_delivery_start"),
            slot_end().alias("exp_delivery_end"),
            "slot_description",
            "city_id",
            "pincode",
            "customer_id",
            "delivery_remarks",
            "doctor_names",
            "payment_method",
            "auto_completed",
            "assignments",
            "modified_by",
            "fulfillment_center",
            "actual_mapped_dc",
        )
        .join(_get_buyers(extract), "created_by_id", "left")
    )


def store_first_order_candidates(
    window: ReportWindow, as_of: datetime
) -> FirstOrderCandidates:
    """Materialize all orders of the window's buyers who count as new on the UTC day of ``as_of``."""
    window_orders = window.extract.orders.join(
        window.confirmed, "order_id", "left_semi"
    )
    buyers = having_match(window.history.users, window_orders, "user_id")
    candidates = get_new_user_orders(
        window.history.orders,
        buyers,
        add_months(start_of_day(as_of), -NEW_BUYER_MONTHS),
    )
    return FirstOrderCandidates(
        *store_with_key_range(
            window.scratch, candidates.drop("registered_at"), "order_id", "new-buyers"
        )
    )


def find_first_orders(
    window: ReportWindow, as_of: datetime, rivals: FirstOrderCandidates | None = None
) -> DataFrame:
    """Return ``order_id`` and ``is_first`` for the first order of each buyer who registered in the last twelve months.

    The history is searched only for new buyers who also ordered in the window. Pass ``rivals`` to reuse
    candidates computed for the same day from any window that includes this window's orders.
    """
    rivals = rivals or store_first_order_candidates(window, as_of)
    first_orders = first_confirmed(
        rivals.orders, window.confirmation_log.filter(rivals.in_range)
    )
    return first_orders.select("order_id", F.lit(True).alias("is_first"))


def with_first_order_flag(rows: DataFrame) -> DataFrame:
    """Add ``new_flag`` to rows that were left-joined to :func:`find_first_orders`."""
    return rows.withColumn("new_flag", labels.first_order_label(F.col("is_first")))


def with_fulfilment(
    orders: DataFrame,
    window: ReportWindow,
    *extra_tables: DataFrame,
    answers: Sequence[str] = ()
) -> DataFrame:
    """Join milestones, invoices, ``extra_tables``, active phones and store responses, one row per combination.

    ``orders`` must come from :meth:`ReportWindow.store`, and ``answers`` lists the assignment actions to include.
    An order that was shipped twice and whose buyer has two phone numbers produces four rows. The result
    includes the ``_cell`` column from :func:`~pestle.operators.fan_out.fan_out`.
    """
    invoiced_amt = paise_to_whole_rupees("amount_paise").alias("invoiced_amt")
    child_tables = [
        get_milestone_events(
            window.milestones, "shipped", "dispatcher", "by_dispatcher"
        ),
        get_milestone_events(window.milestones, "out_for_delivery"),
        get_milestone_events(window.milestones, "delivered_date"),
        get_milestone_events(window.milestones, "cancelled_date", "reason", "remarks"),
        window.extract.invoices.select(
            "order_id", invoiced_amt, "invoiced_at", "wallet_amount"
        ),
    ]
    array_columns = {"number": F.col("numbers")} | {
        action: assignment_times(action) for action in answers
    }
    rows = fan_out(
        orders,
        ["order_id"],
        *child_tables,
        *extra_tables,
        lists=array_columns,
        store=window.scratch.store,
    )
    return rows.withColumns(_fulfilment_labels())


def with_fulfilment_and_store_responses(
    orders: DataFrame, window: ReportWindow, *extra_tables: DataFrame
) -> DataFrame:
    """Apply :func:`with_fulfilment` and add ``order_action`` per combination of timeout, rejection and acceptance."""
    rows = with_fulfilment(orders, window, *extra_tables, answers=ASSIGNMENT_ACTIONS)
    return rows.withColumn("order_action", labels.order_action(*ASSIGNMENT_ACTIONS))


def with_latest_fulfilment(orders: DataFrame, window: ReportWindow) -> DataFrame:
    """Add the columns of :func:`with_fulfilment` without fan-out, in one pass over the log.

    Uses the latest occurrence of each milestone, the sum of the invoices and the maximum active phone number.
    """
    cancellation = latest_transition_details(State.CANCELLED, "reason", "remarks")
    timeline = window.milestones.groupBy("order_id").agg(
        *latest_milestones(*FULFILMENT_MILESTONES),
        latest_transition_details(State.SHIPPED, "modified_by_id")[
            "modified_by_id"
        ].alias("modified_by_id"),
        cancellation["reason"].alias("reason"),
        cancellation["remarks"].alias("remarks"),
    )
    invoice_totals = window.extract.invoices.groupBy("order_id").agg(
        paise_to_whole_rupees(F.sum("amount_paise")).alias("invoiced_amt"),
        F.max("invoiced_at").alias("invoiced_at"),
        F.sum("wallet_amount").alias("wallet_amount"),
    )
    return (
        orders.join(timeline, "order_id", "left")
        .join(invoice_totals, "order_id", "left")
        .join(_get_dispatchers(window.extract), "modified_by_id", "left")
        .withColumn("number", F.array_max("numbers"))
        .withColumns(_fulfilment_labels())
    )


def _get_milestones_with_shippers(window: ReportWindow) -> DataFrame:
    return window.milestones.join(
        _get_dispatchers(window.extract), "modified_by_id", "left"
    )


def _get_dispatchers(extract: Extract) -> DataFrame:
    """Return dispatch users, the only shippers shown by name. The lookup is usually small enough to broadcast."""
    dispatchers = extract.users.filter(F.col("roles").contains(DISPATCH_ROLE))
    return lookup(
        dispatchers, "modified_by_id", dispatcher="name", by_dispatcher=F.lit(True)
    )


def _get_buyers(extract: Extract) -> DataFrame:
    return lookup(
        extract.users,
        "created_by_id",
        user_name="name",
        registration_date="created_at",
        registration_source="registration_source",
        numbers=active_phone_numbers(),
    )


def _fulfilment_labels() -> dict[str, Column]:
    return {
        "shipped_by": F.when(F.col("by_dispatcher"), F.col("dispatcher")).otherwise(
            "Others"
        ),
        "delivery_flag": delivery_flag(
            "delivered_date", "exp_delivery_start", "exp_delivery_end"
        ),
    }
