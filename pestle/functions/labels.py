"""Report labels for state and channel codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestle.codes import Channel, State
from pestle.functions.columns import ColumnOrName, as_column
from pestle.functions.lists import ASSIGNMENT_ACTIONS, assignment_times
from pestle.functions.text import contains_ignore_case
from pestle.settings import AGENT_TAG

# Dashboards filter on these exact labels, so their inconsistent formatting must be preserved.
STATUSES = {
    State.CART: "cart",
    State.PRE_CHECKOUT: "pre_checkout",
    State.CHECKOUT: "Checkout",
    State.DELIVERED: "Delivered",
    State.CANCELLED: "Cancelled",
    State.RETURNED: "Return_completed",
}
DETAILED_STATUSES = {
    **STATUSES,
    State.CONFIRMED: "order_received",
    State.SHIPPED: "shipped",
    State.OUT_FOR_DELIVERY: "out_for_delivery",
    State.RESCHEDULED: "rescheduled",
}
OUTCOMES = {
    State.CANCELLED: "cancel",
    State.DELIVERED: "delivered",
    State.RETURNED: "rto",
}
CHANNEL_NAMES = {
    Channel.CALL_CENTER: "Call Center",
    Channel.MOBILE: "Mobile",
    Channel.WEBSITE: "Website",
}

ECOM_DESK_ROLE = "ecom_desk"


def label(
    code: ColumnOrName, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map a code to its label, using ``default`` for unknown and null codes."""
    code = as_column(code)
    (first_code, first_label), *remaining = labels.items()
    case_expr = F.when(code == first_code, first_label)
    for next_code, next_label in remaining:
        case_expr = case_expr.when(code == next_code, next_label)
    return case_expr.otherwise(default)


def status(state: ColumnOrName = "state") -> Column:
    """Return the high-level status, labelling all non-terminal states after checkout as 'In-Progress'."""
    return label(state, STATUSES, "In-Progress")


def detailed_status(state: ColumnOrName = "state") -> Column:
    """Return the status with a separate label for each fulfilment stage."""
    return label(state, DETAILED_STATUSES, "In-Progress")


def outcome(state: ColumnOrName = "state") -> Column:
    """Return a placed order's outcome: 'cancel', 'delivered', 'rto' (returned) or 'in_progress'."""
    return label(state, OUTCOMES, "in_progress")


def channel_name(channel: ColumnOrName = "channel", unknown: str = "Website") -> Column:
    """Return the name of the channel through which a state change was made."""
    return label(channel, CHANNEL_NAMES, unknown)


def sales_channel(confirmer_roles: ColumnOrName | None = "confirmer_roles") -> Column:
    """Return the channel name, with separate labels for orders that agents place on behalf of customers.

    Requires the ``channel``, ``customer_id`` and ``delivery_remarks`` columns. If ``confirmer_roles``
    is None, e-commerce desk orders are attributed to the call centre.
    """
    is_mobile = F.col("channel") == Channel.MOBILE
    is_call_center = F.col("channel") == Channel.CALL_CENTER
    is_ecom_desk = (
        F.lit(False)
        if confirmer_roles is None
        else as_column(confirmer_roles).contains(ECOM_DESK_ROLE)
    )
    return (
        F.when(is_mobile & F.col("customer_id").isNotNull(), "Assisted App")
        .when(
            is_call_center & F.col("delivery_remarks").contains(AGENT_TAG), "Assisted"
        )
        .when(is_call_center & is_ecom_desk, "Ecom_CC")
        .otherwise(channel_name())
    )


def summary_channel() -> Column:
    """Return the channel for management summaries. An app order counts as assisted if its buyer is an agent.

    Requires the ``channel``, ``delivery_remarks`` and ``is_agent`` columns.
    """
    has_agent_tag = contains_ignore_case("delivery_remarks", AGENT_TAG)
    return (
        F.when((F.col("channel") == Channel.CALL_CENTER) & has_agent_tag, "Assisted CC")
        .when((F.col("channel") == Channel.MOBILE) & F.col("is_agent"), "Assisted App")
        .otherwise(channel_name(unknown="Other"))
    )


def first_order_label(is_first: Column) -> Column:
    """Return '1st Order' if the condition is true, or 'Not First Order' if it is false or null."""
    return F.when(is_first, "1st Order").otherwise("Not First Order")


def order_action(
    timed_out_at: ColumnOrName, rejected_at: ColumnOrName, accepted_at: ColumnOrName
) -> Column:
    """Return the store response to an order. A timeout or rejection takes precedence over a later acceptance."""
    return (
        F.when(as_column(timed_out_at).isNotNull(), "timeout")
        .when(as_column(rejected_at).isNotNull(), "rejected")
        .when(as_column(accepted_at).isNotNull(), "accepted")
        .otherwise("pending")
    )


def worst_order_action() -> Column:
    """Return the highest-precedence :func:`order_action` across an order's ``assignments``."""
    return order_action(
        *(F.array_max(assignment_times(action)) for action in ASSIGNMENT_ACTIONS)
    )
