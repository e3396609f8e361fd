"""Helpers for deriving order milestones and state transitions from the status log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.codes import SELF_SERVICE_CHANNELS, State
from pestle.functions.columns import ColumnOrName, null_as_false
from pestle.functions.times import to_local

# Maps report columns to states. Each column holds the local time at which an order reached that state.
MILESTONES = {
    "confirmed_on": State.CONFIRMED,
    "shipped": State.SHIPPED,
    "out_for_delivery": State.OUT_FOR_DELIVERY,
    "delivered_date": State.DELIVERED,
    "cancelled_date": State.CANCELLED,
}


def is_transition_to(state: State) -> Column:
    """Check whether a log row is a transition to ``state``."""
    return F.col("to_state") == state


def is_new_order() -> Column:
    """Check whether a log row confirms an order directly from checkout, rather than after rescheduling."""
    return null_as_false(
        (F.col("from_state") == State.CHECKOUT) & is_transition_to(State.CONFIRMED)
    )


def is_self_service_cart_edit() -> Column:
    """Check whether a log row creates or edits a cart in the app or on the website."""
    return null_as_false(
        is_transition_to(State.CART) & F.col("channel").isin(*SELF_SERVICE_CHANNELS)
    )


def get_milestone_events(
    status_log: DataFrame, milestone: str, *extra_columns: ColumnOrName
) -> DataFrame:
    """Return one row for each time an order reached the milestone, including repeats, with ``extra_columns``."""
    events = status_log.filter(is_transition_to(MILESTONES[milestone]))
    return events.select(
        "order_id", to_local("state_changed_on").alias(milestone), *extra_columns
    )


def latest_milestones(*milestones: str) -> list[Column]:
    """Build aggregates that find when an order last reached each milestone, in a single pass over its log rows."""
    return [
        to_local(
            F.max(F.when(is_transition_to(MILESTONES[name]), F.col("state_changed_on")))
        ).alias(name)
        for name in milestones
    ]


def latest_transition_details(state: State, *detail_columns: str) -> Column:
    """Aggregate to a struct describing the latest transition to ``state``, breaking ties by the highest detail values."""
    return F.max(
        F.when(is_transition_to(state), F.struct("state_changed_on", *detail_columns))
    )


def latest_state_change() -> Column:
    """Aggregate to the latest row's ``state_changed_on`` and ``to_state``, breaking ties by the highest state."""
    return F.max(F.struct("state_changed_on", "to_state"))
