"""Expressions for the small child tables that the extract stores as nested arrays.

A null array is treated as empty, and a null element as a struct whose fields are all null. Operating
directly on the arrays avoids a join and a shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possible store responses to an order, from worst to best.
ASSIGNMENT_ACTIONS = ("time_out", "reject", "accept")


def typed_array_literal(
    values: Iterable[str | int], element_type: str = "string"
) -> Column:
    """Build an array literal that has the given element type even when empty."""
    return F.array(*(F.lit(value) for value in values)).cast(f"array<{element_type}>")


def entry_count(entries: Column) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(entries), F.lit(0)).cast("bigint")


def active_phone_numbers() -> Column:
    """Return a user's phone numbers that are not soft-deleted, including duplicates and nulls."""
    return F.filter("phones", lambda phone: phone["deleted_at"].isNull())["number"]


def property_values(property_id: int) -> Column:
    """Return a variant's values for the given property, including duplicates and nulls."""
    return F.filter("properties", lambda entry: entry["property_id"] == property_id)[
        "property_value"
    ]


def assignment_times(action: str) -> Column:
    """Return the timestamps of an order's assignments with the given action, including duplicates and nulls."""
    return F.filter("assignments", lambda entry: entry["action"] == action)[
        "created_at"
    ]
