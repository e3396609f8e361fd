"""Delivery slot parsing from ``slot_date`` and a ``slot_description`` such as '9-13' or '12:00 - 16:00'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestle.functions.columns import ColumnOrName, as_column

# H, HH, H:MM or HH:MM up to 23:59, with optional surrounding spaces.
TIME_OF_DAY_PATTERN = r"\A *([01]?[0-9]|2[0-3])(?::([0-5][0-9]))? *\z"


def slot_start() -> Column:
    """Return the slot's start in local time, or null if it cannot be parsed."""
    return _slot_time(0)


def slot_end() -> Column:
    """Return the slot's end in local time, or null if it cannot be parsed."""
    return _slot_time(1)


def delivery_flag(
    delivered_at: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Classify a local delivery time relative to its slot. Null bounds are ignored."""
    delivered_at = as_column(delivered_at)
    return (
        F.when(delivered_at.isNull(), "Undelivered")
        .when(delivered_at < as_column(start), "Early")
        .when(delivered_at > as_column(end), "Delay")
        .otherwise("Between Slot")
    )


def _slot_time(index: int) -> Column:
    time_str = F.get(F.split("slot_description", "-"), index)
    hours, minutes = (
        F.nullif(
            F.regexp_extract(time_str, TIME_OF_DAY_PATTERN, group), F.lit("")
        ).cast("int")
        for group in (1, 2)
    )
    return F.col("slot_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), hours, F.coalesce(minutes, F.lit(0))
    )
