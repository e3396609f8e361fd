"""Expressions for ``timestamp_ntz`` columns stored in UTC. All are independent of the session time zone."""

import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestle.functions.columns import ColumnOrName, as_column
from pestle.settings import UTC_OFFSET


def at(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive UTC datetime.

    ``F.lit`` would produce a time-zone-aware timestamp. Comparing against one casts the column, making
    the result depend on the machine's time zone. Neither literal type enables Parquet row group skipping;
    to scan less data, partition the table by day (see :func:`~pestle.sources.extract.filter_time_range`).
    """
    if moment.tzinfo is not None:
        raise ValueError(
            f"expected a UTC time without a zone, got {moment.isoformat()}"
        )
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def in_time_range(
    timestamp: ColumnOrName,
    *,
    after: datetime | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
    through: datetime | None = None,
) -> Column:
    """Build a range predicate. ``after`` and ``before`` are exclusive; ``since`` and ``through`` are inclusive."""
    bounds = (
        (operator.gt, after),
        (operator.ge, since),
        (operator.lt, before),
        (operator.le, through),
    )
    predicates = [
        compare(as_column(timestamp), at(bound))
        for compare, bound in bounds
        if bound is not None
    ]
    return reduce(operator.and_, predicates) if predicates else F.lit(True)


def to_local(timestamp: ColumnOrName, utc_offset: timedelta = UTC_OFFSET) -> Column:
    """Convert a UTC timestamp to local time."""
    return as_column(timestamp) + F.expr(
        f"INTERVAL {int(utc_offset.total_seconds())} SECOND"
    )


def local_day(timestamp: ColumnOrName) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month, without time zone conversion."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def local_month(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time and return the first day of its month."""
    return truncate_to_month(to_local(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
