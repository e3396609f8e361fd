"""Calendar arithmetic for deriving report windows from an as-of time.

Arguments and results are timezone-naive UTC datetimes, like the timestamps in the tables.
"""

import calendar
from datetime import date, datetime, time, timedelta

from pestle.settings import UTC_OFFSET

FIRST_MONTH_OF_FINANCIAL_YEAR = 4


def start_of_day(day: date) -> datetime:
    """Truncate a date or datetime to midnight."""
    return datetime.combine(day, time.min)


def add_months(timestamp: datetime, months: int) -> datetime:
    """Add calendar months, clamping to the last day of a shorter month."""
    year, month_index = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return timestamp.replace(
        year=year, month=month_index + 1, day=min(timestamp.day, last_day)
    )


def utc_month_bounds(as_of: datetime) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of the UTC month containing ``as_of``."""
    start = start_of_day(as_of.replace(day=1))
    return start, add_months(start, 1)


def local_month_bounds(day: date) -> tuple[datetime, datetime]:
    """Return the start and exclusive end, in UTC, of the local calendar month containing ``day``."""
    start, end = utc_month_bounds(start_of_day(day))
    return start - UTC_OFFSET, end - UTC_OFFSET


def local_month_start(as_of: datetime, months_back: int = 0) -> datetime:
    """Return the start, in UTC, of the local month containing ``as_of``, or of the one ``months_back`` earlier."""
    start, _ = utc_month_bounds(as_of + UTC_OFFSET)
    return add_months(start, -months_back) - UTC_OFFSET


def financial_year_start(as_of: datetime) -> datetime:
    """Return the start, in UTC, of the local financial year containing ``as_of``."""
    months_elapsed = ((as_of + UTC_OFFSET).month - FIRST_MONTH_OF_FINANCIAL_YEAR) % 12
    return local_month_start(as_of, months_elapsed)


def day_bounds(day: date) -> tuple[datetime, datetime]:
    """Return the start and exclusive end of a UTC day."""
    return start_of_day(day), start_of_day(day) + timedelta(days=1)
