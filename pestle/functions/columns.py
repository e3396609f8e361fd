"""Helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Return 0 if there are none."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))
