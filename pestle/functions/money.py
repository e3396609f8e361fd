"""Currency conversions from paise (source tables) to rupees (reports)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestle.functions.columns import ColumnOrName, as_column, sum_or_zero

MONEY = "decimal(18,2)"


def paise_to_rupees(paise: ColumnOrName) -> Column:
    """Convert paise to rupees without rounding: 199 becomes 1.99."""
    return (as_column(paise).cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def paise_to_whole_rupees(paise: ColumnOrName) -> Column:
    """Convert paise to whole rupees, truncating toward zero: 199 becomes 1.00."""
    return F.call_function("div", as_column(paise), F.lit(100)).cast(MONEY)


def sum_as_rupees(paise: ColumnOrName) -> Column:
    """Sum integer paise and convert to rupees once per group. Return 0 if there are no non-null values."""
    return paise_to_rupees(sum_or_zero(paise))
