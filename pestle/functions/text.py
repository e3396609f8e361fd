"""String expressions. Search terms are matched literally, with no wildcards."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestle.functions.columns import ColumnOrName, as_column

SKU_PREFIX = "SK-"


def contains_any(text: ColumnOrName, pieces: Iterable[str]) -> Column:
    """Check whether the text contains any of the given substrings."""
    return reduce(
        operator.or_,
        (as_column(text).contains(substring) for substring in pieces),
        F.lit(False),
    )


def contains_all(text: ColumnOrName, pieces: Iterable[str]) -> Column:
    """Check whether the text is non-null and contains all of the given substrings, in any order."""
    text = as_column(text)
    return reduce(
        operator.and_,
        (text.contains(substring) for substring in pieces),
        text.isNotNull(),
    )


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the substring, ignoring case for ASCII letters only."""
    return as_column(text).rlike("(?i)" + re.escape(substring))


def concat_display_key(*columns: ColumnOrName) -> Column:
    """Concatenate the columns without a separator, skipping nulls, as spreadsheet lookups expect.

    For display only: (1, 23) and (12, 3) produce the same key, so join and group on the original columns.
    """
    return F.concat_ws("", *(as_column(column).cast("string") for column in columns))


def variant_id_to_sku(variant_id: ColumnOrName) -> Column:
    """Return the canonical SKU for a variant id, or null if the id is null."""
    return F.concat(F.lit(SKU_PREFIX), as_column(variant_id).cast("string"))


def sku_to_variant_id(sku: ColumnOrName) -> Column:
    """Parse the variant id from a canonical SKU. Return null for non-canonical values such as 'SK-07'."""
    sku = as_column(sku)
    variant_id = F.substr(sku, F.lit(len(SKU_PREFIX) + 1)).try_cast("bigint")
    return F.when(variant_id_to_sku(variant_id) == sku, variant_id)
