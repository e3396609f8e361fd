"""Join helpers that stay balanced when the join key is skewed.

Nothing here forces a broadcast. Spark broadcasts a side that it has measured to be small, and
otherwise shuffles both sides and splits the skewed partitions of the left side. Splitting only works
when the right side comes directly from a shuffle, so join chains start from the table that has
many rows per key.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pestle.functions.columns import ColumnOrName, as_column
from pestle.storage import Scratch

# Approximate maximum number of range predicates pushed down to the scans for a set of keys.
KEY_RANGES = 32


def lookup(df: DataFrame, key: str, **columns: ColumnOrName) -> DataFrame:
    """Build a lookup table with the id aliased to ``key`` and ``columns`` aliased to their keyword names.

    ``orders.join(lookup(warehouses, "store_id", store="code"), "store_id", "left")`` adds the code
    of each order's store. The id must be the first column of ``df``.
    """
    aliased_columns = (
        as_column(column).alias(name) for name, column in columns.items()
    )
    return df.select(as_column(df.columns[0]).alias(key), *aliased_columns)


def summarise(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame that may be skewed on that key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A plain
    ``groupBy(key)`` already has the partitioning the join needs, which silently disables skew
    handling. Also grouping by the key's hash produces the same groups, at the cost of one extra shuffle
    of just the aggregated rows.
    """
    grouped = rows.groupBy(key, F.hash(key).alias("_key_hash"))
    return grouped.agg(F.count("*").alias("_rows"), *aggregates).drop(
        "_key_hash", "_rows"
    )


def having_match(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``others`` (semi join). Keys in ``others`` are deduplicated before the shuffle."""
    return rows.join(summarise(others, key), key, "left_semi")


def lacking_match(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is null or not in ``others`` (anti join)."""
    return rows.join(summarise(others, key), key, "left_anti")


def not_in(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Filter with SQL ``NOT IN`` semantics, where a null key in ``others`` excludes every row.

    Spark broadcasts a ``NOT IN`` subquery regardless of its size. This uses a regular anti
    join and a single-row aggregate of ``others`` instead.
    """
    distinct_keys = summarise(others, key)
    null_key_count = distinct_keys.agg(F.sum(F.col(key).isNull().cast("int"))).scalar()
    others_are_empty = null_key_count.isNull()
    return rows.join(distinct_keys, key, "left_anti").filter(
        others_are_empty | ((null_key_count == 0) & F.col(key).isNotNull())
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``keys`` between two aliased DataFrames."""
    return reduce(
        operator.and_,
        (
            F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
            for key in keys
        ),
    )


def in_key_range(rows: DataFrame, key: str) -> Column:
    """Build a predicate that ``key`` is between its minimum and maximum in ``rows``. Runs one small job.

    The optimizer propagates this filter to every table later joined on the key and pushes it down
    to their scans. Ids increase over time, so a report on recent orders skips most of the history.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return F.col(key).between(min_key, max_key)


def add_key_range_filter(rows: DataFrame, key: str) -> DataFrame:
    """Add a redundant range filter on a non-null key to enable predicate pushdown. See :func:`in_key_range`."""
    return rows.filter(in_key_range(rows, key))


def store_with_key_range(
    scratch: Scratch, rows: DataFrame, key: str, label: str
) -> tuple[DataFrame, Column]:
    """Write the rows to scratch storage and compute their :func:`in_key_range` predicate in the same job."""
    observation = Observation()
    stored = scratch.store(
        rows.observe(observation, F.min(key).alias("low"), F.max(key).alias("high")),
        label,
    )
    return stored, F.col(key).between(observation.get["low"], observation.get["high"])


class KeySet:
    """The non-null integer keys of a materialized DataFrame, used to fetch matching rows from larger tables.

    A single range would span the whole table as soon as a batch contains one old key. So the range is split
    into equal-width buckets, and ``condition`` covers only the minimum to maximum key of each bucket.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows, self._key = rows, key
        min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
        bucket_width = 1 if min_key is None else (max_key - min_key) // KEY_RANGES + 1
        buckets = rows.groupBy(F.floor(F.col(key) / bucket_width)).agg(
            F.min(key), F.max(key)
        )
        ranges = []
        for _, bucket_min, bucket_max in sorted(buckets.collect()):
            should_merge = (
                ranges and bucket_min - ranges[-1][1] <= 1 + bucket_width // 4
            )
            ranges.append((ranges.pop()[0] if should_merge else bucket_min, bucket_max))
        self.condition = reduce(
            operator.or_,
            (F.col(key).between(*bounds) for bounds in ranges),
            F.lit(False),
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this set."""
        return having_match(df.filter(self.condition), self._rows, self._key)
