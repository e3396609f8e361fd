"""Skew-resistant sorting, ranking and running totals that avoid shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pestle.functions.columns import ColumnOrName
from pestle.operators.joins import null_safe_join_condition
from pestle.storage import materialize

SOURCE_PARTITION_COLUMN = "_origin"
SLICE_COLUMN = "_slice"


def sort_with_salt(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort the DataFrame, allowing rows with equal sort keys to span several partitions.

    A plain sort sends all rows with equal keys to one task. Using the source partition id as a
    tiebreaker keeps the result as balanced as the input.
    """
    return (
        df.withColumn(SOURCE_PARTITION_COLUMN, F.spark_partition_id())
        .orderBy(*order_by, SOURCE_PARTITION_COLUMN)
        .drop(SOURCE_PARTITION_COLUMN)
    )


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns, which must be non-null.

    Uses an aggregate instead of a ranking window, so partial aggregation reduces each task's rows to
    one per key before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name != key and name not in order_by
    ]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*order_by, *other_columns)).alias("first"))
        .select(key, "first.*")
    )


def with_running_totals(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running totals per key, up to and including the current row. Null keys form their own group.

    A window partitioned by the key would sort a hot key in one task. Instead, rows are range-partitioned
    by ``key`` and ``order_by`` into slices of roughly equal size, so a hot key spans many. Totals are
    computed within each slice, then offset by the key's total from earlier slices. The slices are
    materialized first, because range bounds are sampled and both reads must see the same boundaries.
    """
    increments = {
        name: F.coalesce(increment, F.lit(0)) for name, increment in totals.items()
    }
    sliced = materialize(
        assign_range_slices(df.withColumns(increments), key, *order_by), "slices"
    )

    preceding_slices_window = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(key, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns(
            {name: F.sum(name).over(preceding_slices_window) for name in totals}
        )
        .dropna(subset=list(totals))
    )
    running_window = (
        Window.partitionBy(key, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = sliced.withColumns(
        {name: F.sum(name).over(running_window) for name in totals}
    )

    # Safe to broadcast: only a slice's first key can have an offset, so there is at most one row per shuffle partition.
    offsets = F.broadcast(offsets).alias("carried")
    joined = local_totals.alias("local").join(
        offsets,
        null_safe_join_condition("local", "carried", [key, SLICE_COLUMN]),
        "left",
    )
    return joined.select(
        *(f"local.{name}" for name in df.columns),
        *(
            (F.col(f"local.{name}") + F.coalesce(f"carried.{name}", F.lit(0))).alias(
                name
            )
            for name in totals
        ),
    )


def assign_range_slices(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size and add the partition id as ``_slice``."""
    return (
        df.withColumn(SOURCE_PARTITION_COLUMN, F.spark_partition_id())
        .repartitionByRange(*order_by, SOURCE_PARTITION_COLUMN)
        .withColumn(SLICE_COLUMN, F.spark_partition_id())
        .drop(SOURCE_PARTITION_COLUMN)
    )


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key. Safe for skewed keys."""
    return with_running_totals(df, key, order_by, {output_col: F.lit(1)}).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a global rank by ``value_col``, descending with nulls first. Ties share a rank.

    The input is read twice, so materialize it if it is expensive to compute.
    """
    value_counts = df.groupBy(F.col(value_col).alias("_value")).agg(
        F.count("*").alias("_ties"), F.lit(0).alias("_all")
    )
    cumulative_counts = with_running_totals(
        value_counts,
        "_all",
        [F.desc_nulls_first("_value")],
        {"_through": F.col("_ties")},
    )
    ranks = cumulative_counts.select(
        "_value", (F.col("_through") - F.col("_ties") + 1).cast("int").alias(output_col)
    )
    return df.join(ranks, F.col(value_col).eqNullSafe(F.col("_value"))).drop("_value")
