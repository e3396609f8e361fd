"""Skew-resistant joins that produce the Cartesian product of each key's matches.

An order with 100 log rows in each of four states produces 100 million report rows, although no input
table has many rows for it. Adaptive query execution (AQE) cannot detect this output skew, and cannot
split the right side of a left join either. So each key's output is partitioned into a grid of cells
(Afrati and Ullman, 2010) with one axis per table. A row is assigned one coordinate on its own axis and
replicated along the others, so every combination is produced in exactly one cell. A non-skewed key's
grid is a single cell.

The grid arithmetic uses SQL strings, because Column objects would cost thousands of JVM calls per report.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.operators.frames import union_by_name
from pestle.storage import materialize

CELL_COLUMN = "_cell"
KEY_COLUMN = "_key"
MATCHED_COLUMN = "_matched"
# Element i is the difference between the ids of adjacent cells on axis i. The last element is the cell count.
STRIDES_COLUMN = "_strides"

ROWS_PER_CELL = 1000
# Cells are hash-partitioned, so each partition needs several to balance the load. More would not help.
CELLS_PER_PARTITION = 64


def fan_out(
    df: DataFrame,
    keys: Sequence[str],
    *child_dfs: DataFrame,
    lists: Mapping[str, Column] | None = None,
    rows_per_cell: int = ROWS_PER_CELL,
    store: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Left-join each child DataFrame and explode each array in ``lists``, producing every combination.

    An unmatched key or an empty array yields one row with nulls. The result has an extra ``_cell``
    column; use it as the last sort key so that a hot key stays distributed across tasks.

    Every input is read twice, and rows are assigned to cells by position. Pass DataFrames read directly
    from files, so that a retried task sees the same row order. ``store`` materializes the grids.
    """
    lists = lists or {}
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dfs = [df, *(child_df.dropna(subset=list(keys)) for child_df in child_dfs)]
    grids = store(
        _compute_grid_strides(
            dfs,
            keys,
            list(lists.values()),
            rows_per_cell,
            CELLS_PER_PARTITION * num_partitions,
        ),
        "grids",
    )

    # Set the partition count explicitly, or AQE would coalesce the partitions because their input is so small.
    df = _replicate_to_cells(df, keys, grids, axis=0).repartition(
        num_partitions, *keys, CELL_COLUMN
    )
    for axis, child_df in enumerate(dfs[1:], start=1):
        replicated = (
            _replicate_to_cells(child_df, keys, grids, axis)
            .drop(STRIDES_COLUMN)
            .withColumn(MATCHED_COLUMN, F.lit(True))
        )
        # An axis is only split if the key has matches, so drop unmatched rows there: their matches are in other cells.
        keep_condition = f"{MATCHED_COLUMN} IS NOT NULL OR {_axis_length_sql(axis)} = 1"
        df = (
            df.join(replicated, [*keys, CELL_COLUMN], "left")
            .filter(keep_condition)
            .drop(MATCHED_COLUMN)
        )
    for axis, (name, array_col) in enumerate(lists.items(), start=len(dfs)):
        coordinate = f"({CELL_COLUMN} % {_axis_stride_sql(axis + 1)}) DIV {_axis_stride_sql(axis)}"
        exploded = df.select("*", F.posexplode_outer(array_col).alias("_entry", name))
        df = exploded.filter(
            f"coalesce(_entry, 0) % {_axis_length_sql(axis)} = {coordinate}"
        ).drop("_entry")
    return df.drop(STRIDES_COLUMN)


def _compute_grid_strides(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    lists: Sequence[Column],
    rows_per_cell: int,
    max_cells: int,
) -> DataFrame:
    """Compute strides for keys that need multiple cells, splitting each axis in turn until there are enough cells."""
    key = F.struct(*keys).alias(KEY_COLUMN)
    array_sizes = [
        F.size(array_col).alias(f"_list_{index}")
        for index, array_col in enumerate(lists)
    ]
    keys_by_axis = union_by_name(
        df.select(key, F.lit(axis).alias("_axis"), *(array_sizes if axis == 0 else ()))
        for axis, df in enumerate(dfs)
    )
    sizes = [
        "count_if(_axis = 0)",
        *(f"greatest(count_if(_axis = {axis}), 1)" for axis in range(1, len(dfs))),
        *(f"greatest(max(_list_{index}), 1)" for index in range(len(lists))),
    ]
    num_combinations = F.expr(" * ".join(f"double({size})" for size in sizes))
    num_cells = F.ceil(F.least(num_combinations / rows_per_cell, F.lit(max_cells)))

    def append_stride(strides: Column, size: Column) -> Column:
        last_stride = F.element_at(strides, -1)
        return F.array_append(
            strides, last_stride * F.least(size, F.ceil(F.col("_cells") / last_stride))
        )

    return (
        keys_by_axis.groupBy(KEY_COLUMN)
        .agg(F.array(*map(F.expr, sizes)).alias("_sizes"), num_cells.alias("_cells"))
        .filter(F.col("_cells") > 1)
        .select(
            KEY_COLUMN,
            F.aggregate("_sizes", F.array(F.lit(1).cast("long")), append_stride).alias(
                STRIDES_COLUMN
            ),
        )
    )


def _replicate_to_cells(
    df: DataFrame, keys: Sequence[str], grids: DataFrame, axis: int
) -> DataFrame:
    """Assign each row a coordinate on ``axis`` and replicate it to every cell with that coordinate."""
    stride = _axis_stride_sql(axis)
    length = _axis_length_sql(axis)
    num_copies = f"coalesce(element_at({STRIDES_COLUMN}, -1), 1) DIV {length}"
    cell_id = f"_copy % {stride} + pmod(_draw, {length}) * {stride} + (_copy DIV {stride}) * {_axis_stride_sql(axis + 1)}"
    return (
        df.withColumns(
            {
                KEY_COLUMN: F.struct(*keys),
                "_draw": F.expr("xxhash64(monotonically_increasing_id())"),
            }
        )
        .join(grids, KEY_COLUMN, "left")
        .withColumn("_copy", F.expr(f"explode(sequence(0, {num_copies} - 1))"))
        .withColumn(CELL_COLUMN, F.expr(cell_id))
        .drop(KEY_COLUMN, "_draw", "_copy")
    )


def _axis_stride_sql(axis: int) -> str:
    return f"coalesce({STRIDES_COLUMN}[{axis}], 1)"


def _axis_length_sql(axis: int) -> str:
    """Return a SQL expression for the number of coordinates on an axis."""
    return f"coalesce({STRIDES_COLUMN}[{axis + 1}] DIV {STRIDES_COLUMN}[{axis}], 1)"
