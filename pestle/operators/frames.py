"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame

from pestle.errors import SchemaError
from pestle.session import default_settings

# Without this, a cached result keeps every shuffle partition and is written as one small file per partition.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def report_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, or raise :class:`SchemaError` listing any that are missing."""
    available = set(rows.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise SchemaError(f"the report lacks {', '.join(missing)}")
    return rows.select(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in memory or on disk until the block exits. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
