"""Helpers for passing input rows through an operator, regardless of their column names or ids."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.functions.columns import ColumnOrName, as_column

ROW_COLUMN = "row"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a non-null composite join key from the document id and a hash of its text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in the ``row`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_rows(
    df: DataFrame, result_cols: Mapping[str, ColumnOrName] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace input columns of the same name."""
    result_cols = result_cols or {}
    names = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in names),
        *(as_column(column).alias(name) for name, column in result_cols.items()),
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``text`` and a 0/1 ``label`` for a seeded sample of at most ``max_rows`` labelled documents.

    Null ids and labels are ignored. Conflicting labels for an id or a text resolve to 1. Texts are
    deduplicated so that duplicates cannot outweigh other examples or leak across folds.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") != 0).cast("int").alias("label")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    random_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**53)) / 2**53
    # Downsample first so that each task does not send its own ``max_rows`` candidates to the global limit.
    fraction = (2 * max_rows + 100) / max(labels_by_id.count(), 1)
    sampled_labels = (
        labels_by_id.filter(random_key < fraction)
        .orderBy(random_key, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
