"""Sort suffixes by prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

Each suffix is a row identified by its ``text`` id and its ``index`` in that text. Its ``rank`` represents
its first ``length`` bytes, and ``next`` points to the suffix of the same text that starts after them.
Together their ranks represent a prefix about twice as long, so each iteration sorts and re-ranks those
pairs. A suffix is discarded once its rank is unique; the rest continue until they reach the length threshold.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestle.llm.batches import sizes_to_offsets
from pestle.storage import Scratch

SUFFIX_COLUMNS = ("text", "index", "length", "next")
SORT_KEY_COLUMNS = ("head", "tail")
RANKED_DDL = "text long, index int, length int, next int, rank long, tied boolean, head long, tail long"
# The partition id is stored above this many low bits, which keeps ranks globally ordered without counting rows.
RANK_BITS = 40


def find_repeated_prefixes(
    ranked: DataFrame, min_length: int, scratch: Scratch
) -> DataFrame:
    """Return the suffixes from :func:`rank_tied_suffixes` that remain tied once ``length`` reaches ``min_length``."""
    needs_extension = F.col("length") < min_length
    while not ranked.filter(needs_extension).isEmpty():
        successors = ranked.select(
            "text",
            F.col("index").alias("next"),
            F.struct("rank", "length", "next").alias("then"),
        )
        joined = ranked.join(successors, ["text", "next"], "left").filter(
            F.col("then").isNotNull() | ~needs_extension
        )
        # Keep suffixes that have reached ``min_length`` unchanged, since others may still need them as successors.
        successor = F.when(needs_extension, F.col("then"))
        rank_pairs = joined.select(
            "text",
            "index",
            (F.col("length") + F.coalesce(successor["length"], F.lit(0))).alias(
                "length"
            ),
            F.coalesce(successor["next"], "next").alias("next"),
            F.col("rank").alias("head"),
            F.coalesce(successor["rank"], F.lit(-1)).alias("tail"),
        )
        ranked = rank_tied_suffixes(rank_pairs, scratch)
    return ranked


def rank_tied_suffixes(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Sort the suffixes by ``head`` and ``tail`` and return the tied ones with their shared ``rank``.

    Range partitioning uses position as a tiebreaker, so a skewed sort key is spread across many tasks.
    Only the first and last runs of equal keys in a partition can cross its boundaries. These are collected
    to the driver, and ranks with the same sort key are merged.
    """
    ordered = (
        suffixes.select(*SUFFIX_COLUMNS, *SORT_KEY_COLUMNS)
        .repartitionByRange(*SORT_KEY_COLUMNS, "text", "index")
        .sortWithinPartitions(*SORT_KEY_COLUMNS)
    )
    ranked = scratch.store(ordered.mapInArrow(_rank_partition, RANKED_DDL), "ranks")

    ranks_by_key = defaultdict(set)
    for *sort_key, rank in (
        ranked.filter(F.col("head").isNotNull())
        .select(*SORT_KEY_COLUMNS, "rank")
        .collect()
    ):
        ranks_by_key[tuple(sort_key)].add(rank)
    merges = [
        {"rank": rank, "merged": min(ranks)}
        for ranks in ranks_by_key.values()
        if len(ranks) > 1
        for rank in ranks
    ]
    rank_mapping = pa.Table.from_pylist(
        merges, pa.schema({"rank": pa.int64(), "merged": pa.int64()})
    )
    return (
        ranked.join(
            F.broadcast(suffixes.sparkSession.createDataFrame(rank_mapping)),
            "rank",
            "left",
        )
        .filter(F.col("tied") | F.col("merged").isNotNull())
        .select(*SUFFIX_COLUMNS, F.coalesce("merged", "rank").alias("rank"))
    )


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition batch by batch, buffering each batch's last row in case it ties with the next row."""
    rank = TaskContext.get().partitionId() << RANK_BITS
    pending_row, pending_is_tied = None, False
    at_partition_start = True
    for batch in batches:
        rows = batch if pending_row is None else pa.concat_batches([pending_row, batch])
        equals_next = np.logical_and.reduce(
            [np.diff(rows[name].to_numpy()) == 0 for name in SORT_KEY_COLUMNS]
        )
        ranks = rank + sizes_to_offsets(~equals_next)
        is_tied = np.append(pending_is_tied, equals_next) | np.append(
            equals_next, False
        )
        yield _keep_tied_and_boundary_rows(
            rows[:-1],
            ranks[:-1],
            is_tied[:-1],
            (np.arange(len(equals_next)) == 0) & at_partition_start,
        )
        at_partition_start &= len(rows) == 1
        pending_row = rows[-1:]
        pending_is_tied = is_tied[-1]
        rank = ranks[-1]
    if pending_row is not None:
        yield _keep_tied_and_boundary_rows(
            pending_row, np.array([rank]), np.array([pending_is_tied]), np.array([True])
        )


def _keep_tied_and_boundary_rows(
    rows: pa.RecordBatch,
    ranks: np.ndarray,
    is_tied: np.ndarray,
    is_boundary: np.ndarray,
) -> pa.RecordBatch:
    """Keep tied rows and partition boundary rows. Only boundary rows retain their sort key."""
    suffix_columns = {name: rows[name] for name in SUFFIX_COLUMNS}
    key_columns = {
        name: pa.array(rows[name].to_numpy(), mask=~is_boundary)
        for name in SORT_KEY_COLUMNS
    }
    return pa.record_batch(
        suffix_columns | {"rank": ranks, "tied": is_tied} | key_columns
    ).filter(is_tied | is_boundary)
