"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Probing a single tree
over all fingerprints would take quadratic time, so they are bucketed by blocks of bits such that any
two within the radius share a bucket (Manku, Jain and Das Sarma, 2007). Each bucket is split into shards
of bounded size, each shard gets a BK-tree, and each tree is sent to all shards of its bucket that need
to probe it. Trees are distributed by a join, since together they contain every fingerprint.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pestle.llm.batches import batch_ranges_by_size, flatten_lists, sizes_to_offsets
from pestle.llm.bk_tree import build_forest, search_forest
from pestle.llm.rows import (
    ROW_COLUMN,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from pestle.operators.components import connected_components
from pestle.operators.joins import lookup, summarise
from pestle.storage import Scratch, materialize

SHINGLE_SEED = 42
# Bucket keys are made long enough to keep the average bucket at or below this many fingerprints.
BUCKET_SIZE = 64
MAX_KEY_BLOCKS = 4
# Batch sizes that limit memory use per task.
SHINGLES_PER_STEP = 1 << 15
FINGERPRINTS_PER_STEP = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each group is
    a connected component. ``component_id`` is the group's smallest id, or null if all its ids are null.
    ``shard_size`` is the number of fingerprints per tree and does not change the result.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words``
    words is one shingle. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    A bit set by exactly half of the shingles resolves to 0. Duplicate rows are preserved.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, shard_size
    )
    labelled = clusters.join(
        summarise(clusters, "group", F.min("first.key.doc_id").alias("component_id")),
        "group",
    )
    return fingerprints.join(labelled, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 2048,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by a content hash, and
    identical rows are deduplicated.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance, shard_size)
    keys_to_keep = clusters.groupBy("group").agg(F.min("first")["key"].alias("key"))
    # Match the stored key type exactly so that the join needs no cast and reuses the window's shuffle of the texts.
    key = document_key().cast(keys_to_keep.schema["key"].dataType)
    df = pack_rows(docs, key=key).withColumn(
        "content", F.xxhash64(F.col(ROW_COLUMN).cast("string"))
    )
    # Spark applies this window limit in every task before the shuffle, so heavily duplicated rows do not cause skew.
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("content"))
    return unpack_rows(
        df.withColumn("copy", row_num)
        .filter(F.col("copy") == 1)
        .join(keys_to_keep, "key", "left_semi")
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed integer."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def link_fingerprints(
    distinct_df: DataFrame, scratch: Scratch, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` that give the same connected components as all pairs within ``max_distance``."""
    masks = build_bucket_masks(distinct_df.count(), max_distance)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for mask in masks
        )
    )
    entries = distinct_df.select("fingerprint", F.explode(buckets).alias("bucket"))
    bucket_sizes = summarise(entries, "bucket", F.count("*").alias("size")).filter(
        F.col("size") > 1
    )
    shards = (
        entries.join(bucket_sizes, "bucket")
        .withColumn("shards", F.ceil(F.col("size") / shard_size))
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), F.col("shards")).alias("shard"),
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("values"))
    )
    trees = scratch.store(
        shards.withColumn(
            "edges", F.arrow_udf(_build_tree_edges, "array<long>")("values")
        ),
        "bk-trees",
    )

    # Distance is symmetric, so a tree is probed only by its own shard and later shards.
    probe_shard = F.explode(F.sequence("shard", F.col("shards") - 1))
    tree_shard = F.explode(F.sequence(F.lit(0), "shard"))
    tree_replicas = trees.select(
        "bucket",
        F.col("shard").alias("tree"),
        probe_shard.alias("prober"),
        "values",
        "edges",
    )
    probes = trees.select(
        "bucket",
        tree_shard.alias("tree"),
        F.col("shard").alias("prober"),
        F.col("values").alias("probes"),
    )
    searches = tree_replicas.join(probes, ["bucket", "tree", "prober"]).select(
        "values", "edges", "probes"
    )
    return searches.mapInArrow(partial(_search_trees, max_distance), "a long, b long")


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Out of ``max_distance + k`` bit blocks, at least k must be identical. A larger k gives more but smaller buckets.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")
    k = 1
    while k < MAX_KEY_BLOCKS and n_fingerprints > BUCKET_SIZE * 2 ** (
        64 * k / (max_distance + k)
    ):
        k += 1
    n_blocks = max_distance + k
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        int(np.uint64(sum(key_blocks)).astype(np.int64))
        for key_blocks in combinations(blocks, k)
    ]


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each distinct fingerprint's ``group`` and smallest key (``first``)."""
    if shingle_words < 1 or shard_size < 1:
        raise ValueError("shingle_words and shard_size must be positive")
    keyed = docs.select(
        document_key().alias("key"),
        fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(keyed, "fingerprints")
    null_ids_last = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(null_ids_last).alias("first")),
        "distinct-prints",
    )
    with Scratch(docs.sparkSession) as scratch:
        components = connected_components(
            link_fingerprints(distinct_df, scratch, max_distance, shard_size)
        )
    labelled = distinct_df.join(
        lookup(components, "fingerprint", group="component"), "fingerprint", "left"
    )
    return fingerprints, labelled.withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognise ASCII letters and whitespace.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _build_tree_edges(shards: pa.Array) -> pa.Array:
    values, sizes = flatten_lists(shards)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), build_forest(values.view(np.uint64), sizes)
    )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.add(
            pc.list_value_length(batch["values"]), pc.list_value_length(batch["probes"])
        )
        for row_range in batch_ranges_by_size(sizes.to_numpy(), FINGERPRINTS_PER_STEP):
            yield _find_spanning_links(batch[row_range], radius)


def _find_spanning_links(searches: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Merge matches into groups incrementally, and link each fingerprint to the smallest in its group."""
    values, sizes = flatten_lists(searches["values"])
    edges, _ = flatten_lists(searches["edges"])
    probes, probe_counts = flatten_lists(searches["probes"])
    fingerprints, inverse = np.unique(
        np.concatenate([values, probes]), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    matches = search_forest(
        values.view(np.uint64),
        edges,
        sizes,
        probes.view(np.uint64),
        probe_counts,
        radius,
    )
    for probe, node in matches:
        roots = _union_groups(roots, inverse[len(values) + probe], inverse[node])
    is_linked = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[is_linked], "b": fingerprints[roots[is_linked]]}
    )


def _union_groups(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of each ``left``/``right`` pair using vectorised union-find.

    On entry and in the result, ``parents`` maps each element to the smallest member of its group.
    """
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
