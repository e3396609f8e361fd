"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word window is fingerprinted by its minimum k-gram hash. Adjacent windows usually select the same
k-gram, which keeps the fingerprint count low, and identical windows always do, so no match is missed.
Training and benchmark fingerprints are joined to find candidates. Each candidate is then expanded
into its windows, which are compared exactly, so hash collisions cannot affect the result.

The benchmark can be arbitrarily large. Only a bounded-size bitmap filter is broadcast, which lets the
corpus scan drop non-matching fingerprints before the join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pestle.llm.arrays import covered_length, merge_spans, span
from pestle.llm.rows import document_key, pack_rows, unpack_rows, text_or_empty
from pestle.operators.joins import having_match, summarise
from pestle.storage import Scratch, materialize

# Lower-cases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes count as word characters.
NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FILTER_BITS_PER_FINGERPRINT = 1024
# 32 MiB. A denser bitmap lets more false positives reach the join but does not change the result.
MAX_FILTER_BITS = 1 << 28

# A fingerprint and the text segment, beginning at word ``start``, whose ``width``-word windows selected it.
SEGMENT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "start": pa.int32(),
        "words": pa.binary(),
    }
)
SEGMENTS_DDL = "array<struct<fingerprint: long, width: int, start: int, words: binary>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_spans`` (word offsets), ``n_hit`` and sorted ``item_ids`` for each row.

    ``benchmark`` has columns ``item_id`` and ``text``. A word is a hit if it is part of ``window_words``
    consecutive words that also appear in an item; shorter items must match in full. Punctuation and
    ASCII case are ignored. Null and empty texts in either input have no words, and an empty benchmark
    matches nothing. Item ids are deduplicated; items with a null id still match but are not listed.
    Documents with null or duplicate ids are evaluated on their own text, and duplicate rows are preserved.
    """
    scanned, matches = _find_benchmark_matches(docs, benchmark, window_words)
    hit_span = F.when(
        F.col("start").isNotNull(),
        span(F.col("start"), F.col("start") + F.col("width")),
    )
    item_ids = F.sort_array(F.collect_set("item_id"))
    per_document = summarise(
        matches,
        "key",
        F.collect_set(hit_span).alias("spans"),
        item_ids.alias("item_ids"),
    )
    result = scanned.join(per_document, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce(merge_spans(F.col("spans")), F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return result.withColumn("n_hit", covered_length(F.col("hit_spans")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` hits, unchanged and including duplicates."""
    _, matches = _find_benchmark_matches(docs, benchmark, window_words)
    # Materialize for accurate size statistics, so Spark can avoid shuffling the texts when this side is small.
    contaminated = materialize(matches.select("key").distinct(), "contaminated")
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(contaminated, "key", "left_anti")
    )


def winnow(word_hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all ``width``-word windows and the offsets of the window runs that share one."""
    grams_per_window = max(1, width // 2)
    words_per_gram = width - grams_per_window + 1
    gram_hashes = np.zeros(len(word_hashes) - words_per_gram + 1, np.uint64)
    for offset in range(words_per_gram):
        gram_hashes = (
            gram_hashes * HASH_MULTIPLIER
            + word_hashes[offset : offset + len(gram_hashes)]
        )
    min_indices = sliding_window_view(gram_hashes, grams_per_window).argmin(axis=1)
    min_indices += np.arange(len(min_indices))
    run_offsets = np.flatnonzero(np.diff(min_indices, prepend=-1, append=-1))
    return gram_hashes[min_indices[run_offsets[:-1]]].view(np.int64), run_offsets


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``n_words`` per row, and the matched positions (``start``, ``width``) and items per key."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    with Scratch(docs.sparkSession) as scratch:
        item_segments = scratch.store(
            benchmark.select(
                "item_id", F.inline(_extract_benchmark_segments(window_words))
            ),
            "item-prints",
        )
        widths, fingerprint_count = item_segments.agg(
            F.collect_set("width"), F.count("*")
        ).first()
        bitmap = _build_bitmap_filter(item_segments, fingerprint_count)
        scan = docs.select(
            document_key().alias("key"),
            _scan_documents(sorted(widths), bitmap).alias("scan"),
        )
        scanned = materialize(scan.select("key", "scan.*"), "document-prints")
        bitmap.destroy()

        candidates = having_match(
            scanned.select("key", F.inline("stretches")), item_segments, "fingerprint"
        )
        item_windows = (
            _explode_windows(item_segments).select("window", "item_id").distinct()
        )
        matched_windows = scratch.store(
            having_match(_explode_windows(candidates), item_windows, "window"),
            "shared-windows",
        )
        # Emit positions and items as separate rows to avoid their Cartesian product for each window.
        positions = matched_windows.select("key", "start", "width")
        matched_items = (
            matched_windows.select("key", "window")
            .distinct()
            .join(item_windows, "window")
            .select("key", "item_id")
        )
        matches = positions.unionByName(matched_items, allowMissingColumns=True)
        return scanned.select("key", "n_words"), materialize(matches, "occurrences")


def _explode_windows(stretches: DataFrame) -> DataFrame:
    """Explode each segment into one row per ``window``, with that window's ``start`` offset."""
    tokenised = stretches.withColumn(
        "words", F.split(F.col("words").cast("string"), " ")
    )
    shifted = tokenised.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    )
    window = F.array_join(F.slice("words", F.col("shift") + 1, F.col("width")), " ")
    windows = shifted.withColumns(
        {"window": window, "start": F.col("start") + F.col("shift")}
    )
    return windows.drop("fingerprint", "words", "shift")


def _build_bitmap_filter(item_segments: DataFrame, fingerprint_count: int) -> Broadcast:
    """Build and broadcast a bitmap of 64-bit cells with a bit set for each benchmark fingerprint."""
    num_bits = min(
        MAX_FILTER_BITS, FILTER_BITS_PER_FINGERPRINT << fingerprint_count.bit_length()
    )
    cells = (
        item_segments.groupBy(
            F.shiftright(F.col("fingerprint").bitwiseAND(num_bits - 1), 6).alias("cell")
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))")).alias("set_bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["set_bits"].to_numpy()
    return item_segments.sparkSession.sparkContext.broadcast(bitmap)


def _extract_benchmark_segments(window_words: int) -> Column:
    @F.arrow_udf(SEGMENTS_DDL)
    def extract_segments(texts: pa.Array) -> pa.Array:
        items = (text.as_py().translate(NORMALISATION_TABLE).split() for text in texts)
        segments = [
            list(_iter_segments(words, [min(window_words, len(words))]))
            for words in items
        ]
        return pa.array(segments, pa.list_(SEGMENT_TYPE))

    return extract_segments(text_or_empty().cast("binary"))


def _scan_documents(widths: Sequence[int], bitmap: Broadcast) -> Column:
    @F.arrow_udf(f"struct<n_words: long, stretches: {SEGMENTS_DDL}>")
    def scan(texts: pa.Array) -> pa.Array:
        documents = (
            text.as_py().translate(NORMALISATION_TABLE).split() for text in texts
        )
        results = [
            (len(words), list(_iter_segments(words, widths, bitmap.value)))
            for words in documents
        ]
        return pa.array(
            results,
            pa.struct({"n_words": pa.int64(), "stretches": pa.list_(SEGMENT_TYPE)}),
        )

    return scan(text_or_empty().cast("binary"))


def _iter_segments(
    words: list[bytes], widths: Sequence[int], bitmap: np.ndarray | None = None
) -> Iterator[tuple]:
    """Yield the fingerprinted segments for each window width, filtered by ``bitmap`` if provided."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    for width in widths:
        if not 0 < width <= len(words):
            continue
        fingerprints, run_offsets = winnow(hashes, width)
        selected_runs = range(len(fingerprints))
        if bitmap is not None:
            selected_runs = np.flatnonzero(
                bitmap[(fingerprints >> 6) & (len(bitmap) - 1)] >> (fingerprints & 63)
                & 1
            )
        for run in selected_runs:
            start = int(run_offsets[run])
            last_start = int(run_offsets[run + 1]) - 1
            yield int(fingerprints[run]), width, start, b" ".join(
                words[start : last_start + width]
            )
