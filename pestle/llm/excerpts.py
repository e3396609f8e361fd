"""Find duplicate windows across excerpts without exploding to one row per window.

An excerpt holds the windows of one ``cut`` of a ``text`` (:mod:`~pestle.llm.phrases`). These windows share a
*middle*, which begins at the cut, and take their remaining bytes from its ``left`` and ``right`` context.
Identical windows always have the same ``group`` key, initially the hash of the middle.

Groups too large to compare in one pass are split as in multikey quicksort (Bentley and Sedgewick, 1997).
Each member is compared with a pivot, which resolves the windows they share. Any other window can only equal
one that first differs from the pivot at the same offset and with the same byte, so that mismatch determines
its next group key.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pestle.llm.phrases import PhraseSplitter
from pestle.operators.frames import union_by_name
from pestle.storage import Scratch

# A repeated span covers a cut's middle, plus ``before`` bytes to its left and ``after`` bytes to its right.
REPEAT_SCHEMA = pa.schema(
    {"text": pa.int64(), "cut": pa.int32(), "before": pa.int32(), "after": pa.int32()}
)


def extract_excerpt(
    content: Column, location: Column, splitter: PhraseSplitter
) -> Column:
    """Extract the excerpt at ``location``, a struct with ``start``, ``cut`` and ``end``.

    Unless ``in_doubt`` is set, the excerpt is only a reference for other excerpts to match against.
    """
    start = location["start"]
    cut = location["cut"]
    end = location["end"]
    return F.struct(
        _group_key(F.substring(content, cut + 1, splitter.middle)),
        cut.alias("cut"),
        location["in_doubt"].alias("in_doubt"),
        F.substring(content, start + 1, cut - start).alias("left"),
        F.substring(
            content, cut + splitter.middle + 1, end - cut - splitter.middle
        ).alias("right"),
    )


def find_repeated_spans(
    excerpts: DataFrame, splitter: PhraseSplitter, chunk_size: int, scratch: Scratch
) -> DataFrame:
    """Return spans (``text``, ``start``, ``end``) covering all repeated windows of the ``in_doubt`` excerpts.

    Groups are split until none has more than ``chunk_size`` members. Pivots are chosen pseudo-randomly, so the
    expected number of iterations is logarithmic in the size of the largest group.
    """
    excerpts = scratch.store(excerpts, "excerpts")
    small_groups, pivot_repeats = [], []
    while not (
        pivots := scratch.store(_select_pivots(excerpts, chunk_size), "pivots")
    ).isEmpty():
        small_groups.append(excerpts.join(pivots, "group", "left_anti"))
        matched = scratch.store(_matched(excerpts, pivots, splitter), "matched")
        pivot_repeats.append(_find_pivot_overlaps(matched, splitter.slack))
        excerpts = _split_remaining_excerpts(matched, splitter.slack)

    groups = union_by_name([*small_groups, excerpts]).groupBy("group")
    chunks = groups.agg(
        F.collect_list(F.struct("text", "cut", "in_doubt", "left", "right")).alias(
            "excerpts"
        )
    )
    chunks = chunks.select("excerpts").where(F.size("excerpts") > 1)
    chunk_repeats = chunks.mapInArrow(
        partial(_find_repeats_in_chunks, splitter.slack),
        from_arrow_schema(REPEAT_SCHEMA),
    )
    start = F.col("cut") - F.col("before")
    end = F.col("cut") + splitter.middle + F.col("after")
    return union_by_name([*pivot_repeats, chunk_repeats]).select(
        "text", start.alias("start"), end.alias("end")
    )


def _select_pivots(excerpts: DataFrame, chunk_size: int) -> DataFrame:
    """Select one pivot from each group with more than ``chunk_size`` members."""
    pivot = F.min_by(
        F.struct("text", "cut", "left", "right"), F.xxhash64("group", "text", "cut")
    )
    groups = excerpts.groupBy("group").agg(
        F.count("*").alias("members"), pivot.alias("pivot")
    )
    return groups.where(F.col("members") > chunk_size).drop("members")


def _matched(
    excerpts: DataFrame, pivots: DataFrame, splitter: PhraseSplitter
) -> DataFrame:
    """Join non-pivot members to their pivot and count the matching bytes ``before`` and ``after`` the middle."""
    strides = F.lit(
        [1 << power for power in reversed(range(splitter.reach.bit_length()))]
    )

    def count_matching_bytes(
        side: str, take_bytes: Callable[[Column, Column], Column]
    ) -> Column:
        context = F.col(side)
        pivot_context = F.col("pivot")[side]

        def extend_match(match_length: Column, stride: Column) -> Column:
            next_length = F.least(
                match_length + stride, F.length(context), F.length(pivot_context)
            )
            return F.when(
                take_bytes(context, next_length)
                == take_bytes(pivot_context, next_length),
                next_length,
            ).otherwise(match_length)

        return F.aggregate(strides, F.lit(0), extend_match)

    return (
        excerpts.join(pivots, "group")
        .where(
            (F.col("text") != F.col("pivot.text"))
            | (F.col("cut") != F.col("pivot.cut"))
        )
        .withColumns(
            {
                "before": count_matching_bytes("left", _suffix),
                "after": count_matching_bytes("right", _prefix),
            }
        )
        .withColumn("pivot", F.col("pivot").dropFields("left", "right"))
    )


def _find_pivot_overlaps(matched: DataFrame, slack: int) -> DataFrame:
    """Return the spans of the windows that a member shares with its pivot, in both texts."""
    overlaps = matched.where(F.col("before") + F.col("after") >= slack)
    pivots = overlaps.groupBy("pivot").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    return union_by_name(
        [
            overlaps.where("in_doubt").select(REPEAT_SCHEMA.names),
            pivots.select("pivot.*", "before", "after"),
        ]
    )


def _split_remaining_excerpts(matched: DataFrame, slack: int) -> DataFrame:
    """Split each member's unresolved windows into at most two excerpts.

    One holds the windows that differ from the pivot on the left, the other those that differ only on the right.
    """
    left, right, before, after = map(F.col, ("left", "right", "before", "after"))

    def build_excerpt(
        side: bytes, mismatch: Column, left_length: Column, right_length: Column
    ) -> Column:
        group = _group_key(F.concat("group", F.lit(side), mismatch))
        context = _suffix(left, left_length).alias("left"), _prefix(
            right, right_length
        ).alias("right")
        return F.when(left_length + right_length >= slack, F.struct(group, *context))

    left_excerpt = build_excerpt(
        b"<",
        _suffix(left, before + 1),
        F.length(left),
        F.least(F.length(right), slack - before - 1),
    )
    right_excerpt = build_excerpt(
        b">",
        _prefix(right, after + 1),
        F.least(before, slack - after - 1),
        F.length(right),
    )
    return matched.select(
        "text",
        "cut",
        "in_doubt",
        F.inline(F.array_compact(F.array(left_excerpt, right_excerpt))),
    )


def _find_repeats_in_chunks(
    slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repeats = [
            row
            for excerpts in batch["excerpts"]
            for row in _find_repeats_in_group(excerpts.as_py(), slack)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(repeats, pa.struct(REPEAT_SCHEMA))
        )


def _find_repeats_in_group(excerpts: list[dict], slack: int) -> Iterator[tuple]:
    """Count the windows in a complete group and yield at most one repeated span per excerpt."""
    context_counts = Counter(
        (excerpt["left"], excerpt["right"]) for excerpt in excerpts
    )
    windows = {context: _build_windows(*context, slack) for context in context_counts}
    window_counts = Counter(
        chain.from_iterable(
            windows[context] * min(count, 2)
            for context, count in context_counts.items()
        )
    )
    for excerpt in excerpts:
        excerpt_windows = windows[excerpt["left"], excerpt["right"]]
        # An excerpt's windows overlap, so the first and last repeated windows cover all those in between.
        if excerpt["in_doubt"] and (
            left_lengths := [
                window[0] for window in excerpt_windows if window_counts[window] > 1
            ]
        ):
            yield excerpt["text"], excerpt["cut"], left_lengths[
                0
            ], slack - left_lengths[-1]


def _build_windows(left: bytes, right: bytes, slack: int) -> list[tuple[int, bytes]]:
    """Return each window as (number of bytes before the middle, content excluding the middle)."""
    context = left + right
    return [
        (len(left) - offset, context[offset : offset + slack])
        for offset in range(len(context) - slack + 1)
    ]


def _group_key(content: Column) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("group")


def _prefix(content: Column, count: Column) -> Column:
    return F.substring(content, 1, count)


def _suffix(content: Column, count: Column) -> Column:
    return F.substring(content, -count, count)
