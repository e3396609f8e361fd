"""Exact substring deduplication: remove every long byte string repeated in the corpus (Lee et al., 2022).

Sorting one suffix per byte would shuffle dozens of times the corpus size, so this uses a sparse suffix
array. The result is still byte-exact:

1. About one suffix in 50 is sampled by content and keyed by its first phrase (:mod:`~pestle.llm.phrases`).
2. Prefix doubling (:mod:`~pestle.llm.prefix_doubling`) sorts these until each is unique or tied past the
   length threshold. Tied suffixes cover the repeats, except for their unaligned boundaries.
3. The ranks also locate candidate boundaries. Bytes are compared only there (:mod:`~pestle.llm.excerpts`).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pestle.llm.arrays import let, merge_spans, span
from pestle.llm.excerpts import extract_excerpt, find_repeated_spans
from pestle.llm.phrases import PhraseSplitter
from pestle.llm.prefix_doubling import rank_tied_suffixes, find_repeated_prefixes
from pestle.llm.rows import (
    ROW_COLUMN,
    document_key,
    pack_rows,
    unpack_rows,
    text_or_empty,
)
from pestle.operators.frames import union_by_name
from pestle.operators.joins import having_match
from pestle.session import default_settings
from pestle.storage import Scratch, materialize

JOB_SETTINGS = {
    # Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size, since both sides of an Arrow transfer retain the memory of their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

INTS = pa.list_(pa.int32())
LONGS = pa.list_(pa.int64())
FLAGS = pa.list_(pa.bool_())
SUFFIX_ARRAY_FIELDS = {
    "index": INTS,
    "length": INTS,
    "next": INTS,
    "head": LONGS,
    "tail": LONGS,
}
PARSE_RESULT_TYPE = pa.struct(
    {"cuts": INTS, "firsts": INTS, "twins": INTS} | SUFFIX_ARRAY_FIELDS
)
REPEAT_CANDIDATES_TYPE = pa.struct(
    {
        "covered": pa.struct({"start": INTS, "end": INTS}),
        "excerpts": pa.struct(
            {"start": INTS, "cut": INTS, "end": INTS, "stem": LONGS, "in_doubt": FLAGS}
        ),
    }
)


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 400, chunk_size: int = 256
) -> DataFrame:
    """Add ``removed``, the maximal repeated spans as UTF-8 byte offsets, and ``kept``, the remaining bytes in order.

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs at another position,
    in any text. All occurrences are removed, including overlapping ones. A span boundary may split a
    character, so ``kept`` is binary; use ``make_valid_utf8(string(kept))`` to convert it to text. Substrings
    are compared by their 128-bit hashes. ``chunk_size`` is the number of excerpts a task compares at once
    and does not change the result.

    Nothing is removed from null, empty or short texts. Ids do not affect the result: a duplicate row is
    treated like any other repeat, and every input row produces one output row.
    """
    if min_bytes < 2 or chunk_size < 1:
        raise ValueError("min_bytes must be at least 2 and chunk_size must be positive")
    splitter = PhraseSplitter(min_bytes)
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    texts = docs.select(
        document_key().alias("key"),
        digest.alias("digest"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    texts = texts.where(F.length("bytes") >= min_bytes)

    with default_settings(docs.sparkSession, JOB_SETTINGS), Scratch(
        docs.sparkSession
    ) as scratch:
        parsed = scratch.store(_parse_texts(texts, splitter), "phrases")
        unique_texts = scratch.store(_deduplicate_texts(parsed), "originals")
        tied = rank_tied_suffixes(_explode_suffixes(parsed), scratch).join(
            unique_texts, "text", "left_semi"
        )
        tied = scratch.store(tied, "tied-phrases")
        repeated = find_repeated_prefixes(tied, min_bytes - splitter.gram, scratch)
        candidates = scratch.replace(
            parsed,
            _find_repeat_candidates(parsed, unique_texts, tied, repeated, splitter),
            "findings",
        )

        excerpts = _extract_excerpts(
            texts, unique_texts, _explode_candidates(candidates, "excerpts"), splitter
        )
        spans = union_by_name(
            [
                _explode_candidates(candidates, "covered"),
                find_repeated_spans(excerpts, splitter, chunk_size, scratch),
            ]
        )
        text_spans = spans.groupBy("text").agg(
            F.collect_list(span(F.col("start"), F.col("end"))).alias("spans")
        )
        merged = text_spans.join(unique_texts, "text").select(
            "digest", merge_spans(F.col("spans")).alias("removed")
        )
        removed_spans = materialize(merged, "repeats")

    df = pack_rows(docs, digest=digest).join(removed_spans, "digest", "left")
    df = df.withColumn("removed", F.coalesce("removed", F.array()))
    content = F.coalesce(F.col(ROW_COLUMN)["text"], F.lit("")).cast("binary")
    return unpack_rows(
        df, {"removed": "removed", "kept": _remove_spans(content, F.col("removed"))}
    )


def _parse_texts(texts: DataFrame, splitter: PhraseSplitter) -> DataFrame:
    """Assign each text an id and replace its bytes with its phrase boundaries and suffixes."""

    @F.arrow_udf(from_arrow_type(PARSE_RESULT_TYPE))
    def parse_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [splitter.parse(content.as_py()) for content in contents], PARSE_RESULT_TYPE
        )

    parsed = texts.select(
        "key",
        "digest",
        F.length("bytes").alias("size"),
        parse_udf("bytes").alias("parse"),
    )
    return parsed.select(
        F.monotonically_increasing_id().alias("text"),
        "key",
        "digest",
        "size",
        "parse.*",
    )


def _deduplicate_texts(parsed: DataFrame) -> DataFrame:
    """Select one representative text per digest. Duplicates are dropped after the first sort and reuse its result."""
    groups = parsed.groupBy("digest").agg(
        F.min(F.struct("text", "key")).alias("one"), F.count("*").alias("copies")
    )
    return groups.select("digest", "one.*", (F.col("copies") > 1).alias("copied"))


def _explode_suffixes(parsed: DataFrame) -> DataFrame:
    return parsed.select("text", F.inline(F.arrays_zip(*SUFFIX_ARRAY_FIELDS)))


def _find_repeat_candidates(
    parsed: DataFrame,
    unique_texts: DataFrame,
    tied: DataFrame,
    repeated: DataFrame,
    splitter: PhraseSplitter,
) -> DataFrame:
    """Return confirmed repeated spans (``covered``) and candidate ``excerpts`` for each text that may have a repeat."""

    @F.arrow_udf(from_arrow_type(REPEAT_CANDIDATES_TYPE))
    def find_candidates_udf(records: pa.Array) -> pa.Array:
        return pa.array(
            [_find_candidates_in_text(record, splitter) for record in records],
            REPEAT_CANDIDATES_TYPE,
        )

    ties = tied.select("text", F.struct("index", "rank").alias("tie"))
    repeats = repeated.select("text", F.struct("index", "length").alias("repeat"))
    cols = ("tie", "repeat")
    matches = (
        union_by_name([ties, repeats])
        .groupBy("text")
        .agg(*(F.collect_list(name).alias(name) for name in cols))
    )
    return (
        parsed.select("text", "size", "cuts", "firsts", "twins")
        .join(unique_texts.select("text", "copied"), "text")
        .join(matches, "text", "left")
        .where(F.col("tie").isNotNull() | (F.size("twins") > 0))
        .withColumns({name: F.coalesce(name, F.array()) for name in cols})
        .select("text", find_candidates_udf(F.struct("*")).alias("found"))
        .select("text", "found.*")
    )


def _find_candidates_in_text(record: pa.StructScalar, splitter: PhraseSplitter) -> dict:
    """Find the confirmed repeated spans and candidate excerpts in one text.

    An excerpt covers all windows of a cut point. Its ``stem`` is the rank of the phrase at that cut point,
    so identical windows have the same stem.
    """
    size = record["size"].as_py()
    cuts, first_windows, duplicates = (
        record[name].values.to_numpy() for name in ("cuts", "firsts", "twins")
    )
    tied, ranks = (field.to_numpy() for field in record["tie"].values.flatten())
    repeated, lengths = (
        field.to_numpy() for field in record["repeat"].values.flatten()
    )

    full_span = np.array([[0], [size]], np.int32)
    prefix_spans = [cuts[repeated], cuts[repeated] + lengths + splitter.gram]
    confirmed = (
        full_span
        if record["copied"].as_py()
        else np.hstack(
            [prefix_spans, splitter.twin_spans(cuts, first_windows, duplicates)]
        )
    )
    starts, ends = np.sort(confirmed)
    after_gap = np.ones(len(starts) + 1, bool)
    after_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[after_gap[:-1]]
    ends = ends[after_gap[1:]]

    is_candidate = splitter.candidates(
        size, cuts, first_windows, np.concatenate([tied, duplicates])
    )[tied]
    excerpt_starts, excerpt_ends = splitter.excerpt_spans(
        size, first_windows, tied[is_candidate]
    )
    covered_to = np.append(0, ends)[
        np.searchsorted(starts, excerpt_starts, side="right")
    ]
    return {
        "covered": (starts, ends),
        "excerpts": (
            excerpt_starts,
            cuts[tied[is_candidate]],
            excerpt_ends,
            ranks[is_candidate],
            covered_to < excerpt_ends,
        ),
    }


def _explode_candidates(candidates: DataFrame, struct_col: str) -> DataFrame:
    """Explode ``struct_col``, a struct of parallel arrays, into one row per element."""
    fields = (
        F.col(struct_col)[name].alias(name)
        for name in candidates.schema[struct_col].dataType.names
    )
    return candidates.select("text", F.inline(F.arrays_zip(*fields)))


def _extract_excerpts(
    texts: DataFrame,
    unique_texts: DataFrame,
    locations: DataFrame,
    splitter: PhraseSplitter,
) -> DataFrame:
    """Extract every excerpt that shares a ``stem`` with an unconfirmed (``in_doubt``) excerpt."""
    requests = (
        having_match(locations, locations.where("in_doubt"), "stem")
        .groupBy("text")
        .agg(
            F.collect_list(F.struct("start", "cut", "end", "in_doubt")).alias(
                "requests"
            )
        )
        .join(unique_texts.select("text", "key"), "text")
    )

    def extract(content: Column) -> Column:
        return F.transform(
            "requests", lambda location: extract_excerpt(content, location, splitter)
        )

    return (
        texts.select("key", "bytes")
        .join(requests, "key")
        .select("text", F.inline(let(F.col("bytes"), extract)))
    )


def _slice_bytes(content: Column, start: Column, end: Column) -> Column:
    return F.substring(content, start + 1, end - start)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the disjoint ``spans`` from ``content``. Casts between binary and string preserve the bytes."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(data, start, end).cast("string"),
        )

    return F.concat_ws("", let(content, extract_gaps)).cast("binary")
