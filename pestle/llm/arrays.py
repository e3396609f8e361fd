"""Array expressions for the words, regex matches and spans of a text. All run in O(n log n) time or better.

A span is a struct with zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decoding strips one leading byte order mark (BOM). Prepending this one preserves a BOM in the text itself.
UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element in lambdas that reference it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return the array of indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes, doubling the stride on each pass."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(array: Column) -> Column:
        passes = index_range(F.length(F.bin(F.size(array))))
        return F.aggregate(
            F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def find_all_spans(text: Column, pattern: str) -> Column:
    """Return :func:`find_all` matches as code point spans with a ``value`` field. The pattern must not match ''."""

    def to_spans(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: span(end - F.length(value), end, value=value),
        )

    return let(find_all(text, pattern), to_spans)


def span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        *(field.alias(name) for name, field in fields.items())
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]

        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index) > F.get(ends, index - 1), F.lit(True)
            )

        merged_starts = F.filter(starts, lambda _, index: has_gap_before(index))
        merged_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: span(start, end)
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def covered_length(disjoint_spans: Column) -> Column:
    """Return the total length of the disjoint spans."""
    return total(
        F.transform(
            disjoint_spans, lambda text_span: text_span["end"] - text_span["start"]
        )
    )


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` is a substring clamped to the text's bounds.

    ``substring`` scans a UTF-8 string from the start on every call, which takes quadratic time for many
    spans. A fixed-width UTF-32 copy allows constant-time random access.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            start = F.greatest(start, F.lit(0))
            byte_slice = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(UTF32_BOM), byte_slice), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replacement_fn(span, width)``. Spans must be sorted by start and may overlap.

    The widths of overlapping spans sum to the length of their union.
    """

    def assemble(slicer: Callable[[Column, Column], Column], ends: Column) -> Column:
        def render(text_span: Column, index: Column) -> Column:
            width = ends[index + 1] - F.greatest(text_span["start"], ends[index])
            return F.concat(
                slicer(ends[index], text_span["start"]),
                replacement_fn(text_span, width),
            )

        return F.concat(
            F.array_join(F.transform(spans, render), ""),
            slicer(F.element_at(ends, -1), F.length(text)),
        )

    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    return with_text_slicer(
        text, lambda slicer: let(sorted_ends, lambda ends: assemble(slicer, ends))
    )
