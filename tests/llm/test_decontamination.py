"""Tests comparing winnowing-based decontamination with a brute-force n-gram search."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pestle.llm import decontamination
from pestle.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    prose,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df

BENCHMARK_ITEMS = [
    (2, prose(30, 1)),
    (10, prose(12, 1)),
    (10, prose(10, 2)),
    (None, prose(15, 3)),
    (4, "Short, ITEM!"),
    (5, "ha " * 11),
    (6, None),
    (7, "..."),
    (8, prose(90, -3)),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(text: str | None) -> tuple[int, int, tuple]:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in (
        (item_id, split_words(item))
        for item_id, item in BENCHMARK_ITEMS
        if split_words(item)
    ):
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), tuple(sorted(matched_item_ids - {None}))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)

    def sample_excerpt() -> str:
        words = rng.choice([text for _, text in BENCHMARK_ITEMS if text]).split()
        start = rng.randint(0, 3)
        return (
            rng.choice([" ", ", ", "\n"])
            .join(words[start : start + rng.randint(8, 14)])
            .replace("k", "K")
        )

    texts = [
        f"{sample_excerpt()} {prose(i % 3, 100 + i)} {sample_excerpt()}"
        for i in range(200)
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture
def items(spark):
    return make_df(spark, "item_id long, text string", *BENCHMARK_ITEMS)


def test_winnowing_selects_about_one_third_of_ngrams():
    fingerprints, runs = winnow(
        np.random.default_rng(0).integers(0, 2**64, 9009, np.uint64), 10
    )
    assert runs[-1] == 9000 and np.diff(runs).max() == 5
    assert len(fingerprints) == pytest.approx(3000, rel=0.05)


@pytest.mark.parametrize("filter_bits", [decontamination.MAX_FILTER_BITS, 64])
def test_matches_brute_force_search_regardless_of_filter_saturation(
    spark, monkeypatch, rows, items, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    result = collect_dicts(
        find_contamination(
            with_conflicting_columns(documents(spark, rows)),
            with_conflicting_columns(items),
        )
    )
    assert Counter(
        (row["doc_id"], row["n_words"], row["n_hit"], tuple(row["item_ids"]))
        for row in result
    ) == Counter((doc_id, *reference_search(text)) for doc_id, text in rows)


def test_drop_contaminated_keeps_only_clean_rows(spark, rows, items):
    result = collect_dicts(
        drop_contaminated(with_conflicting_columns(documents(spark, rows)), items)
    )
    clean_rows = [row for row in rows if not reference_search(row[1])[1]]
    assert 20 < len(clean_rows) < len(rows) - 20
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        clean_rows
    )
    assert_other_columns_unchanged(result)


def test_find_contamination_handles_empty_inputs(spark, items):
    assert collect_dicts(find_contamination(documents(spark, []), items)) == []
    (row,) = collect_dicts(
        find_contamination(documents(spark, [(1, "two words")]), items.limit(0))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (2, 0, [])
