"""Check SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from pestle.llm.bk_tree import build_forest, search_forest
from pestle.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    prose,
    collect_dicts,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[list[tuple]]:
    groups = []
    for doc_id, text in rows:
        fingerprint = reference_fingerprint(text)
        matching_groups = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 4 for _, other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [(doc_id, fingerprint)])
        ]
    return groups


def least_id(group: list[tuple]) -> int | None:
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    """Build chains of texts with one word edited per step, so the first and last texts are dissimilar."""
    rng = random.Random(2)
    texts = ["One two", "one  TWO", "Ünï", "ünï"]
    for chain in range(4):
        words = prose(400, chain).split()
        for step in range(30):
            words[rng.randrange(len(words))] = f"edit{step}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 1023), min_size=1), min_size=1, max_size=4),
    st.integers(0, 4),
)
def test_search_forest_returns_exactly_the_values_within_radius(trees, radius):
    values = np.array([value << 54 for tree in trees for value in tree], np.uint64)
    sizes = np.array([len(tree) for tree in trees])
    tree_ids = np.repeat(np.arange(len(trees)), sizes)
    matches = search_forest(
        values, build_forest(values, sizes), sizes, values, sizes, radius
    )
    within_radius = (np.bitwise_count(values[:, None] ^ values) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert (
        sorted(pair for batch in matches for pair in np.transpose(batch).tolist())
        == np.argwhere(within_radius).tolist()
    )


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**6, 10**9, 10**11])
)
def test_similar_fingerprints_share_a_bucket_at_any_corpus_size(
    flipped_bits, corpus_size
):
    assert any(
        all(not mask >> bit & 1 for bit in flipped_bits)
        for mask in build_bucket_masks(corpus_size, 4)
    )


def test_groups_match_reference_when_buckets_span_multiple_trees(spark, rows):
    groups = reference_groups(rows)
    assert any(
        (left ^ right).bit_count() > 4
        for group in groups
        for _, left in group
        for _, right in group
    )
    result = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), shard_size=3
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result
    ) == Counter((*member, least_id(group)) for group in groups for member in group)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    result = collect_dicts(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter(row["doc_id"] for row in result) == Counter(
        map(least_id, reference_groups(rows))
    )
    assert_other_columns_unchanged(result)


def test_empty_input(spark):
    assert collect_dicts(find_near_duplicate_groups(documents(spark, []))) == []
