"""Check substring deduplication against a brute-force count of sliding windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pestle.llm import phrases
from pestle.llm.phrases import PhraseSplitter
from pestle.llm.prefix_doubling import rank_tied_suffixes, find_repeated_prefixes
from pestle.llm.suffix_dedup import remove_repeats
from pestle.storage import Scratch
from tests.events import recorded
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    prose,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import configured, make_df

# Use multiple partitions and tiny Arrow batches so runs of equal ranks cross both partition and batch boundaries.
SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


def assert_matches_reference(
    spark, rows: list[tuple], min_bytes: int, chunk_size: int
) -> None:
    def hash_windows(text: str | None) -> list[int]:
        content = (text or "").encode()
        return [
            hash(content[start : start + min_bytes])
            for start in range(len(content) - min_bytes + 1)
        ]

    docs = with_conflicting_columns(documents(spark, rows))
    result = collect_dicts(
        remove_repeats(docs, min_bytes=min_bytes, chunk_size=chunk_size)
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert_other_columns_unchanged(result, "removed", "kept")
    counts = Counter(
        window_hash for _, text in rows for window_hash in hash_windows(text)
    )
    for row in result:
        content = np.frombuffer((row["text"] or "").encode(), np.uint8)
        removed_mask = np.zeros(len(content), bool)
        for start, window_hash in enumerate(hash_windows(row["text"])):
            if counts[window_hash] > 1:
                removed_mask[start : start + min_bytes] = True
        expected_spans = [
            match.span() for match in re.finditer(b"\x01+", removed_mask.tobytes())
        ]
        assert [
            (span["start"], span["end"]) for span in row["removed"]
        ] == expected_spans
        assert row["kept"] == content[~removed_mask].tobytes()


def test_prefix_doubling_over_single_symbols_finds_repeated_prefixes(spark):
    rng = random.Random(8)
    texts = [rng.choices([0, 0, 0, 1, 2], k=400) for _ in range(3)]
    suffixes = [
        (text_id, pos, 1, pos + 1, symbol, 0)
        for text_id, symbols in enumerate(texts)
        for pos, symbol in enumerate(symbols)
    ]
    suffixes_df = make_df(
        spark,
        "text long, index int, length int, next int, head long, tail long",
        *suffixes,
    )
    with configured(spark, SMALL_BATCH_SETTINGS), Scratch(spark) as scratch:
        ranked_df = rank_tied_suffixes(suffixes_df, scratch)
        ranks = sorted(
            {
                (row["rank"], texts[row["text"]][row["index"]])
                for row in collect_dicts(ranked_df)
            }
        )
        actual = sorted(
            (row["text"], row["index"])
            for row in collect_dicts(find_repeated_prefixes(ranked_df, 7, scratch))
        )
    assert [symbol for _, symbol in ranks] == [0, 1, 2]
    prefixes = {
        (text_id, pos): tuple(texts[text_id][pos : pos + 8])
        for text_id in range(3)
        for pos in range(393)
    }
    counts = Counter(prefixes.values())
    assert (
        actual
        == [location for location, prefix in prefixes.items() if counts[prefix] > 1]
        != []
    )


def test_phrase_boundaries_are_independent_of_block_size(monkeypatch):
    text = prose(2000, 1).encode()
    expected = PhraseSplitter(400).parse(text)
    monkeypatch.setattr(phrases, "BLOCK", 61)
    assert all(
        np.array_equal(actual, expected[name])
        for name, actual in PhraseSplitter(400).parse(text).items()
    )
    assert np.diff(expected["cuts"]).max() <= PhraseSplitter(400).reach


def test_passages_near_length_threshold_and_edge_cases(spark):
    rng = random.Random(9)
    texts = []
    for i, length in enumerate([*range(394, 408), 450, 520, 700, 1500]):
        passage = prose(400, i).encode("ascii", "ignore")[:length].decode()
        texts += [
            f"{prose(i % 4 * 9, 100 + i)}<{passage}>",
            f"{passage}]{prose(i, 200 + i)}",
        ]
    shared_text = prose(200, 50)
    for i in range(60):
        start = rng.randrange(900)
        texts.append(
            prose(20, 300 + i)
            + shared_text[start : start + rng.randint(330, 480)]
            + prose(9, 400 + i)
        )
    texts += [f"{prose(70, 51)} é {prose(70, 51)} è", "ab" * 201, "cd" * 200 + "c"]
    assert_matches_reference(
        spark, [*enumerate(texts), *make_edge_case_rows()], min_bytes=400, chunk_size=4
    )


@pytest.mark.parametrize(("alphabet", "min_bytes"), [("ab", 17), ("aaaaaab", 40)])
def test_overlapping_repeats_in_random_text(spark, alphabet, min_bytes):
    rng = random.Random(10)
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randint(0, 200))))
        for doc_id in range(150)
    ]
    assert_matches_reference(spark, rows, min_bytes, chunk_size=8)


def test_passage_frequency_above_chunk_size_does_not_shuffle_a_row_per_window(
    spark, tmp_path
):
    passage = prose(60, 60)
    rows = [
        (doc_id, f"{prose(20, 500 + doc_id)} {passage} {prose(20, 900 + doc_id)}")
        for doc_id in range(300)
    ]
    shuffle_row_counts = {}
    for chunk_size in (300, 100):
        with recorded(spark, tmp_path) as events:
            assert_matches_reference(spark, rows, min_bytes=400, chunk_size=chunk_size)
        shuffle_row_counts[chunk_size] = events.shuffled_rows()
    assert shuffle_row_counts[100] < 1.5 * shuffle_row_counts[300]


@pytest.mark.parametrize(("min_bytes", "chunk_size"), [(5, 1), (60, 1), (400, 5)])
def test_near_duplicate_passages_with_varying_start_and_end_offsets(
    spark, min_bytes, chunk_size
):
    rng = random.Random(11)
    passage = rng.choices("abc", k=min_bytes * 3 // 2)
    rows = []
    for doc_id in range(80):
        variant = list(passage)
        start = rng.randrange(min_bytes // 2)
        for pos in (
            start,
            min(start + min_bytes + rng.randint(-2, 12), len(variant) - 1),
        ):
            variant[pos] = rng.choice("abcd")
        rows.append((doc_id, "".join(variant[rng.choice([0, 0, start]) :])))
    assert_matches_reference(spark, [*rows, *[rows[0]] * 7], min_bytes, chunk_size)


def test_empty_input(spark):
    assert collect_dicts(remove_repeats(documents(spark, []))) == []
