"""Check text statistics against a pure Python reference and learned rules against held-out examples."""

import random
from collections import Counter

import numpy as np

from pestle.llm.decision_list import Condition, Rule, learn_rules
from pestle.llm.quality import evaluate_quality, learn_quality_rules
from pestle.llm.rows import sample_labelled_docs
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    prose,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str) -> dict:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_statistics_match_reference(spark):
    rng = random.Random(6)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "é#\t", " \n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for doc_id in range(400)
    ] + make_edge_case_rows()
    result = collect_dicts(
        evaluate_quality(with_conflicting_columns(documents(spark, rows)), [])
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert_other_columns_unchanged(result, "n_words", "kept")
    for row in result:
        expected = reference_statistics(row["text"] or "")
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] != row["base_failed"]


def test_learn_rules_recovers_disjunction_of_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(7)
    train, holdout = (
        {name: rng.random(3000) for name in ("a", "b", "c", "noise")} for _ in range(2)
    )

    def ground_truth(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.3) | (features["c"] > 0.9)

    rules = learn_rules(train, ground_truth(train) ^ (rng.random(3000) < 0.02))
    assert (
        np.mean(
            np.any([rule.holds(holdout) for rule in rules], axis=0)
            == ground_truth(holdout)
        )
        > 0.98
    )
    assert len(rules) <= 6


def test_single_class_labels_produce_no_rules():
    features = {"a": np.arange(9.0)}
    assert (
        learn_rules(features, np.ones(9, bool))
        == learn_rules(features, np.zeros(9, bool))
        == []
    )


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("n_words", True, 30), Condition("digit_share", False, 0.5))),
        Rule((Condition("n_words", True, 20),)),
    ]
    result = evaluate_quality(
        documents(spark, [(n_words, prose(n_words, 1)) for n_words in (20, 25, 35)]),
        rules,
    )
    assert {row["doc_id"]: row["failed_rule"] for row in collect_dicts(result)} == {
        20: None,
        25: "n_words > 20",
        35: "n_words > 30 and digit_share <= 0.5",
    }


def test_learned_rules_classify_unlabelled_documents(spark):
    # Generate two kinds of low-quality document by corrupting clean text.
    corruptions = {0: lambda text: text.replace(" ", " | "), 1: str.upper}
    rows = [
        (doc_id, corruptions.get(doc_id % 8, str)(prose(20 + doc_id % 50, doc_id)))
        for doc_id in range(400)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        *((doc_id, int(doc_id % 8 > 1)) for doc_id in range(200)),
        (None, 0),
        (300, None),
    )
    docs = documents(spark, rows)
    result = collect_dicts(
        evaluate_quality(docs, learn_quality_rules(docs, labels, max_examples=150))
    )
    assert all(row["kept"] == (row["doc_id"] % 8 > 1) for row in result)


def test_sample_is_bounded_and_deduplicated_by_text(spark):
    docs = documents(spark, [(i % 50, f"text {i % 40}") for i in range(400)])
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        *((doc_id, label) for doc_id in range(50) for label in (0, 1)),
    )
    sample = collect_dicts(sample_labelled_docs(docs, labels, "quality", 20, seed=0))
    assert 0 < len(sample) == len({row["text"] for row in sample}) <= 20
    assert {row["label"] for row in sample} == {1}


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        collect_dicts(
            evaluate_quality(
                docs, learn_quality_rules(docs, make_df(spark, LABELS_SCHEMA))
            )
        )
        == []
    )
