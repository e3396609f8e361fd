"""Tests for the toxicity features and model. All offensive texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pestle.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from pestle.llm.toxicity_features import FEATURES, Lexicon, build_feature_matrix
from pestle.llm.toxicity_lexicon import learn_lexicons
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    prose,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"
TEXT_SUFFIXES = {
    0: "you stupid idiot",
    1: "grobnak{} grobnakos",
    2: "we took the trash out",
}


def example(number: int) -> tuple[int, str]:
    """Build a row. Two in eight are toxic, one via an invented word; another uses a lexicon term in a benign context."""
    return (
        number,
        f"{prose(10 + number % 41, number)} {TEXT_SUFFIXES.get(number % 8, '').format(prose(1, number))}",
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 8 < 2)) for doc_id in range(480)] + [
        (None, 1),
        (3, None),
        (900, 0),
        (903, 0),
    ]
    docs = documents(spark, [*map(example, range(480)), *make_edge_case_rows()])
    return fit_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, *labels)),
        trees=8,
    )


def test_features_handle_obfuscation_and_do_not_leak_across_texts():
    texts = [
        "You 1d10t, S.T.U.P.I.D looooser!",
        "trash a b c d e f you",
        "grobnaks idiot",
        "",
        " ",
    ]
    lexicon = Lexicon(pa.array(["grob", "trash "]), np.array([25.0, 7.0]))
    obfuscated, untargeted, learned, *blank_rows = (
        dict(zip(FEATURES, row, strict=True))
        for row in build_feature_matrix(pa.array(texts), lexicon)
    )
    assert (
        obfuscated["insult_words"],
        obfuscated["aimed_words"],
        obfuscated["hidden_rate"],
    ) == (3, 3, 0.75)
    assert (
        obfuscated["shouted_rate"],
        obfuscated["exclaimed_rate"],
        obfuscated["second_person_rate"],
    ) == (0.25, 0.25, 0.25)
    assert [
        untargeted[f"{category}_words"]
        for category in ("insult", "aimed", "weak", "fair")
    ] == [1, 0, 1, 0]
    assert (
        learned["strong_words"],
        learned["abusive_words"],
        learned["aimed_words"],
    ) == (1, 2, 0)
    assert not any(value for row in blank_rows for value in row.values())


def test_lexicon_learns_shared_stem_but_not_cooccurring_words(spark):
    near_duplicates = [
        f"the quiet harbour grobnak{suffix} grobnakos" for suffix in "abcd"
    ]
    toxic_texts = [
        *near_duplicates,
        "grobnaki grobnaku",
        "mislabelled mislaid misled",
        "",
    ]
    labelled_texts = [
        *((text, 1) for text in toxic_texts),
        *((f"the {prose(20, seed)}", 0) for seed in range(63)),
    ]
    rows = [(text, i % 2, label) for i, (text, label) in enumerate(labelled_texts)]
    *_, lexicon = learn_lexicons(
        make_df(spark, "text string, fold long, label int", *rows), 2, 0.1, 1000
    )
    in_lexicon = (
        lexicon.evidence_for(
            pa.array(["grobnakissimo", "harbour", "quiet", "misled", "the"])
        )
        > 0
    )
    assert list(in_lexicon) == [True, False, False, False, False]


def test_fold_lexicon_is_learned_from_out_of_fold_texts(spark):
    rows = [
        *((f"grobnak{suffix} grobnakos", 0, 1) for suffix in "abcd"),
        ("fine", 1, 0),
    ]
    lexicons = learn_lexicons(
        make_df(spark, "text string, fold long, label int", *rows), 2, 0.1, 1000
    )
    assert [
        lexicon.evidence_for(pa.array(["grobnak"]))[0] > 0 for lexicon in lexicons
    ] == [False, True, True]


def test_drop_toxic_generalises_to_unseen_documents(spark, model):
    result = collect_dicts(
        drop_toxic(
            with_conflicting_columns(
                documents(spark, list(map(example, range(1000, 1200))))
            ),
            model,
        )
    )
    assert sorted(row["doc_id"] for row in result) == [
        doc_id for doc_id in range(1000, 1200) if doc_id % 8 >= 2
    ]
    assert_other_columns_unchanged(result)


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    result = collect_dicts(
        score_toxicity(
            with_conflicting_columns(documents(spark, make_edge_case_rows())), model
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        make_edge_case_rows()
    )
    assert all(0 <= row["score"] < 0.3 for row in result)
    assert_other_columns_unchanged(result, "score")


def test_empty_input(spark, model):
    assert collect_dicts(score_toxicity(documents(spark, []), model)) == []


def test_single_class_labels_produce_no_model_and_zero_scores(spark):
    docs = documents(spark, [example(0), example(3)])
    assert fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, (0, 1))) is None
    assert [row["score"] for row in collect_dicts(score_toxicity(docs, None))] == [0, 0]


def test_fits_with_only_two_examples(spark):
    docs = documents(spark, [example(0), (3, None)])
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, (0, 1), (3, 0)), trees=2)
    assert all(
        0 <= row["score"] <= 1 for row in collect_dicts(score_toxicity(docs, model))
    )
