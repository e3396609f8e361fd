"""Tests for source budget allocation (capped water-filling) and document sampling."""

from collections import Counter

import pytest

from pestle.llm.mixing import (
    build_cyclic_weights,
    allocate_source_budgets,
    mix_sources,
    plan_mix,
)
from tests.llm.support import (
    assert_other_columns_unchanged,
    make_edge_case_rows,
    prose,
    collect_dicts,
    with_conflicting_columns,
)
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    ("budget_share", "targets"),
    [
        # Targets start at 250 each. Capping 'a' raises the others to 323, which exceeds the cap for 'b' too.
        (1.0, {"a": 30, "b": 270, "c": 350, "d": 350, "unweighted": 0}),
        (5.0, {"a": 30, "b": 270, "c": 900, "d": 1500, "unweighted": 0}),
        (0.1, {"a": 25, "b": 25, "c": 25, "d": 25, "unweighted": 0}),
    ],
)
def test_redistributes_excess_budget_until_no_source_exceeds_cap(
    spark, budget_share, targets
):
    sources = (
        ("a", 10, 1.0),
        ("b", 90, 1.0),
        ("c", 300, 1.0),
        ("d", 500, 1.0),
        ("unweighted", 100, 0.0),
    )
    budgets = allocate_source_budgets(
        make_df(spark, "source string, source_size long, weight double", *sources),
        budget_share,
        3,
    )
    assert dict(budgets.select("source", "target").collect()) == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = make_df(
        spark, "source string", ("b",), (None,), ("é",), ("B",), ("b",), ("a",)
    )
    assert dict(build_cyclic_weights(docs, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    sources = ["hot"] * 6 + ["b", "b", None, "c"]
    rows = [
        (doc_id, prose(1 + doc_id % 20, doc_id), sources[doc_id % 10])
        for doc_id in range(1000)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, *rows, (1000, None, "wordless"))
    weights = make_df(
        spark,
        "source string, weight int",
        ("hot", 1),
        ("b", 1),
        ("b", 1),
        (None, 5),
        ("wordless", 9),
    )
    plan = collect_dicts(plan_mix(docs, weights))
    assert sum(
        {row["source"]: row["target"] for row in plan}.values()
    ) == pytest.approx(10_500)
    for source, expected_copies in {
        "hot": {0, 1},
        "b": {1, 2},
        None: {3},
        "c": {0},
        "wordless": {0},
    }.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert {row["copies"] for row in source_rows} == expected_copies
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - source_rows[0]["target"]
            )
            <= 10
        )

    mixed = collect_dicts(mix_sources(docs.repartition(7), weights))
    assert Counter(row["doc_id"] for row in mixed) == Counter(
        {row["doc_id"]: row["copies"] for row in plan}
    )


def test_plan_mix_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, *((*row, None) for row in make_edge_case_rows())
        )
    )
    plan = collect_dicts(plan_mix(docs, build_cyclic_weights(docs, [1])))
    assert Counter(
        (row["doc_id"], row["text"], row["size"], row["copies"]) for row in plan
    ) == Counter(
        (doc_id, text, len((text or "").encode().split()), 1)
        for doc_id, text in make_edge_case_rows()
    )
    assert_other_columns_unchanged(plan, "size", "copies")


def test_plan_mix_handles_empty_input(spark):
    docs = make_df(spark, DOCUMENTS_SCHEMA)
    assert collect_dicts(plan_mix(docs, build_cyclic_weights(docs, [1]))) == []
