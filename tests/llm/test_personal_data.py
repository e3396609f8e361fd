"""Tests for PII detection and sanitisation. All addresses, numbers and names are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pestle.llm.personal_data import find_entities, sanitise
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    collect_dicts,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_entities(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda entity: entity[1],
    )


def test_entities_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.cd",
        "x_1",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(555)",
        "010-2345",
        "10.0.0.1",
        "256",
        "007",
        "😀",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+4222222222222220"[:15],
        "00000000000001",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)]
    result = collect_dicts(
        documents(spark, list(enumerate(texts))).withColumn(
            "found", find_entities(F.col("text"))
        )
    )
    for row in result:
        assert [
            (entity["kind"], entity["start"], entity["end"]) for entity in row["found"]
        ] == reference_entities(row["text"])
    assert {entity["kind"] for row in result for entity in row["found"]} == set(
        REFERENCE_PATTERNS
    )


def test_long_inputs_avoid_stack_overflow_and_quadratic_runtime(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "7" * 400_000,
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4," * 20_000,
    ]
    entity_counts = documents(spark, list(enumerate(texts))).select(
        "doc_id", F.size(find_entities(F.col("text")))
    )
    assert dict(entity_counts.collect()) == {0: 0, 1: 0, 2: 0, 3: 1, 4: 20_000}


def test_sanitise_generalises_or_removes_identifying_terms_and_handles_edge_cases(
    spark,
):
    filler = "write to us " * 10
    expected = {
        "Quillfeather: write to q@example.org": "[WORD]: write to [EMAIL]",
        f"\ufeff😀 ZORBLAX to 10.1.2.3 {filler} zorblax farflung": f"\ufeff😀 [WORD] to [IP] {filler} [WORD] farflung",
        # No other text contains a code, so even this term's class label would identify the phone number.
        "write to x9y9 to +1 (555) 010-2345": "write to  to [PHONE]",
        "to +4222222222222 2 to 1.2.3.4@example.org": "to [PHONE] to [EMAIL][IP]",
    }
    pii_rows = [(1, text) for text in expected] + [(None, "us a@example.org")] * 2
    rows = [
        *pii_rows,
        *((100 + i, "write to us") for i in range(60)),
        *make_edge_case_rows(),
    ]
    expected["us a@example.org"] = "us [EMAIL]"

    result = collect_dicts(sanitise(with_conflicting_columns(documents(spark, rows))))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert_other_columns_unchanged(result, "spans")
    for row in result:
        assert row["sanitised_text"] == expected.get(row["text"], row["text"] or "")
        assert bool(row["spans"]) == (row["text"] in expected)


def test_sanitise_respects_threshold_and_custom_generalisation(spark):
    # The entity appears in 2 of 16 texts. Disclosure is 1 - 1/3 for 'insulin' and 1 - 2/3 for 'tea'.
    texts = (
        ["insulin tea a@example.org"] * 2
        + ["insulin"] * 2
        + ["tea"] * 6
        + ["aspirin"] * 6
    )
    result = sanitise(
        documents(spark, list(enumerate(texts))),
        max_disclosure=0.6,
        min_support=2,
        generalise=lambda term: F.when(term.isin("insulin", "aspirin"), "medicine"),
    )
    assert {row["sanitised_text"] for row in collect_dicts(result)} == {
        "medicine tea [EMAIL]",
        "insulin",
        "tea",
        "aspirin",
    }


def test_empty_input(spark):
    assert collect_dicts(sanitise(documents(spark, []))) == []
