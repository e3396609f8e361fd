"""Check token counts against encoding each full text directly with the tokenizer."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pestle.llm.tokens import count_tokens
from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    make_edge_case_rows,
    collect_dicts,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "▁",
    ),
    *(
        "the",
        "The",
        "don",
        "'t",
        "'",
        "s",
        "12",
        ".",
        "!!",
        "é",
        "Привет",
        "日本",
        "😀",
        "<|endoftext|>",
        "<s>",
    ),
)


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_encoding(spark, name):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12))))
        for doc_id in range(3000)
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(2)
    result = collect_dicts(
        count_tokens(docs, get_vocabulary_path(name), slice_bytes=3000, batch_bytes=200)
    )

    texts = [row["text"] or "" for row in result]
    if name.endswith(".json"):
        encodings = Tokenizer.from_file(get_vocabulary_path(name)).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encodings = SentencePieceProcessor(model_file=get_vocabulary_path(name)).encode(
            texts
        )
    assert [row["n_tokens"] for row in result] == list(map(len, encodings))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert_other_columns_unchanged(result, "n_tokens")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_has_no_tokens(spark, rows):
    result = count_tokens(
        documents(spark, rows), get_vocabulary_path("byte_bpe_50k.json")
    )
    assert [row["n_tokens"] for row in collect_dicts(result)] == [0] * len(rows)


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match="words.txt"):
        count_tokens(documents(spark, []), "words.txt")
