"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "ta", "vö", "zé", "shi", "po", "da", "ge")
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "count",
        "spans",
        "entities",
        "shard",
        "slot",
        "place",
        "draw",
        "origin",
        "rank",
        "cell",
    ),
    *(
        "fingerprint",
        "copy",
        "content",
        "n_tokens",
        "n_words",
        "size",
        "copies",
        "weight",
        "host",
        "verdict",
    ),
    *(
        "statistics",
        "kept",
        "digest",
        "bytes",
        "removed",
        "features",
        "probability",
        "label",
        "score",
        "a.b c",
    ),
)


def prose(num_words: int, seed: int) -> str:
    """Generate text from random words, so different seeds share no passages."""
    rng = random.Random(f"prose {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate IDs; null, empty, blank and very long texts; ties; and duplicate rows."""
    return [
        (None, prose(120, -1)),
        (None, prose(30, -2)),
        (None, None),
        (900, None),
        (901, ""),
        (902, " \t\n"),
        *[(903, prose(90, -3))] * 3,
        (904, prose(40, -4)),
        (904, prose(40, -5)),
        (905, prose(40, -5)),
        (906, "\ufeff😀 İstanbul\u00a0ΟΔΟΣ\x00 日本語。\r\n"),
        (907, prose(40_000, -6)),
        (908, "x" * 20_000),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(spark, "doc_id long, text string", *rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS``, set to the sentinel value 'mine'."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_other_columns_unchanged(rows: list[dict], *output_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except ``output_columns``, which must be overwritten."""
    assert rows
    assert all(
        (row[name] == "mine") == (name not in output_columns)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, asserting that column names are unique."""
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()
