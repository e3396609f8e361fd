"""Filtering text by quality: two fixed rules, followed by a decision list learned from labelled documents."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.llm.arrays import WORD_PATTERN, find_all, let, index_range, total
from pestle.llm.decision_list import Rule, first_match, learn_rules
from pestle.llm.rows import sample_labelled_docs, pack_rows, unpack_rows, text_or_empty

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# What the learned rules may test, as a statistic divided by another.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    seed: int = 0,
) -> list[Rule]:
    """Rules that reject bad documents, from ``labels`` with ``doc_id`` and ``quality`` (1 good, 0 bad).

    They are fitted on a seeded sample of at most ``max_examples`` labelled documents, less those that
    the fixed rules reject anyway; see :func:`~pestle.llm.rows.labelled_sample` for null and repeated
    labels. Only the statistics of that sample are collected. Too few bad examples give no rules.
    """
    examples = _with_statistics(
        sample_labelled_docs(docs, labels, "quality", max_examples, seed)
    )
    features = _build_features(F.col("statistics"))
    rows = (
        examples.filter(~_fails_base_rules(F.col("statistics")))
        .select("label", *features.values())
        .collect()
    )
    label, *columns = (
        np.array(sorted(map(tuple, rows)), float).reshape(-1, len(features) + 1).T
    )
    return learn_rules(
        dict(zip(features, columns, strict=True)),
        label == 0,
        min_precision=min_precision,
        seed=seed,
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the fields of :func:`text_statistics`, ``base_failed``, ``failed_rule`` and ``kept``, without a shuffle.

    A text fails the base if it has under 10 words or over 20% of them lie in repeated windows.
    ``failed_rule`` is the text of the first learned rule that holds, and ``kept`` means that neither
    applies. Null and empty texts have all statistics 0 and fail the base. Each row is judged on its
    own, so ids and repeats do not matter.
    """
    measured = _with_statistics(pack_rows(docs, text=text_or_empty()))
    statistics = F.col("statistics")
    failed_rule = first_match(rules, _build_features(statistics))
    verdicts = {
        "base_failed": _fails_base_rules(statistics),
        "failed_rule": failed_rule,
        "kept": ~_fails_base_rules(statistics) & failed_rule.isNull(),
    }
    counts = {
        name: statistics[name] for name in measured.schema["statistics"].dataType.names
    }
    return unpack_rows(measured, counts | verdicts)


def text_statistics(text: Column) -> Column:
    """A struct of counts over a never-null text.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_lines`` counts the lines with
    a word, and ``n_dup_lines`` those of them that equal an earlier one. ``n_repeat_words`` counts the
    words in any 5-word window that occurs more than once. ``n_symbols``, ``n_capitals`` and
    ``n_digits`` count characters.
    """

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.struct(
            find_all(text, WORD_PATTERN).alias("words"), lines_with_words.alias("lines")
        ),
        counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows so that equal ones meet, and measure what those cover.

    If not even the windows' hashes repeat, as in most texts, the sort is spared.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def sortable(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, index: Column) -> Column:
            return one["words"].isin(
                F.get(ordered, index - 1)["words"], F.get(ordered, index + 1)["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        to_next = F.transform(
            starts,
            lambda at, index: F.least(
                F.get(starts, index + 1) - at, F.lit(REPEAT_WINDOW)
            ),
        )
        return total(to_next)

    all_starts = index_range(F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(all_starts, lambda at: F.xxhash64(*window(at)))
    windows = F.transform(all_starts, sortable)
    all_differ = F.size(F.array_distinct(hashes)) == F.size(all_starts)
    return F.when(all_differ, 0).otherwise(
        let(let(F.sort_array(windows), repeated_starts), covered)
    )


def _with_statistics(rows: DataFrame) -> DataFrame:
    """A generator computes them once, where a projection would be copied into every later filter."""
    return rows.withColumn(
        "statistics", F.explode(F.array(text_statistics(F.col("text"))))
    )


def _build_features(statistics: Column) -> dict[str, Column]:
    ratios = {
        name: statistics[part] / F.greatest(statistics[per], F.lit(1))
        for name, (part, per) in RATIOS.items()
    }
    return ratios | {"n_words": statistics["n_words"]}


def _fails_base_rules(statistics: Column) -> Column:
    words = statistics["n_words"]
    return (words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * words
    )
