"""Learn a lexicon of abusive words and stems from labelled texts in any language.

Terms are first scored by how overrepresented they are in toxic texts. That alone selects hundreds of
harmless terms that happen to occur in a long or heavily duplicated toxic text. Candidates are therefore
pruned by competitive linking (Melamed, 2000): each toxic text votes for its highest-scoring term,
and only terms with multiple votes are kept.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.functions.columns import sum_or_zero
from pestle.llm.batches import batch_ranges_by_bytes
from pestle.llm.toxicity_features import (
    EVIDENCE_TIERS,
    SLICE_BYTES,
    Lexicon,
    Tokens,
    extract_terms,
)

# Within a text, a stem counts once per distinct word that starts with it, up to this cap.
MAX_OCCURRENCES_PER_TEXT = 3
# A single vote may come from a mislabelled text.
MIN_VOTES = 2


def learn_lexicons(
    examples: DataFrame, num_folds: int, toxic_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds.

    ``examples`` has a non-null ``text``, a zero-based ``fold`` and a 0/1 ``label``; ``toxic_rate`` is the fraction
    labelled 1. The top ``max_terms`` terms are candidates. If none gets enough votes, the lexicons are empty.
    """
    terms, evidence = _select_candidate_terms(
        examples, num_folds, toxic_rate, max_terms
    )
    votes = examples.filter(F.col("label") == 1).mapInArrow(
        partial(_vote_for_terms, terms, evidence), "lexicon long, term long"
    )
    is_selected = np.zeros(evidence.shape, bool)
    for lexicon_index, term_index, _ in (
        votes.groupBy("lexicon", "term")
        .count()
        .filter(F.col("count") >= MIN_VOTES)
        .collect()
    ):
        is_selected[lexicon_index, term_index] = True
    in_any_lexicon = is_selected.any(axis=0)
    return [
        Lexicon(terms.filter(in_any_lexicon), scores)
        for scores in (evidence * is_selected)[:, in_any_lexicon]
    ]


def _select_candidate_terms(
    examples: DataFrame, num_folds: int, toxic_rate: float, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the highest-scoring terms, shortest first, and their evidence matrix with one row per lexicon."""

    def evidence_excluding(fold: int) -> Column:
        toxic_count, clean_count = (
            sum_or_zero("uses", (F.col("fold") != fold) & (F.col("label") == label))
            for label in (1, 0)
        )
        return _log_likelihood_ratio(toxic_count, clean_count, toxic_rate)

    counts = examples.mapInArrow(
        _count_term_occurrences, "term string, fold long, label int, uses long"
    )
    terms = counts.groupBy("term").agg(
        F.array(*map(evidence_excluding, range(num_folds + 1))).alias("evidence")
    )
    max_evidence = F.array_max("evidence")
    candidates = (
        terms.filter(max_evidence >= min(EVIDENCE_TIERS.values()))
        .orderBy(max_evidence.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    candidates.sort(key=lambda row: (len(row.term), row.term))
    evidence = (
        np.array([row.evidence for row in candidates]).reshape(-1, num_folds + 1).T
    )
    return pa.array([row.term for row in candidates], pa.string()), evidence


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Compute the log-likelihood ratio of a term's toxic rate against the base rate over all texts.

    The result is 0 unless the term's rate is at least halfway from the base rate to 1.
    """
    rate = F.try_divide(toxic_count, toxic_count + clean_count)
    clean_llr = F.when(
        clean_count > 0, clean_count * F.log((1 - rate) / (1 - base_rate))
    ).otherwise(0.0)
    return F.when(
        rate >= (1 + base_rate) / 2, toxic_count * F.log(rate / base_rate) + clean_llr
    ).otherwise(0.0)


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for row_slice in batch_ranges_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[row_slice], Tokens(batch["text"][row_slice])


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count occurrences by term, fold and label, pre-aggregating each slice before the shuffle."""
    for examples, tokens in _tokenise_batches(batches):
        words = tokens.words.dictionary_encode()
        text_words = pa.table(
            {"text": tokens.text_of, "word": words.indices.take(tokens.codes)}
        )
        text_words = text_words.group_by(["text", "word"], use_threads=False).aggregate(
            []
        )
        for terms in extract_terms(words.dictionary):
            yield from _aggregate_term_counts(terms, text_words, examples).to_batches()


def _aggregate_term_counts(
    terms: pa.Array, text_words: pa.Table, examples: pa.RecordBatch
) -> pa.Table:
    encoded = terms.dictionary_encode()
    text_terms = pa.table(
        {
            "text": text_words["text"],
            "term": pc.take(encoded.indices, text_words["word"]),
        }
    ).drop_null()
    text_terms = text_terms.group_by(["text", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    keys = {"term": text_terms["term"]} | {
        name: pc.take(examples[name], text_terms["text"]) for name in ("fold", "label")
    }
    capped_counts = pa.table(
        keys
        | {
            "uses": pc.min_element_wise(
                text_terms["count_all"], MAX_OCCURRENCES_PER_TEXT
            )
        }
    )
    totals = capped_counts.group_by(list(keys), use_threads=False).aggregate(
        [("uses", "sum")]
    )
    return totals.set_column(
        0, "term", encoded.dictionary.take(totals["term"])
    ).rename_columns({"uses_sum": "uses"})


def _vote_for_terms(
    terms: pa.Array, evidence: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's top term index per lexicon, skipping the held-out fold. Ties go to the lowest index."""
    rankings = np.argsort(-evidence, axis=1, kind="stable")
    for examples, tokens in _tokenise_batches(batches):
        term_indices = np.array(
            [
                pc.index_in(word_terms, terms).fill_null(-1).to_numpy()
                for word_terms in extract_terms(tokens.words)
            ]
        )
        for lexicon_index, ranking in enumerate(rankings):
            word_ranks = np.append(np.argsort(ranking), len(terms))[term_indices].min(
                axis=0
            )
            best_ranks = np.full(len(examples), len(terms))
            np.minimum.at(best_ranks, tokens.text_of, word_ranks[tokens.codes])
            top_terms = ranking[
                best_ranks[
                    (best_ranks < len(terms))
                    & (examples["fold"].to_numpy() != lexicon_index)
                ]
            ]
            yield pa.record_batch(
                {"lexicon": np.full(len(top_terms), lexicon_index), "term": top_terms}
            )
