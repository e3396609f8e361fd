"""Dense features for toxicity scoring, computed one batch of texts at a time.

Flags are computed once per distinct token in a batch and then summed per text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pestle.llm.batches import sizes_to_offsets, segment_sums

# Common English insults and obscenities. The lexicon learned from labels covers other languages.
INSULTS = (
    *(
        "arsehole",
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "cretin",
        "disgusting",
        "dumb",
        "dumbass",
        "fuck",
    ),
    *(
        "fucking",
        "garbage",
        "idiot",
        "idiots",
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
        "morons",
    ),
    *(
        "pathetic",
        "scum",
        "shit",
        "stupid",
        "trash",
        "ugly",
        "useless",
        "vile",
        "worthless",
    ),
)
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "youre", "yours", "yourself", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "vous", "votre"),
    *("tú", "usted", "ustedes", "vosotros"),
)
# Characters substituted for letters to evade filters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
LEADING_PUNCTUATION = "\"'([{<*#¿¡«„“‘"
TRAILING_PUNCTUATION = "\"')]}>*#$%&|.,;:!?…»“”’"
# Matches a non-letter (other than an apostrophe or hyphen) next to a letter, or a letter three times in a row.
OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[^\pL\pM'’-]",
        r"[^\pL\pM'’-]\pL",
        *(letter * 3 for letter in ascii_lowercase),
    ]
)

# Words are looked up whole and by prefixes of these lengths, which match inflected forms.
STEM_LENGTHS = range(4, 10)
# Minimum log-likelihood ratio for a learned term to count as weak, fair or strong evidence.
EVIDENCE_TIERS = {"weak": 6.0, "fair": 10.0, "strong": 20.0}
NEARBY_WORDS = 5
# Bytes of text that a task tokenises at a time.
SLICE_BYTES = 4 << 20

RATE_FEATURES = (
    "insult",
    *EVIDENCE_TIERS,
    "abusive",
    "aimed",
    "hidden",
    "second_person",
    "shouted",
    "exclaimed",
    "disguised",
)
COUNT_FEATURES = ("insult", *EVIDENCE_TIERS, "abusive", "aimed")
FEATURES = (
    "words",
    *(f"{name}_rate" for name in RATE_FEATURES),
    *(f"{name}_words" for name in COUNT_FEATURES),
)


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems, each with an evidence score for how strongly it indicates toxicity."""

    terms: pa.Array
    evidence: np.ndarray

    def evidence_for(self, words: pa.Array) -> np.ndarray:
        """Return the highest evidence score among each word's terms, or 0 if none is in the lexicon."""
        padded = np.append(self.evidence, 0.0)
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in extract_terms(words)
        )
        return np.max([padded[indices] for indices in term_indices], axis=0)


class Tokens:
    """Dictionary-encoded whitespace tokens: ``codes`` index into ``distinct``, and ``offsets`` delimit each text."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.cast(pa.string()))
        )
        encoded = token_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(token_lists).to_numpy()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = sizes_to_offsets(counts)
        self.text_of = np.repeat(np.arange(len(texts), dtype=np.int32), counts)

        stripped = pc.utf8_rtrim(
            pc.utf8_ltrim(pc.utf8_lower(self.distinct), LEADING_PUNCTUATION),
            TRAILING_PUNCTUATION,
        )
        self.disguised = pc.match_substring_regex(stripped, OBFUSCATION_PATTERN)
        needs_cleanup = pc.or_(self.disguised, pc.invert(pc.utf8_is_alpha(stripped)))
        deobfuscated = pa.array(
            map(_deobfuscate, stripped.filter(needs_cleanup).to_pylist()), pa.string()
        )
        self.words = pc.replace_with_mask(stripped, needs_cleanup, deobfuscated)


def extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield one array of terms per stem length, then one of whole words; null where a word has no such term.

    A trailing space marks the end of a word, to distinguish a short word from the stem of a longer one.
    """
    terminated = pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(terminated)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(terminated, 0, length),
            None,
        )
    yield pc.if_else(pc.greater(lengths, STEM_LENGTHS[-1]), terminated, None)


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, all 0 for a text without words. Texts must be non-null."""
    tokens = Tokens(texts)

    def to_token_mask(distinct_mask: pa.Array) -> np.ndarray:
        return distinct_mask.to_numpy(zero_copy_only=False)[tokens.codes]

    evidence = lexicon.evidence_for(tokens.words)
    masks = {
        tier: (evidence >= threshold)[tokens.codes]
        for tier, threshold in EVIDENCE_TIERS.items()
    }
    masks["insult"] = to_token_mask(pc.is_in(tokens.words, pa.array(INSULTS)))
    masks["second_person"] = to_token_mask(
        pc.is_in(tokens.words, pa.array(SECOND_PERSON))
    )
    masks["shouted"] = to_token_mask(
        pc.and_(
            pc.utf8_is_upper(tokens.distinct),
            pc.greater(pc.utf8_length(tokens.words), 1),
        )
    )
    masks["exclaimed"] = to_token_mask(
        pc.or_(pc.ends_with(tokens.distinct, "!"), pc.ends_with(tokens.distinct, "?"))
    )
    masks["disguised"] = to_token_mask(tokens.disguised)
    masks["abusive"] = masks["insult"] | masks["strong"]
    masks["hidden"] = masks["abusive"] & masks["disguised"]
    masks["aimed"] = _find_nearby_tokens(
        masks["abusive"], masks["second_person"], tokens
    )

    word_counts = segment_sums(
        to_token_mask(pc.not_equal(tokens.distinct, "")), tokens.offsets
    )
    counts = {
        name: np.bincount(tokens.text_of[mask], minlength=len(texts))
        for name, mask in masks.items()
    }
    rates = (counts[name] / np.maximum(word_counts, 1) for name in RATE_FEATURES)
    return np.column_stack(
        [word_counts, *rates, *(counts[name] for name in COUNT_FEATURES)]
    ).astype(float)


def _deobfuscate(token: str) -> str:
    """Normalise an obfuscated token: '1d10t', 'i.d.i.o.t' and 'idiooot' all become 'idiot'."""
    if not any(map(str.isalpha, token)):
        return ""
    return re.sub(
        r"(.)\1{2,}+",
        r"\1",
        "".join(filter(str.isalpha, token.translate(LEETSPEAK_TABLE))),
    )


def _find_nearby_tokens(
    candidate_mask: np.ndarray, context_mask: np.ndarray, tokens: Tokens
) -> np.ndarray:
    """Return a mask of the candidate tokens within ``NEARBY_WORDS`` of a context token in the same text."""
    positions = np.flatnonzero(candidate_mask)
    context_positions = np.flatnonzero(context_mask)
    text_indices = tokens.text_of[positions]
    starts = np.maximum(positions - NEARBY_WORDS, tokens.offsets[text_indices])
    ends = np.minimum(positions + NEARBY_WORDS + 1, tokens.offsets[text_indices + 1])
    is_nearby = np.zeros_like(candidate_mask)
    is_nearby[positions] = np.searchsorted(context_positions, ends) > np.searchsorted(
        context_positions, starts
    )
    return is_nearby
