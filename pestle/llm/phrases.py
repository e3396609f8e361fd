"""Sample a text's suffixes at content-defined positions using minimizers (Roberts et al., 2004).

Each start position selects a *cut*, its minimizer: the k-gram with the smallest hash among the next
``reach`` k-grams. A cut's *phrase* extends through the k-gram of the first cut at least a quarter of the
length threshold later, so four consecutive phrases reach the threshold. A *window* is a substring of
``min_bytes`` bytes. It belongs to the cut selected by its start position, and its *core* lies between the
first and last cuts determined solely by its own bytes. Identical windows have identical cores regardless
of position, and every core contains at least one phrase.
"""

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from pestle.llm.batches import sizes_to_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Number of start positions processed at a time, which bounds memory usage on very long texts.
BLOCK = 1 << 16


@dataclass(frozen=True)
class PhraseSplitter:
    """Splits text into content-defined phrases for finding repeats of at least ``min_bytes`` bytes."""

    min_bytes: int

    @property
    def gram(self) -> int:
        """The k-gram size in bytes."""
        return min(8, max(1, self.min_bytes // 8))

    @property
    def reach(self) -> int:
        """The number of candidate k-grams per position. Cuts are at most this far apart, and half that on average."""
        return max(1, (self.min_bytes - self.gram) // 4)

    @property
    def slack(self) -> int:
        """The maximum distance from a window's start to its cut."""
        return self.reach - 1

    @property
    def middle(self) -> int:
        """The number of bytes, starting at a cut, shared by all its windows."""
        return self.min_bytes - self.slack

    @property
    def last_chooser(self) -> int:
        """The last offset in a window whose minimizer depends only on that window's bytes."""
        return self.min_bytes - self.gram - self.reach + 1

    def parse(self, text: bytes) -> dict[str, np.ndarray]:
        """Return the ``cuts``, the first position to select each (``firsts``), ``twins`` and the suffixes to sort.

        ``twins`` indexes the duplicate cuts in this text: those with identical content from their first window
        through their fourth phrase. The first occurrence represents the rest; otherwise periodic text would
        produce one suffix per period. Each suffix has its cut's ``index``, its phrase's ``length`` and hash
        (``head``, ``tail``), and the index of the ``next`` suffix.
        """
        block_starts = range(0, len(text) - self.gram - self.reach + 2, BLOCK)
        firsts, cuts = np.concatenate(
            [self._choices(text, start) for start in block_starts], axis=1
        )
        cuts, first_indices = np.unique(cuts, return_index=True)
        firsts = firsts[first_indices]
        phrase_ends = self._following(cuts)
        phrase_hashes = self._hashes(text, cuts[: len(phrase_ends)], cuts[phrase_ends])

        representatives = np.arange(len(cuts), dtype=np.int32)
        indices = np.arange(len(phrase_ends), dtype=np.int32)
        twins = np.empty(0, np.int32)
        if len(set(phrase_hashes)) < len(phrase_hashes):
            fourth_phrase_ends = self._fourth(phrase_ends)
            seen = {}
            context_hashes = self._hashes(
                text, firsts[: len(fourth_phrase_ends)], cuts[fourth_phrase_ends]
            )
            representatives[: len(fourth_phrase_ends)] = [
                seen.setdefault(digest, index)
                for index, digest in enumerate(context_hashes)
            ]
            indices = indices[representatives[indices] == indices]
            twins = np.flatnonzero(
                np.bincount(representatives)[representatives] > 1
            ).astype(np.int32)
        head, tail = (
            np.frombuffer(b"".join(phrase_hashes), np.int64).reshape(-1, 2)[indices].T
        )
        end_indices = phrase_ends[indices]
        suffixes = {
            "index": indices,
            "length": cuts[end_indices] - cuts[indices],
            "next": representatives[end_indices],
        }
        return {
            "cuts": cuts,
            "firsts": firsts,
            "twins": twins,
            **suffixes,
            "head": head,
            "tail": tail,
        }

    def twin_spans(
        self, cuts: np.ndarray, firsts: np.ndarray, twins: np.ndarray
    ) -> np.ndarray:
        """Return the start and end offsets of the spans over which duplicate cuts match."""
        return np.array(
            [
                firsts[twins],
                cuts[self._fourth(self._following(cuts))[twins]] + self.gram,
            ]
        )

    def candidates(
        self,
        size: int,
        cuts: np.ndarray,
        firsts: np.ndarray,
        repeated_indices: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the cuts that have a window whose core contains only phrases in ``repeated_indices``."""
        is_unique = np.ones(len(cuts), np.int64)
        is_unique[repeated_indices] = 0
        unique_prefix_sums = sizes_to_offsets(is_unique)
        core_end = np.searchsorted(firsts, firsts + self.last_chooser, side="right") - 1
        core_phrase_stop = np.searchsorted(
            self._following(cuts), core_end, side="right"
        )
        return (firsts + self.min_bytes <= size) & (
            unique_prefix_sums[core_phrase_stop] == unique_prefix_sums[:-1]
        )

    def excerpt_spans(
        self, size: int, firsts: np.ndarray, cut_indices: np.ndarray
    ) -> np.ndarray:
        """Return the start and end offsets of the spans covering all windows of the given cuts."""
        return np.array(
            [
                firsts[cut_indices],
                np.minimum(firsts[cut_indices + 1] - 1 + self.min_bytes, size),
            ]
        )

    def _following(self, cuts: np.ndarray) -> np.ndarray:
        """Return the index of the cut that ends each phrase. The last few cuts have no phrase."""
        phrase_ends = np.searchsorted(
            cuts, cuts + math.ceil((self.min_bytes - self.gram) / 4)
        )
        return phrase_ends[phrase_ends < len(cuts)]

    def _fourth(self, phrase_ends: np.ndarray) -> np.ndarray:
        """Return the index of the cut that ends the fourth consecutive phrase, for each cut that has one."""
        for _ in range(2):
            phrase_ends = phrase_ends[phrase_ends[phrase_ends < len(phrase_ends)]]
        return phrase_ends

    def _hashes(
        self, text: bytes, starts: np.ndarray, end_cuts: np.ndarray
    ) -> list[bytes]:
        slices = map(slice, starts.tolist(), (end_cuts + self.gram).tolist())
        return list(map(xxh3_128_digest, map(text.__getitem__, slices)))

    def _choices(self, text: bytes, start: int) -> np.ndarray:
        """Return the positions in one block where the minimizer changes, and the cut each one selects."""
        block = text[start : start + BLOCK + self.reach + self.gram - 2]
        gram_count = len(block) - self.gram + 1
        grams = np.ndarray(gram_count, "<u8", block + bytes(8), strides=1) & np.uint64(
            (1 << 8 * self.gram) - 1
        )
        # Pack the position into the low bits so the minimum includes its offset and the leftmost wins ties.
        minimizers = (grams * HASH_MULTIPLIER) & ~LOW_32_BITS_MASK | np.arange(
            start, start + gram_count, dtype=np.uint64
        )
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        return np.array(
            [run_starts + start, minimizers[run_starts] & LOW_32_BITS_MASK], np.int32
        )
