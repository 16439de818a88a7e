"""Word-level suffix trees truncated to a fixed depth.

Suffixes are the columns of a zero-padded matrix of word ids. A tree is stored as its sorted leaves and the longest
common prefix (LCP) length of each leaf with its predecessor, so the leaves under any node are contiguous.
"""

from typing import NamedTuple

import numpy as np


class SuffixTree(NamedTuple):
    """Sorted distinct suffixes (``leaves``) with their LCP lengths (``shared``) and occurrence counts (``totals``)."""

    leaves: np.ndarray
    shared: np.ndarray
    totals: np.ndarray

    @classmethod
    def build(
        cls, suffixes: np.ndarray, occurrences: np.ndarray | None = None
    ) -> "SuffixTree":
        order = _argsort_suffixes(suffixes)
        lcp_lengths = _common_prefix_lengths(suffixes, order)
        run_starts = np.flatnonzero(lcp_lengths < len(suffixes))
        weights = (
            np.ones(len(order), np.int64) if occurrences is None else occurrences[order]
        )
        return cls(
            suffixes.take(order[run_starts], axis=1),
            lcp_lengths[run_starts],
            np.add.reduceat(weights, run_starts),
        )

    def nodes(self, depth: int, min_count: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefixes of ``depth`` words that occur at least ``min_count`` times, and their counts."""
        run_starts = np.flatnonzero(self.shared < depth)
        totals = np.add.reduceat(self.totals, run_starts)
        mask = (totals >= min_count) & (self.leaves[depth - 1, run_starts] > 0)
        return self.leaves[:depth, run_starts[mask]], totals[mask]


def truncated_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return ``depth`` word ids from each start, zero-padded after the first zero. ``text`` must end in a zero."""
    suffixes = np.stack(
        [text.take(starts + offset, mode="clip") for offset in range(depth)]
    )
    for previous_words, words in zip(suffixes, suffixes[1:]):
        words *= previous_words > 0
    return suffixes


def _argsort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Argsort lexicographically by packing words into 63-bit keys, replacing values with ranks to avoid overflow."""
    keys = np.zeros(suffixes.shape[1], np.int64)
    for words in suffixes:
        if _max_bit_length(keys) + _max_bit_length(words) > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        if _max_bit_length(keys) + _max_bit_length(words) > 63:
            words = np.unique(words, return_inverse=True)[1]
        keys = keys << _max_bit_length(words) | words
    return np.argsort(keys)


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _common_prefix_lengths(suffixes: np.ndarray, order: np.ndarray) -> np.ndarray:
    lcp_lengths = np.zeros(len(order), np.uint8)
    prefix_matches = True
    for words in suffixes:
        sorted_words = words[order]
        prefix_matches = prefix_matches & (sorted_words[1:] == sorted_words[:-1])
        lcp_lengths[1:] += prefix_matches
    return lcp_lengths
