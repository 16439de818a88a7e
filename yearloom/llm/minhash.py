"""Word shingling, MinHash signatures and sequential pruning of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearloom.llm.batches import (
    lengths_to_offsets,
    splitmix64_mix,
    split_words,
    hash_strings,
)

HASHES_PER_BAND = 6
HASHES_PER_BATCH = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_SHINGLES = 1 << 16
_PAIRS_PER_BATCH = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than ``width`` words
    yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Pad each text with trailing zeros so shingles don't cross into the next text.
    hashes = np.insert(
        hash_strings(words.distinct)[words.codes],
        np.repeat(words.offsets[1:], width - 1),
        0,
    )
    shingles = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + hashes[
            position : position + len(shingles)
        ]
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _sorted_distinct(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH banding and pruning with a bounded false-negative rate for pairs at the similarity threshold.

    ``least_matches[i]`` is the minimum number of matching hashes in the first i + 1 batches for a pair to pass pruning.
    """

    threshold: Fraction
    width: int
    bands: int
    least_matches: tuple[int, ...]
    seed: int

    @classmethod
    def design(
        cls, threshold: float, miss_rate: float, width: int = 5, seed: int = 0
    ) -> "MinHashScheme":
        """Build a scheme that splits the false-negative budget ``miss_rate`` evenly between banding and pruning.

        Follows Satuluri and Parthasarathy (2012). Under a uniform prior, given m matches among n hashes, the posterior
        probability that the similarity is at least t is P(Binomial(n + 1, t) <= m). A pair with similarity t has m or
        fewer matches with at most 1 / (1 - t) times that probability, which determines the pruning bound.
        """
        if not (0.6 <= threshold <= 1 and 0 < miss_rate < 1 and width > 0):
            raise ValueError(
                "the threshold must lie in [0.6, 1], the miss probability in (0, 1), the width above 0"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        n_bands = (
            math.ceil(
                math.log(miss_rate / 2) / math.log1p(-(threshold**HASHES_PER_BAND))
            )
            if threshold < 1
            else 1
        )
        n_batches = math.ceil(n_bands * HASHES_PER_BAND / HASHES_PER_BATCH)
        pruning_bound = miss_rate / 2 * (1 - threshold) / n_batches

        def compute_min_matches(n: int) -> int:
            pmf = (
                math.comb(n + 1, m)
                * exact_threshold**m
                * (1 - exact_threshold) ** (n + 1 - m)
                for m in range(n)
            )
            return sum(posterior < pruning_bound for posterior in accumulate(pmf))

        cutoffs = tuple(
            compute_min_matches(HASHES_PER_BATCH * (batch + 1))
            for batch in range(n_batches)
        )
        return cls(exact_threshold, width, n_bands, cutoffs, seed)

    @property
    def n_hashes(self) -> int:
        return HASHES_PER_BATCH * len(self.least_matches)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, with one byte per hash. All sets must be non-empty.

        Byte collisions only overestimate similarity, so they add a little work but never cause false negatives. Hash
        functions alternate between the two 32-bit halves of a shingle, and every bit of a minimum is mixed into its
        byte, so even single-shingle sets collide on a band no more often than random bytes do.
        """
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        values = splitmix64_mix(np.concatenate([np.empty(0, np.uint64), *sets]))
        min_hashes = np.full((self.n_hashes, len(sets)), 0xFFFFFFFF, np.uint32)
        for start, end in pairwise(
            [*range(0, len(values), _CACHED_SHINGLES), len(values)]
        ):
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, end)
            local_offsets = np.maximum(offsets[first:last] - start, 0)
            halves = [
                (values[start:end] >> shift).astype(np.uint32) | 1 for shift in (0, 32)
            ]
            for row, multiplier, half in zip(
                min_hashes[:, first:last], multipliers, cycle(halves)
            ):
                np.minimum(
                    row, np.minimum.reduceat(half * multiplier, local_offsets), out=row
                )
        return np.column_stack(
            [splitmix64_mix(row).astype(np.uint8) for row in min_hashes]
        )

    def share_a_band(
        self, left: np.ndarray, right: np.ndarray, n_bands: int | None = None
    ) -> np.ndarray:
        """Check row-wise whether signatures match in any band, or in any of the first ``n_bands`` if given."""
        n_bands = self.bands if n_bands is None else n_bands
        matches = (
            (left == right)[:, : n_bands * HASHES_PER_BAND]
            .view(np.uint8)
            .reshape(len(right), n_bands, HASHES_PER_BAND)
        )
        return (np.einsum("ijk->ij", matches) == HASHES_PER_BAND).any(axis=1)

    def plausible(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        band: int = 0,
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass the set-size filter and every batch of sequential pruning.

        Pairs that match in a band before ``band`` are excluded, because that earlier band handles them.
        """
        passing_pairs = [np.empty(0, np.int64)]
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            active = np.arange(start, min(start + _PAIRS_PER_BATCH, len(left)))
            left_sizes = sizes[left[active]]
            right_sizes = sizes[right[active]]
            active = active[
                self.reached(
                    np.minimum(left_sizes, right_sizes),
                    np.maximum(left_sizes, right_sizes),
                )
            ]
            matches = np.zeros(len(active), np.int64)
            for batch, min_matches in zip(
                np.hsplit(signatures, len(self.least_matches)), self.least_matches
            ):
                if not len(active):
                    break
                matches += np.einsum(
                    "ij->i",
                    (batch[left[active]] == batch[right[active]]).view(np.uint8),
                )
                active = active[matches >= min_matches]
                matches = matches[matches >= min_matches]
            passing_pairs.append(
                active[
                    ~self.share_a_band(
                        signatures[left[active]], signatures[right[active]], band
                    )
                ]
            )
        return np.concatenate(passing_pairs)

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether Jaccard similarity meets the threshold, using integer arithmetic to avoid rounding errors."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
