"""Feature extraction for the quality classifier: structural text statistics, hashed words and hashed metadata."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, col, floor, lit, log2, pmod, xxhash64

from yearloom.llm.batches import (
    EncodedWords,
    dictionary_encode,
    lengths_to_offsets,
    get_parent_indices,
    reduce_lists,
    split_words,
    hash_strings,
)
from yearloom.llm.factorisation import SparseRows

# Each pattern yields one feature: the fraction of a text's words that match it.
_WORD_TYPE_PATTERNS = {
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "no letter": r"^\PL*$",
    "digit": r"\pN",
    "symbol": r"""[^\pL\pM\pN.,;:!?'"()-]""",
    "run of signs": r"[\pP\pS]{2}",
    "sentence end": r"\pL[.!?]$",
    "clause end": r"\pL[,;:]$",
}
N_STATISTICS = len(_WORD_TYPE_PATTERNS) + 10


@dataclass(frozen=True)
class FeatureSpace:
    """Feature index layout: text statistics first, then word hash buckets, then metadata hash buckets.

    ``categories`` are categorical metadata columns, hashed by value. ``amounts`` are numeric metadata columns, binned
    by power of two before hashing. Null is treated as a distinct value.
    """

    categories: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    word_buckets: int = 1 << 14
    metadata_buckets: int = 1 << 10

    @property
    def size(self) -> int:
        return N_STATISTICS + self.word_buckets + self.metadata_buckets

    def metadata(self) -> Column:
        """Return an array column with each row's metadata feature indices."""
        values = {name: col(name).cast("string") for name in self.categories}
        values |= {name: floor(log2(name)) for name in self.amounts}
        buckets = [
            pmod(xxhash64(lit(name), value), self.metadata_buckets)
            for name, value in values.items()
        ]
        return array(
            *(N_STATISTICS + self.word_buckets + bucket for bucket in buckets)
        ).cast("array<int>")

    def rows(self, texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
        """Build a sparse feature row per text. A word bucket's value is the square root of its relative frequency."""
        words = split_words(texts)
        buckets = (
            hash_strings(pc.utf8_lower(words.distinct)) % self.word_buckets
        ).astype(np.int64)
        offsets, active_buckets, counts = _count_per_list(
            words.offsets, buckets[words.codes]
        )
        frequencies = counts / np.repeat(np.diff(words.offsets), np.diff(offsets))

        metadata_indices = metadata.flatten().to_numpy().reshape(len(texts), -1)
        fixed_indices = np.hstack(
            [np.tile(np.arange(N_STATISTICS), (len(texts), 1)), metadata_indices]
        )
        fixed_values = np.hstack(
            [_compute_text_statistics(texts, words), np.ones(metadata_indices.shape)]
        )
        insert_positions = np.repeat(offsets[:-1], fixed_indices.shape[1])
        return SparseRows(
            offsets + fixed_indices.shape[1] * np.arange(len(offsets)),
            np.insert(
                N_STATISTICS + active_buckets, insert_positions, fixed_indices.ravel()
            ).astype(np.int32),
            np.insert(
                np.sqrt(frequencies), insert_positions, fixed_values.ravel()
            ).astype(np.float32),
        )


def _compute_text_statistics(texts: pa.Array, words: EncodedWords) -> np.ndarray:
    """Compute per-text statistics: text, line and word lengths, repetition ratios and word type fractions."""
    lines = dictionary_encode(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)

    def divide_by_word_count(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(n_words, 1)

    offsets, codes, counts = _count_per_list(words.offsets, words.codes)

    def average_over_words(word_values: np.ndarray) -> np.ndarray:
        return divide_by_word_count(
            reduce_lists(np.add, offsets, word_values[codes] * counts)
        )

    next_codes = np.append(words.codes[1:], 0)[: len(words.codes)] + 1
    next_codes[words.offsets[1:][n_words > 0] - 1] = 0
    bigram_codes = (
        pa.array(words.codes.astype(np.int64) << 32 | next_codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    word_type_masks = [
        np.asarray(pc.match_substring_regex(words.distinct, pattern))
        for pattern in _WORD_TYPE_PATTERNS.values()
    ]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_lines),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            np.log1p(average_over_words(word_lengths)),
            average_over_words(word_lengths <= 3),
            1 / (1 + n_words),
            divide_by_word_count(n_words - np.diff(offsets)),
            divide_by_word_count(
                n_words - np.diff(_count_per_list(words.offsets, bigram_codes)[0])
            ),
            divide_by_word_count(
                np.maximum(reduce_lists(np.maximum, offsets, counts) - 1, 0)
            ),
            (n_lines - np.diff(_count_per_list(lines.offsets, lines.codes)[0]))
            / np.maximum(n_lines, 1),
            *map(average_over_words, word_type_masks),
        ]
    )


def _count_per_list(
    offsets: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute value counts within each list, returned as (offsets, distinct codes, counts)."""
    keys, counts = np.unique(
        get_parent_indices(offsets) << 32 | codes, return_counts=True
    )
    return (
        lengths_to_offsets(np.bincount(keys >> 32, minlength=len(offsets) - 1)),
        keys & 0xFFFFFFFF,
        counts,
    )
