"""Vectorized helpers for processing Arrow batches within a task.

Variable-length lists are stored as a flat array plus offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of several texts: ``codes`` index into the ``distinct`` words."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with about ``chunk_bytes`` of ``text``, to bound memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_chunk_ranges(lengths_to_offsets(sizes), chunk_bytes):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Return ranges of consecutive lists totaling about ``chunk_size`` values. A longer list is never split."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode(pc.ascii_split_whitespace(texts))


def dictionary_encode(string_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode lists of strings, dropping empty strings."""
    values = string_lists.flatten()
    offsets = get_list_offsets(string_lists)
    non_empty = pc.not_equal(values, "")
    if non_empty.false_count:
        values = values.filter(non_empty)
        offsets -= np.searchsorted(
            pc.indices_nonzero(pc.invert(non_empty)).to_numpy(), offsets
        )
    encoded = values.dictionary_encode()
    return EncodedWords(offsets, encoded.indices.to_numpy(), encoded.dictionary)


def recode_by_frequency(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Renumber codes so frequent ones are small and pack well. Return the new codes and the new-to-old mapping."""
    order = np.argsort(-np.bincount(codes))
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return ranks[codes], order


def extend_vocabulary(
    vocabulary: pa.Array, distinct_words: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the words missing from ``vocabulary``, and the index of every input word once those are appended."""
    indices = np.full(len(distinct_words), -1, np.int32)
    matches = pc.index_in(vocabulary, distinct_words).fill_null(-1).to_numpy()
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    new_words = distinct_words.filter(indices < 0)
    indices[indices < 0] = len(vocabulary) + np.arange(len(new_words))
    return new_words, indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across machines."""
    raw_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices. The sort is stable.

    NumPy's sort is several times faster than argsort, so the indices are packed into the low bits of the hashes. The
    few hashes that differ only in those bits are reordered in a second pass.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    indices = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[indices]
    if (sorted_hashes[1:] >= sorted_hashes[:-1]).all():
        return sorted_hashes, indices
    corrected_order = np.argsort(sorted_hashes, kind="stable")
    return sorted_hashes[corrected_order], indices[corrected_order]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of Arrow lists into their flattened values."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Return a zero-copy binary view of each numeric list."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string or binary array, which must not contain nulls."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_lists(
    operation: np.ufunc, offsets: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Reduce each list along the first axis of ``values``. Empty lists reduce to zero."""
    non_empty = np.diff(offsets) > 0
    reduced = operation.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros((len(non_empty), *values.shape[1:]), reduced.dtype)
    result[non_empty] = reduced
    return result


def expand_codes(
    offsets: np.ndarray, codes: np.ndarray, dictionary: pa.ListArray
) -> pa.ListArray:
    """Replace each code in each list with all values of ``dictionary[code]``."""
    expanded = dictionary.take(codes)
    return to_list_array(get_list_offsets(expanded)[offsets], expanded.flatten())
