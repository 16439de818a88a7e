"""Merge the token end offsets of two tokenizations of the same bytes, in independent, load-balanced chunks.

The merge is a path through the grid of A tokens and B tokens, where each cell on the path is a pair of overlapping
tokens. A binary search along a diagonal finds where the path crosses it without merging the prefix (Merge Path, Odeh et
al., 2012). Chunks between evenly spaced diagonals are therefore independent and advance in lockstep as vectorized
operations, whether the input is one long text or thousands of short ones.
"""

from typing import NamedTuple

import numpy as np

from yearloom.llm.batches import lengths_to_offsets

ENDS_PER_CHUNK = 512

_SENTINEL = np.iinfo(np.int32).max


class TokenOverlaps(NamedTuple):
    """Index pairs of overlapping A and B tokens in byte order, with each pair's group id."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray

    def group_offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the group offsets into the A tokens and into the B tokens."""
        last_indices = np.flatnonzero(np.diff(self.group, append=-1))
        return np.append(0, self.a[last_indices] + 1), np.append(
            0, self.b[last_indices] + 1
        )


def merge_token_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, chunk_size: int = ENDS_PER_CHUNK
) -> TokenOverlaps:
    """Find the overlaps of two token sequences, given strictly increasing end offsets with the same final value.

    A group ends at each boundary shared by both sequences. Each chunk numbers its groups from 0, and adding the count
    of groups completed by earlier chunks makes the ids global, so a group that spans chunks gets a single id.
    """
    if not len(a_ends):
        return TokenOverlaps(*np.empty((3, 0), np.int32))
    n_ends = len(a_ends) + len(b_ends)
    a_splits, b_splits = find_diagonal_splits(
        a_ends, b_ends, np.append(np.arange(0, n_ends, chunk_size), n_ends)
    )
    a_ends = _append_sentinel(a_ends)
    b_ends = _append_sentinel(b_ends)

    a_idx = a_splits[:-1].copy()
    b_idx = b_splits[:-1].copy()
    group_counts = np.zeros(len(a_splits) - 1, np.int64)
    cells = np.empty((3, chunk_size, len(a_idx)), np.int32)
    is_valid = np.zeros((chunk_size, len(a_idx)), bool)
    steps = 0
    while (is_active := (a_idx < a_splits[1:]) | (b_idx < b_splits[1:])).any():
        cells[:, steps], is_valid[steps] = (a_idx, b_idx, group_counts), is_active
        a_end, b_end = a_ends[a_idx], b_ends[b_idx]
        a_idx += is_active & (a_end <= b_end)
        b_idx += is_active & (b_end <= a_end)
        group_counts += is_active & (a_end == b_end)
        steps += 1

    cells[2, :steps] += lengths_to_offsets(group_counts)[:-1].astype(np.int32)
    valid_mask = is_valid[:steps].T.ravel()
    return TokenOverlaps(*(field[:steps].T.ravel()[valid_mask] for field in cells))


def find_diagonal_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each diagonal d, count the A and B end offsets among the d smallest. Equal offsets are never split."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    a_ends = _append_sentinel(a_ends)
    b_ends = _append_sentinel(b_ends)
    while (is_active := low < high).any():
        middle = (low + high) // 2
        in_prefix = is_active & (a_ends[middle] <= b_ends[diagonals - middle - 1])
        low = np.where(in_prefix, middle + 1, low)
        high = np.where(in_prefix, high, middle)
    b_counts = diagonals - low
    return low, b_counts + ((low > 0) & (a_ends[low - 1] == b_ends[b_counts]))


def _append_sentinel(ends: np.ndarray) -> np.ndarray:
    return np.concatenate([ends, [_SENTINEL]], dtype=np.int32)
