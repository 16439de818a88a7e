"""Variable-length integer (varint) encoding for non-negative values that are mostly small.

Each byte holds seven data bits, most significant group first, and its high bit is the continuation flag. Encoded
buffers can therefore be split or concatenated at any value boundary.
"""

import numpy as np
import pyarrow as pa

from yearloom.llm.batches import to_binary_array, lengths_to_offsets

_BITS, _MORE = 7, 0x80


def pack(values: np.ndarray) -> bytes:
    return pack_lists(np.array([0, len(values)]), values)[0].as_py()


def pack_lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Varint-encode lists of non-negative integers, returning one binary value per list."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(_BITS, int(values.max(initial=0)).bit_length(), _BITS):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    raw = np.empty(starts[-1], np.uint8)
    positions = starts[1:] - 1
    raw[positions] = values.astype(np.uint8) & (_MORE - 1)
    while len(pending := np.flatnonzero(values >= _MORE)):
        values = values[pending] >> _BITS
        positions = positions[pending] - 1
        raw[positions] = values.astype(np.uint8) | _MORE
    return to_binary_array(starts[offsets], raw)


def unpack(packed: bytes | np.ndarray) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8)
    positions = np.flatnonzero(raw < _MORE)
    values = raw[positions].astype(np.int64)
    # For the first value, index -1 wraps around to the last byte, which never has its continuation bit set.
    pending = np.flatnonzero(raw[positions - 1] >= _MORE)
    positions, shift = positions[pending] - 1, _BITS
    while len(pending):
        values[pending] |= (raw[positions] - _MORE).astype(np.int64) << shift
        remaining = np.flatnonzero(raw[positions - 1] >= _MORE)
        pending = pending[remaining]
        positions = positions[remaining] - 1
        shift = shift + _BITS
    return values
