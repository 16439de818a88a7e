"""Bit packing for fixed-width integers, least significant bit first.

Eight integers fill exactly ``bit_width`` bytes, so the n-th integer of every group of eight has the same bit offset
within its group. This lets NumPy process all of them with one vectorized shift.
"""

import numpy as np

GROUP_SIZE = 8


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id of a vocabulary."""
    if not 0 < vocabulary_size <= 1 << 31:
        raise ValueError(
            f"a vocabulary holds between 1 and 2**31 ids, not {vocabulary_size}"
        )
    return max(1, (vocabulary_size - 1).bit_length())


def packed_size(count: int, bit_width: int) -> int:
    return (count * bit_width + 7) // 8


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bit_width:
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} do not fit into {bit_width} bits"
        )
    groups = np.pad(ids, (0, -len(ids) % GROUP_SIZE)).reshape(-1, GROUP_SIZE)
    packed = np.zeros((len(groups), bit_width), np.uint8)
    for lane in range(GROUP_SIZE):
        first_byte, shift = divmod(lane * bit_width, 8)
        lane_bytes = (
            (groups[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        )
        for byte in range(packed_size(1, shift + bit_width)):
            packed[:, first_byte + byte] |= lane_bytes[:, byte]
    return packed.ravel()[: packed_size(len(ids), bit_width)].tobytes()


def unpack(packed: bytes, count: int, bit_width: int) -> np.ndarray:
    ids = np.empty((-(-count // GROUP_SIZE), GROUP_SIZE), np.int32)
    padded = packed + bytes(bit_width + 8)
    for lane in range(GROUP_SIZE):
        first_byte, shift = divmod(lane * bit_width, 8)
        windows = np.ndarray(len(ids), "<u8", padded, first_byte, (bit_width,))
        ids[:, lane] = (windows >> shift) & ((1 << bit_width) - 1)
    return ids.ravel()[:count]
