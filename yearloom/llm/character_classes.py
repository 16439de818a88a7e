"""Unicode character classes for Java regular expressions that behave the same on every JVM.

A JVM only recognizes the letters of the Unicode version it was built with, and treats newer ones as symbols. This
module takes the classes from tiktoken, whose rank files they are used with, and expands them into code point ranges.
"""

import re
from functools import cache

import numpy as np
import tiktoken

_CODE_POINTS, _POINTS_AT_ONCE = 0x110000, 0x8000
_SURROGATES = range(0xD800, 0xE000)
# Java uses a lookup table for single characters below this code point, and scans all other class members linearly.
_LOOKUP_TABLE_END = 0x100
_RANGES_PER_LEAF = 4


def expand_unicode_classes(pattern: str) -> str:
    r"""Replace each ``\p{Name}`` in a pattern with an explicit character class."""
    return re.sub(r"\\p\{\w+\}", lambda match: _build_java_class(match[0]), pattern)


def get_class_code_points(name: str) -> np.ndarray:
    """Return the sorted code points that tiktoken matches for a class. Relies on tiktoken dropping unmatched text."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    matched_chunks = []
    for start in range(0, _CODE_POINTS, _POINTS_AT_ONCE):
        points = np.arange(start, start + _POINTS_AT_ONCE, dtype="<u4")
        text = (
            points[(points < _SURROGATES.start) | (points >= _SURROGATES.stop)]
            .tobytes()
            .decode("utf-32-le")
        )
        matched_chunks.append(
            bytes(encoding.encode_ordinary(text)).decode().encode("utf-32-le")
        )
    return np.frombuffer(b"".join(matched_chunks), "<u4")


@cache
def _build_java_class(name: str) -> str:
    points = get_class_code_points(name)
    table_points = points[points < _LOOKUP_TABLE_END]
    tree_points = points[points >= _LOOKUP_TABLE_END]
    runs = np.split(tree_points, np.flatnonzero(np.diff(tree_points) > 1) + 1)
    tree = (
        _build_search_tree([(run[0], run[-1]) for run in runs])
        if len(tree_points)
        else ""
    )
    return f"[{''.join(map(_escape_code_point, table_points))}{tree}]"


def _build_search_tree(ranges: list[tuple[int, int]]) -> str:
    """Build a character class that checks the bounding range before each half, making matching a binary search."""
    if len(ranges) <= _RANGES_PER_LEAF:
        return f"[{''.join(f'{_escape_code_point(first)}-{_escape_code_point(last)}' for first, last in ranges)}]"
    mid = len(ranges) // 2
    bounding_range = (
        f"{_escape_code_point(ranges[0][0])}-{_escape_code_point(ranges[-1][1])}"
    )
    return f"[{bounding_range}&&[{_build_search_tree(ranges[:mid])}{_build_search_tree(ranges[mid:])}]]"


def _escape_code_point(point: int) -> str:
    return rf"\x{point:02x}" if point < _LOOKUP_TABLE_END else chr(point)
