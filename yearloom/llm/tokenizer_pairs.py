"""Tokenizers whose tokens map back to the exact input bytes, and paired encoding with two such tokenizers.

Each tokenizer is loaded on the driver and broadcast, so executors do not need access to its file. Texts are encoded
with a prefix space, which SentencePiece adds automatically, and special token strings are treated as ordinary text.
"""

import os
from dataclasses import dataclass
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from yearloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    reduce_lists,
    iter_chunk_ranges,
    expand_codes,
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PARTS_PER_TEXT, _BYTES_PER_CALL = 32, 1 << 16
_SPACE = ord(" ")
# True for bytes that cannot start a UTF-8 whitespace character.
_IS_VISIBLE_BYTE = ~np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class ByteMappedTokenizer(Protocol):
    spellings: Broadcast
    """An Arrow array of token bytes, indexed by token id."""

    def encode(self, prefixed_texts: list[str]) -> pa.ListArray:
        """Return the token ids of texts that already include the prefix space."""


class ByteLevelTokenizer:
    """A byte-level ``tokenizers`` tokenizer, whose vocabulary represents each byte as a printable character."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        fallback_codepoints = count(256)
        codepoints = [
            (
                byte
                if chr(byte).isprintable() and byte != _SPACE
                else next(fallback_codepoints)
            )
            for byte in range(256)
        ]
        byte_decoder = {codepoint: byte for byte, codepoint in enumerate(codepoints)}
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        )
        token_bytes = pa.array(
            token.translate(byte_decoder).encode("latin-1", "ignore")
            for token in tokens
        )
        self.spellings, self._tokenizer = map(
            spark.sparkContext.broadcast, (token_bytes, tokenizer)
        )

    def encode(self, prefixed_texts: list[str]) -> pa.ListArray:
        # Each task has one core, but by default the library starts a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.value.encode_special_tokens = True
        encodings = self._tokenizer.value.encode_batch_fast(
            prefixed_texts, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


class SentencePieceTokenizer:
    """A SentencePiece model that adds its own prefix space and uses U+2581 for spaces and ``<0xHH>`` for raw bytes."""

    def __init__(self, spark: SparkSession, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        token_bytes = pa.array(
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
        )
        self.spellings, self._model = map(
            spark.sparkContext.broadcast, (token_bytes, model)
        )

    def encode(self, prefixed_texts: list[str]) -> pa.ListArray:
        return pa.array(
            self._model.value.encode(
                [text[1:] for text in prefixed_texts], num_threads=1
            ),
            _TOKEN_IDS_TYPE,
        )


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers to be compared on the same texts.

    Set ``by_word`` if both always split at a single space before a visible character, as the usual pre-tokenizer
    patterns and SentencePiece do. The token ids are unchanged, but each distinct word is encoded once per batch.
    """

    a: ByteMappedTokenizer
    b: ByteMappedTokenizer
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Encode each text with both tokenizers. Texts that are empty or fail to round-trip in either get no ids."""
        offsets, segments = self._parts(texts)
        segments = segments.dictionary_encode()
        codes = segments.indices.to_numpy()
        (a_ids, a_lossless), (b_ids, b_lossless) = (
            self._part_ids(tokenizer, segments.dictionary)
            for tokenizer in (self.a, self.b)
        )
        is_lossless = reduce_lists(
            np.logical_and, offsets, (a_lossless & b_lossless)[codes]
        )
        lengths = np.diff(offsets)
        offsets = lengths_to_offsets(lengths * is_lossless)
        codes = codes[np.repeat(is_lossless, lengths)]
        return expand_codes(offsets, codes, a_ids), expand_codes(offsets, codes, b_ids)

    def ends(
        self, a_ids: pa.ListArray, b_ids: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's end byte offset in the concatenated texts, for both tokenizers."""
        return _token_end_offsets(self.a, a_ids), _token_end_offsets(self.b, b_ids)

    def _parts(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split texts into independently encodable, space-prefixed segments. Return per-text offsets and segments."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        text_starts, raw = flatten_bytes(prefixed_texts)
        is_boundary = self._safe_cuts(raw)
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary)
        return np.searchsorted(starts, text_starts), to_binary_array(starts, raw)

    def _safe_cuts(self, raw: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, 0 to ``len(raw)`` inclusive, where splitting changes no token ids."""
        is_boundary = np.zeros(len(raw) + 1, bool)
        if self.by_word:
            spaces = np.flatnonzero(raw[:-1] == _SPACE)
            is_boundary[spaces] = (raw[spaces - 1] != _SPACE) & _IS_VISIBLE_BYTE[
                raw[spaces + 1]
            ]
        return is_boundary

    def _part_ids(
        self, tokenizer: ByteMappedTokenizer, segments: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each segment's token ids and whether it round-trips. Segments that do not round-trip get no ids.

        To reduce the libraries' per-text overhead, segments are concatenated wherever they can be safely split again.
        """
        starts, raw = flatten_bytes(segments)
        is_text_start = ~self._safe_cuts(raw)[starts]
        is_text_start[::_PARTS_PER_TEXT] = True
        while True:
            ids, text_lossless = _encode_and_validate(
                tokenizer, to_binary_array(starts[is_text_start], raw)
            )
            segment_lossless = np.repeat(
                text_lossless, np.diff(np.flatnonzero(is_text_start))
            )
            if (segment_lossless | is_text_start[:-1]).all():
                break
            is_text_start[:-1] |= ~segment_lossless
        ids = ids.filter(text_lossless)
        offsets = np.searchsorted(
            _token_end_offsets(tokenizer, ids),
            lengths_to_offsets(np.diff(starts) * segment_lossless),
            "right",
        )
        return to_list_array(offsets, ids.flatten()), segment_lossless


def _encode_and_validate(
    tokenizer: ByteMappedTokenizer, texts: pa.Array
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's token ids and whether they decode to the original bytes."""
    strings = texts.cast(pa.string()).to_pylist()
    chunk_ranges = iter_chunk_ranges(flatten_bytes(texts)[0], _BYTES_PER_CALL)
    ids = pa.chunked_array(
        [tokenizer.encode(strings[start:end]) for start, end in chunk_ranges],
        _TOKEN_IDS_TYPE,
    ).combine_chunks()
    token_starts, raw = flatten_bytes(tokenizer.spellings.value.take(ids.flatten()))
    return ids, pc.equal(
        to_binary_array(token_starts[get_list_offsets(ids)], raw), texts
    ).to_numpy(zero_copy_only=False)


def _token_end_offsets(tokenizer: ByteMappedTokenizer, ids: pa.ListArray) -> np.ndarray:
    return np.cumsum(
        pc.binary_length(tokenizer.spellings.value).take(ids.flatten()).to_numpy(),
        dtype=np.int32,
    )
