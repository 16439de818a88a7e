"""Byte-level byte-pair encoding (BPE) and decoding as Spark expressions over a literal vocabulary.

During merging, each token of a word is represented by one character whose code point is ``_SYMBOL_OFFSET`` plus the
token id. All these symbols are four bytes long, so an adjacent pair is a fixed-width byte slice, and ``replace``
applies a merge across the whole word, from left to right.

Each merge scans the whole word, so long words are merged in windows. This is exact because a token sequence is the
encoding of its bytes if and only if every adjacent pair in it is the encoding of that pair's bytes. So when one
encoding starts with a token of another, the two can be spliced at that token.
"""

import base64
import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    sequence,
    startswith,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType

from yearloom.llm.batches import (
    dictionary_encode,
    extend_vocabulary,
    to_list_array,
    get_list_offsets,
    iter_chunk_ranges,
    expand_codes,
)
from yearloom.llm.character_classes import expand_unicode_classes
from yearloom.llm.frames import limit_batch_bytes, sanitize_text
from yearloom.operators.partitioning import spread
from yearloom.sources.schemas import build_schema
from yearloom.sources.scratch import stage, staged

# Matches runs of letters, digits or other symbols with an optional leading space, contractions, and whitespace. Java
# tries the alternatives in order, so the most common comes first.
PRETOKENIZE_PATTERN = (
    r" ?+\p{L}++|'(?:[stmd]|re|ve|ll)| ?+\p{N}++| ?+[^\s\p{L}\p{N}]++|\s+(?!\S)|\s++"
)

_SYMBOL_OFFSET = 0x10000
_SYMBOL_BYTES = 4
_RULES_PER_SLOT, _SIZES_PER_SLOT = 2, 64
# (Window size in bytes, number of preceding tokens re-merged with the window). The last window fits any word.
_MERGE_WINDOWS = ((24, 6), (256, 128), (1 << 30, 1 << 28))
_WINDOWS_PER_RUN = 256
_LONGEST_WITHOUT_WINDOWS = 96
# Prefixes that mark a rank map lookup as a hit or a miss. Hits sort first.
_RULE, _NO_RULE = ":", "~"
_WORDS_PER_FOLD = 1 << 20
_WORDS_UNFOLDED_AT_ONCE = 1 << 16
_MOST_KNOWN_WORDS = 1 << 20
_LONGEST_KNOWN_WORD = 32


class BytePairCodec:
    """Builds Spark expressions for a vocabulary that maps each byte and merged token to a rank, which is also its id.

    Every multi-byte token must be a merge of two lower-ranked tokens, as it is in any trained vocabulary.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PRETOKENIZE_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = expand_unicode_classes(pattern)
        self._slots = len(ranks) // _RULES_PER_SLOT

    @classmethod
    def from_file(
        cls, path: str, pattern: str = PRETOKENIZE_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_text(encoding="ascii").splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, text: Column) -> Column:
        """Pre-tokenize a text into words. Merges never cross word boundaries."""
        return regexp_extract_all(text, lit(f"(?U){self._pattern}"), 0)

    def encode_word(self, word: Column) -> Column:
        """Encode a word's bytes as token ids. Long words are merged in the smallest windows that can all be spliced."""

        def encode(rank_map: Column) -> Column:
            def try_window(acc: Column, window: Column) -> Column:
                return coalesce(
                    acc, self._merged_in_windows(rank_map, word, window[0], window[1])
                )

            short_word_case = when(
                length(word) <= _LONGEST_WITHOUT_WINDOWS,
                self._merged(rank_map, word, _symbols_to_ids),
            )
            windows = lit([*map(list, _MERGE_WINDOWS)])
            return short_word_case.otherwise(
                aggregate(
                    windows, lit(None).cast("binary"), try_window, _symbols_to_ids
                )
            )

        # Bind the literal to a lambda argument so it appears in the plan once and is shared by both branches.
        return transform(array(self._rank_map), encode)[0]

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. A null array returns null; a null or unknown id raises an error."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        tokens = _bytes_array_literal(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1))
        ).cast("array<string>")
        unknown_id_error = raise_error("an id is not in the vocabulary")
        return array_join(
            transform(ids, lambda rank: coalesce(get(tokens, rank), unknown_id_error)),
            "",
        ).cast("binary")

    def _merged_in_windows(
        self,
        rank_map: Column,
        word: Column,
        window_bytes: Column,
        overlap_tokens: Column,
    ) -> Column:
        """Merge a word window by window. Return null if any window changes the first token of its overlap.

        Windows are processed in runs that see only the trailing tokens, to avoid copying the prefix for each window.
        """
        run_bytes = window_bytes.cast("long") * _WINDOWS_PER_RUN
        last_byte = greatest(length(word) - 1, lit(0))

        def split_overlap(pieces: Column) -> tuple[Column, Column]:
            prefix_length = greatest(
                length(pieces) - _SYMBOL_BYTES * overlap_tokens, lit(0)
            )
            return substring(pieces, 1, prefix_length), substr(
                pieces, prefix_length + 1
            )

        def add_window(pieces: Column, start: Column) -> Column:
            prefix, overlap = split_overlap(pieces)

            def splice(remerged: Column) -> Column:
                return when(
                    startswith(remerged, substring(overlap, 1, _SYMBOL_BYTES)),
                    concat(prefix, remerged),
                )

            def merge_window(overlap_bytes: Column) -> Column:
                return self._merged(
                    rank_map,
                    substring(
                        word, start - overlap_bytes + 1, overlap_bytes + window_bytes
                    ),
                    splice,
                )

            return aggregate(
                _symbols_to_ids(overlap),
                lit(0),
                lambda acc, rank: acc + self._size(rank),
                merge_window,
            )

        def add_run(pieces: Column, start: Column) -> Column:
            prefix, overlap = split_overlap(pieces)
            window_starts = sequence(
                start, least(start + run_bytes - 1, last_byte), window_bytes
            )
            return concat(prefix, aggregate(window_starts, overlap, add_window))

        return aggregate(sequence(lit(0), last_byte, run_bytes), lit(b""), add_run)

    def _merged(
        self, rank_map: Column, raw_bytes: Column, finish: Callable[[Column], Column]
    ) -> Column:
        """Repeatedly apply the lowest-ranked merge to the bytes until none applies, then call ``finish``."""
        byte_symbols = "".join(self._symbol(bytes([byte])) for byte in range(256))
        symbols = translate(
            F.decode(raw_bytes, "ISO-8859-1"),
            "".join(map(chr, range(256))),
            byte_symbols,
        )

        def build_state(pieces: Column, previous_size: Column) -> Column:
            return struct(
                pieces.cast("binary").alias("pieces"),
                previous_size.alias("previous_size"),
            )

        def merge_step(state: Column, _: Column) -> Column:
            size = length(state["pieces"])
            next_state = build_state(
                self._merge_lowest(rank_map, state["pieces"]), size
            )
            return when(
                (size < state["previous_size"]) & (size > _SYMBOL_BYTES), next_state
            ).otherwise(state)

        initial_state = build_state(symbols, _SYMBOL_BYTES * length(raw_bytes) + 1)
        steps = array_repeat(lit(0), length(raw_bytes) - 1)
        return aggregate(
            steps, initial_state, merge_step, lambda state: finish(state["pieces"])
        )

    def _size(self, rank: Column) -> Column:
        """Look up a token's byte length in a literal that stores each length as one character's code point."""
        sizes_by_rank = {rank: len(token) for token, rank in self._ranks.items()}
        sizes = "".join(
            chr(sizes_by_rank.get(token_id, 0))
            for token_id in range(max(sizes_by_rank) + 1)
        )
        slots = _bytes_array_literal(
            "".join(slot).encode() for slot in batched(sizes, _SIZES_PER_SLOT)
        )
        slot = slots[floor(rank / _SIZES_PER_SLOT)].cast("string")
        return F.ascii(substring(slot, rank % _SIZES_PER_SLOT + 1, 1))

    def _merge_lowest(self, rank_map: Column, pieces: Column) -> Column:
        """Look up every adjacent pair and apply the lowest-ranked merge rule, if any."""
        starts = sequence(
            lit(1), length(pieces) - 2 * _SYMBOL_BYTES + 1, lit(_SYMBOL_BYTES)
        )
        pairs = transform(
            starts, lambda start: substring(pieces, start, 2 * _SYMBOL_BYTES)
        )
        symbols = pieces.cast("string")

        def apply_rule(rule: Column) -> Column:
            merged, left, right = (
                substring(rule, position, 1) for position in (2, 4, 6)
            )
            return when(
                rule.startswith(_RULE), replace(symbols, concat(left, right), merged)
            ).otherwise(symbols)

        def select_lowest_rule(acc: Column, pair: Column) -> Column:
            return least(acc, self._rule(rank_map, pair))

        return aggregate(pairs, lit(_NO_RULE), select_lowest_rule, apply_rule)

    def _rule(self, rank_map: Column, pair: Column) -> Column:
        """Return the text after a pair in its rank map slot, or the whole slot if the pair is not found."""
        slot = rank_map[crc32(pair) % self._slots]
        return call_function(
            "substring_index", slot.cast("string"), pair.cast("string"), lit(-1)
        )

    @cached_property
    def _rank_map(self) -> Column:
        """A literal hash table that maps each pair of symbols to its merge rule.

        Spark's native map type needs a linear scan per lookup and is printed in full with every plan. Here each slot
        holds the bytes of a few pairs, each followed by its rule ``:merged:left:right:``, which sorts by rank.
        """
        slots = [_NO_RULE] * self._slots
        for token in self._ranks:
            if len(token) > 1:
                left, right = map(self._symbol, self._halves(token))
                slot = zlib.crc32((left + right).encode()) % self._slots
                slots[slot] += _RULE.join(
                    [left + right, self._symbol(token), left, right, ""]
                )
        return _bytes_array_literal(slot.encode() for slot in slots)

    def _halves(self, token: bytes) -> list[bytes]:
        """Recover the pair that merges into ``token`` by applying lower-ranked merges to its bytes."""
        rank = self._ranks[token]
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                self._ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            if min(pair_ranks) >= rank:
                raise ValueError(f"no merges lead to the piece {token!r}")
            index = pair_ranks.index(min(pair_ranks))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def _symbol(self, token: bytes) -> str:
        return chr(_SYMBOL_OFFSET + self._ranks[token])


def encode_documents(
    documents_df: DataFrame,
    codec: BytePairCodec,
    *,
    preview_documents: int = 20_000,
    stage_folds: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text in full and return ``id_column`` and ``ids``. The documents are not shuffled.

    Merging is the expensive step, so it runs on deduplicated words. Up to a million short words from a sample of about
    ``preview_documents`` documents are encoded first and broadcast as a cache, which saves work without affecting the
    result. Each chunk of documents is then dictionary-encoded into a one-row block with its distinct uncached words.
    Spark encodes those words, and the documents are reassembled from their words' token ids.

    Building and expanding the blocks each use a Python worker. For memory-constrained executors, ``stage_folds`` runs
    them sequentially on one worker, staging the blocks in a scratch table about the size of the compressed texts.

    A null or empty text yields no ids. Each input row produces one output row, even if its id is null or duplicated.
    Special token strings are treated as ordinary text. Texts and words of any length are encoded without truncation,
    in linear time. Other columns are not read, and empty input returns no rows.
    """
    limit_batch_bytes(documents_df.sparkSession)
    texts_df = documents_df.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    )
    words_df = texts_df.select("id", codec.split(sanitize_text("text")).alias("words"))
    word_cache = documents_df.sparkSession.sparkContext.broadcast(
        _build_word_cache(texts_df, codec, preview_documents)
    )
    id_type = words_df.schema["id"].dataType
    block_schema = build_schema(
        id=ArrayType(id_type),
        offsets=BinaryType(),
        codes=BinaryType(),
        words=ArrayType(StringType()),
    )
    blocks_df = words_df.mapInArrow(
        partial(_dictionary_encode_batches, word_cache), block_schema
    )
    encoded_df = blocks_df.withColumn(
        "words", transform("words", lambda word: codec.encode_word(word.cast("binary")))
    )
    if stage_folds:
        encoded_df = stage(encoded_df, large_rows=True)
    output_schema = build_schema(id=id_type, ids=ArrayType(IntegerType()))
    return encoded_df.mapInArrow(
        partial(_expand_batches, word_cache), output_schema
    ).toDF(id_column, "ids")


def _build_word_cache(
    texts_df: DataFrame, codec: BytePairCodec, sample_size: int
) -> list[bytes]:
    """Return the distinct short words of a document sample and their token ids, as compressed Arrow streams."""
    sample_df = texts_df.sample(
        min(sample_size / max(texts_df.count(), 1), 1.0), seed=0
    )
    words_df = sample_df.select(
        explode(codec.split(sanitize_text("text"))).alias("word")
    )
    short_words_df = (
        words_df.filter(octet_length("word") <= _LONGEST_KNOWN_WORD)
        .distinct()
        .limit(_MOST_KNOWN_WORDS)
    )
    # Spark prints a plan again after each shuffle, so keep shuffles out of the plan that contains the rank map.
    with staged(texts_df.sparkSession, spread(short_words_df, ["word"])) as distinct_df:
        encoded_df = distinct_df.withColumn(
            "ids", codec.encode_word(col("word").cast("binary"))
        )
        return [
            row.stream
            for row in encoded_df.mapInArrow(
                _serialize_batches, "stream binary"
            ).collect()
        ]


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write(batch)
        yield pa.record_batch({"stream": [sink.getvalue().to_pybytes()]})


def _read_cached_column(
    streams: Broadcast, column: str, data_type: pa.DataType
) -> pa.Array:
    chunks = (
        pa.ipc.open_stream(stream).read_next_batch()[column].cast(data_type)
        for stream in streams.value
    )
    values = pa.chunked_array(chunks, data_type).combine_chunks()
    pa.default_memory_pool().release_unused()
    return values


def _dictionary_encode_batches(
    known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_words = _read_cached_column(known, "word", pa.string())
    for batch in batches:
        for start, end in iter_chunk_ranges(
            get_list_offsets(batch["words"]), _WORDS_PER_FOLD
        ):
            offsets, codes, distinct_words = dictionary_encode(
                batch["words"][start:end]
            )
            new_words, word_indices = extend_vocabulary(cached_words, distinct_words)
            yield pa.record_batch(
                {
                    "id": to_list_array([0, end - start], batch["id"][start:end]),
                    "offsets": [offsets.tobytes()],
                    "codes": [word_indices[codes].tobytes()],
                    "words": to_list_array([0, len(new_words)], new_words),
                }
            )
        pa.default_memory_pool().release_unused()


def _expand_batches(
    known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_ids = _read_cached_column(known, "ids", pa.list_(pa.int32()))
    for batch in batches:
        for row in batch.to_struct_array():
            yield from _expand_block(row, cached_ids)
            pa.default_memory_pool().release_unused()


def _expand_block(
    block: pa.StructScalar, cached_ids: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    offsets = np.frombuffer(block["offsets"].as_buffer(), np.int64)
    codes = np.frombuffer(block["codes"].as_buffer(), np.int32)
    ids_by_code = pa.concat_arrays(
        [cached_ids, block["words"].values.cast(cached_ids.type)]
    )
    for start, end in iter_chunk_ranges(offsets, _WORDS_UNFOLDED_AT_ONCE):
        chunk_offsets = offsets[start : end + 1]
        ids = expand_codes(
            chunk_offsets - chunk_offsets[0],
            codes[chunk_offsets[0] : chunk_offsets[-1]],
            ids_by_code,
        )
        yield pa.record_batch({"id": block["id"].values[start:end], "ids": ids})


def _symbols_to_ids(pieces: Column) -> Column:
    symbols = array_remove(F.split(pieces.cast("string"), ""), "")
    return transform(symbols, lambda symbol: F.ascii(symbol) - _SYMBOL_OFFSET)


def _bytes_array_literal(values: Iterable[bytes | None]) -> Column:
    """Build a large binary array as a single expression that the optimizer constant-folds into a literal."""
    encoded = [
        None if value is None else base64.b64encode(value).decode() for value in values
    ]
    return from_json(lit(json.dumps(encoded)), "array<binary>")
