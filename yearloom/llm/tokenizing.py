"""Text tokenization inside Spark tasks using the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from yearloom.llm.batches import (
    extend_vocabulary,
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    expand_codes,
    split_words,
)

_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 512
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return str(Path(folder) / file_name)


class TextEncoder:
    """Encode texts as token ids and append ``end_id`` to each. Special token strings are treated as ordinary text.

    The tokenizer is loaded on the driver and broadcast, so executors do not need access to its file.

    Set ``by_word`` if the tokenizer always splits on whitespace and discards it. The token ids are unchanged, but each
    Python worker caches encoded words to avoid encoding them again. Only the first 64 MB are cached.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
    ):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = max(end_id, *tokenizer.get_vocab().values()) + 1
        self._end_id, self._by_word = end_id, by_word
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        # Workers reuse their copy of a broadcast value across tasks, so this dict serves as a per-worker cache.
        self._memory = spark.sparkContext.broadcast({})

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        self._tokenizer.value.encode_special_tokens = True
        if self._by_word:
            words = split_words(texts)
            ids = expand_codes(words.offsets, words.codes, self._recall(words.distinct))
        else:
            ids = self._encode(texts)
        offsets = get_list_offsets(ids)
        terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], self._end_id)
        return to_list_array(offsets + np.arange(len(offsets)), terminated_ids)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only those missing from this worker's cache."""
        cached_words, cached_ids = self._memory.value.get(
            "words", (words[:0], pa.array([], _TOKEN_IDS_TYPE))
        )
        new_words, indices = extend_vocabulary(cached_words, words)
        starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new_words[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        cached_words = pa.concat_arrays([cached_words, new_words])
        cached_ids = pa.concat_arrays([cached_ids, *new_ids])
        if cached_words.nbytes + cached_ids.nbytes < _CACHE_BYTES:
            self._memory.value["words"] = cached_words, cached_ids
        return cached_ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one text to reduce tokenizer overhead, then split the token ids by word offset."""
        text = " ".join(words.to_numpy(zero_copy_only=False))
        encoding = self._tokenizer.value.encode(text, add_special_tokens=False)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return to_list_array(offsets, np.array(encoding.ids, np.int32))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.value.encode_batch_fast(
            strings, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
