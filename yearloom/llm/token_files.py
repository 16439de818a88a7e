"""Binary files of token ids, bit-packed to the minimum width that the vocabulary allows.

A folder contains ``tokens-N.bin`` files and a Parquet ``manifest``. The manifest is written last and records each
file's name, counts and ``start`` offset in the global token stream. File layout, with little-endian int64 tables:

1. byte-aligned blocks of packed token ids, each containing whole documents,
2. the byte offset of each block, followed by the end offset of the last block,
3. the index of each block's first document, followed by the document count,
4. the token offset of each document, followed by the token count,
5. the id of each document,
6. a footer: bit width, block count, document count and an eight-byte magic number.

Tasks access the folder through PyArrow filesystems, so it can be on a shared mount, HDFS or an object store.
"""

import struct
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from yearloom.llm.batches import (
    get_list_offsets,
    lengths_to_offsets,
    iter_chunk_ranges,
    iter_text_chunks,
)
from yearloom.llm.bit_packing import (
    GROUP_SIZE,
    get_bit_width,
    pack,
    packed_size,
    unpack,
)
from yearloom.llm.frames import sanitize_text
from yearloom.llm.tokenizing import TextEncoder
from yearloom.operators.partitioning import spread
from yearloom.sources.files import Location
from yearloom.sources.scratch import staged

_MAGIC = b"PACKIDS1"
_FOOTER_FORMAT = "<qqq8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)
_NULL_ID = -(1 << 63)
_ENCODE_BATCH_BYTES = 8 << 20


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    encoder: TextEncoder,
    *,
    block_ids: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, write their token ids ordered by ``id_column``, and return the manifest.

    ``folder`` must be new or empty. Each task attempt writes one range of documents to its own temporary file and
    renames it on completion, so retries are safe. A block holds about ``block_ids`` tokens, or one longer document.

    Null or empty text produces only the end token. Rows with duplicate ids are all written, ordered by text. Null ids
    sort first, are stored as the minimum int64, and are read back as null. Other columns are ignored, and empty input
    produces no token files.
    """
    spark = documents_df.sparkSession
    bit_width = get_bit_width(encoder.vocabulary_size)
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = _resolve_uri(location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task_context = TaskContext.get()
        file_name = f"tokens-{task_context.partitionId():08d}.bin"
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        temp_path = f"{path}/_{file_name}.{task_context.taskAttemptId()}"
        chunks = iter_text_chunks(chain([first_batch], batches), _ENCODE_BATCH_BYTES)
        with fs.open_output_stream(temp_path) as stream:
            encoded = (
                (chunk["id"].to_numpy(), encoder(chunk["text"])) for chunk in chunks
            )
            n_documents, n_tokens = _write_file(stream, encoded, bit_width, block_ids)
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )

    doc_id = coalesce(col(id_column).cast("long"), lit(_NULL_ID))
    texts_df = documents_df.select(doc_id.alias("id"), col(text_column).alias("text"))
    sorted_df = (
        texts_df.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .withColumn("text", sanitize_text("text"))
    )
    with staged(
        spark,
        sorted_df.mapInArrow(
            write_partition, "file string, n_documents long, n_tokens long"
        ),
    ) as files_df:
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        files_df.withColumn("start", start).write.parquet(str(location / "manifest"))
    return spark.read.parquet(str(location / "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into a DataFrame of ``doc_id``, ``start`` (the document's global token offset) and ``ids``.

    ``ids`` holds little-endian 32-bit integers, compatible with ``numpy.frombuffer`` and tensor libraries.
    """
    location = Location(spark, folder)
    uri = _resolve_uri(location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_token_file(f"{uri}/{entry['file']}") as file:
                for doc_ids, starts, token_ids in file.blocks():
                    nullable_doc_ids = pa.array(doc_ids, mask=doc_ids == _NULL_ID)
                    token_bytes = [
                        part.tobytes()
                        for part in np.split(
                            token_ids.astype("<u4"), starts[1:] - starts[0]
                        )
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": nullable_doc_ids,
                            "start": entry["start"] + starts,
                            "ids": token_bytes,
                        }
                    )

    manifest_df = spread(spark.read.parquet(str(location / "manifest")), ["file"])
    return manifest_df.mapInArrow(read_partition, "doc_id long, start long, ids binary")


class TokenFile:
    """Random-access reader for one token file, for use in training loops. Only the index tables are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_SIZE
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER_SIZE, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.bits, n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        table_ends = np.cumsum(
            [n_blocks + 1, n_blocks + 1, n_documents + 1, n_documents]
        ).tolist()
        tables = np.frombuffer(
            file.read_at(8 * table_ends[-1], footer_offset - 8 * table_ends[-1]), "<i8"
        )
        self._block_bytes, self._block_documents, self._starts, self.doc_ids = np.split(
            tables, table_ends[:-1]
        )
        self._block_starts = self._starts[self._block_documents]
        self._file = file

    def __len__(self) -> int:
        return int(self._starts[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the bytes needed."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"positions {start} to {end} of {len(self)}")
        parts = [np.empty(0, np.int32)]
        while start < end:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            stop = min(end, int(self._block_starts[block + 1]))
            group_index, n_skipped = divmod(
                int(start - self._block_starts[block]), GROUP_SIZE
            )
            count = int(n_skipped + stop - start)
            offset = int(self._block_bytes[block]) + group_index * self.bits
            parts.append(
                unpack(
                    self._file.read_at(packed_size(count, self.bits), offset),
                    count,
                    self.bits,
                )[n_skipped:]
            )
            start = stop
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document matching ``doc_id``."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self._starts[index], self._starts[index + 1])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, their token offsets in the file, and their concatenated token ids."""
        for first_doc, end_doc in pairwise(self._block_documents):
            starts = self._starts[first_doc : end_doc + 1]
            yield self.doc_ids[first_doc:end_doc], starts[:-1], self.ids(
                starts[0], starts[-1]
            )


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file by URI or absolute path. No Spark session is required."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        yield TokenFile(file)


def _write_file(
    stream: pa.NativeFile,
    encoded: Iterable[tuple[np.ndarray, pa.ListArray]],
    bit_width: int,
    block_ids: int,
) -> tuple[int, int]:
    """Write blocks incrementally, then the index tables and footer. Return the document and token counts."""
    block_sizes = []
    block_doc_counts = []
    doc_lengths = []
    doc_ids = []
    for chunk_doc_ids, tokens in encoded:
        offsets = get_list_offsets(tokens)
        token_ids = tokens.flatten().to_numpy()
        for first_doc, end_doc in iter_chunk_ranges(offsets, block_ids):
            block_sizes.append(
                stream.write(
                    pack(token_ids[offsets[first_doc] : offsets[end_doc]], bit_width)
                )
            )
            block_doc_counts.append(end_doc - first_doc)
        doc_lengths.append(np.diff(offsets))
        doc_ids.append(chunk_doc_ids.copy())
    starts = lengths_to_offsets(np.concatenate(doc_lengths))
    tables = np.concatenate(
        [
            lengths_to_offsets(block_sizes),
            lengths_to_offsets(block_doc_counts),
            starts,
            *doc_ids,
        ]
    )
    stream.write(tables.astype("<i8").tobytes())
    stream.write(
        struct.pack(
            _FOOTER_FORMAT, bit_width, len(block_sizes), len(starts) - 1, _MAGIC
        )
    )
    return len(starts) - 1, int(starts[-1])


def _resolve_uri(location: Location) -> str:
    """Return the fully qualified URI, so that PyArrow and Spark resolve the same location."""
    fs, path = location.hadoop()
    return fs.makeQualified(path).toUri().toASCIIString()
