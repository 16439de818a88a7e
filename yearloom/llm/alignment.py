"""Align the output of two tokenizers on the same texts and count how often their token ids co-occur.

Token boundaries shared by both tokenizers split the two token sequences into *groups*. Within a group, every A token is
*linked* to every B token. The groups transfer labels or log-probabilities from one tokenization to the other, and the
link counts provide a mapping between the two vocabularies.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yearloom.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    get_parent_indices,
    reduce_lists,
    expand_codes,
    iter_text_chunks,
)
from yearloom.llm.blocks import (
    Block,
    to_dense_array,
    repartition_by_heavy_key,
    explode_entries,
    build_text_blocks,
    look_up,
    map_blocks,
    to_struct_array,
)
from yearloom.llm.frames import limit_batch_bytes, sanitize_text
from yearloom.llm.merge_path import ENDS_PER_CHUNK, merge_token_ends
from yearloom.llm.tokenizer_pairs import TokenizerPair
from yearloom.llm.varints import pack, unpack
from yearloom.sources.scratch import stage

_OVERLAPS_TYPE = "array<struct<a: int, b: int, start: int, end: int, group: int>>"
_BLOCK_SCHEMA = """
    ids array<long>, n_groups array<long>, codes binary, a_runs array<array<int>>, b_runs array<array<int>>,
    pairs array<struct<a: int, b: int, documents: long>>"""
_SUMMARY_SCHEMA = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_ID_BITS = 32


class CorpusAlignment(NamedTuple):
    """The two results of ``align_corpus``."""

    documents: DataFrame
    id_pairs: DataFrame


class _GroupLinks(NamedTuple):
    """The distinct linked id pairs of each group, as ``codes`` into ``pairs``, with their counts in ``times``."""

    offsets: np.ndarray
    codes: np.ndarray
    times: np.ndarray
    pairs: np.ndarray


def align_tokens(
    documents_df: DataFrame,
    tokenizers: TokenizerPair,
    *,
    piece_ends: int = ENDS_PER_CHUNK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``id_column``, ``a_ids``, ``b_ids`` and their ``overlaps`` for each row, without a shuffle.

    An overlap holds the indices ``a`` and ``b`` of two tokens, their shared byte range from ``start`` to ``end``
    (exclusive), and its ``group``, all zero-based within the space-prefixed text. ``piece_ends`` does not affect the
    result. See ``align_corpus`` for edge cases.
    """
    limit_batch_bytes(documents_df.sparkSession)
    schema = f"id long, a_ids array<int>, b_ids array<int>, overlaps {_OVERLAPS_TYPE}"
    aligned_df = _select_texts(documents_df, id_column, text_column).mapInArrow(
        partial(_compute_overlaps, tokenizers, piece_ends), schema
    )
    return aligned_df.withColumnRenamed("id", id_column)


def align_corpus(
    documents_df: DataFrame,
    tokenizers: TokenizerPair,
    *,
    piece_ends: int = ENDS_PER_CHUNK,
    block_bytes: int = CHUNK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> CorpusAlignment:
    """Align each text in full, count linked id pairs across the corpus, and summarize link frequencies per document.

    ``id_pairs`` has the ids ``a`` and ``b``, the number of ``documents`` in which they are linked, and a ``best`` flag
    for the highest count of each A id, ties included. ``documents`` has, for each row, ``id_column``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links of a best pair), ``count_sum`` (the sum of the counts of all links) and
    the token ids of the ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``. Texts are encoded once, and ``piece_ends`` and
    ``block_bytes`` do not affect the result. The links of a long group are counted by distinct id, never materialized.

    A text that is null or empty, or whose tokens do not reproduce it exactly, yields no tokens, zero counts and no
    groups. Every row is a separate document, even if its id is null or duplicated. Other columns are not read, and
    empty input returns no rows.
    """
    build_block = partial(_build_block, tokenizers, piece_ends)
    blocks_df = build_text_blocks(
        _select_texts(documents_df, id_column, text_column),
        build_block,
        _BLOCK_SCHEMA,
        block_bytes,
    )
    block_pairs_df = explode_entries(blocks_df, "pairs")
    counts_df = block_pairs_df.groupBy("a", "b").agg(
        F.sum("documents").alias("documents")
    )
    # Each window partition is bounded by the size of B's vocabulary, regardless of corpus size.
    id_pairs_df = stage(
        counts_df.withColumn(
            "best", col("documents") == F.max("documents").over(Window.partitionBy("a"))
        )
    )
    block_counts_df = look_up(block_pairs_df, id_pairs_df, ["a", "b"], "counts")
    joined_df = repartition_by_heavy_key(
        blocks_df.drop("pairs"), "block", blocks_df.count()
    ).join(block_counts_df, "block", "left")
    return CorpusAlignment(
        map_blocks(joined_df, _summarize_block, _SUMMARY_SCHEMA).withColumnRenamed(
            "id", id_column
        ),
        id_pairs_df,
    )


def _select_texts(
    documents_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents_df.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )


def _compute_overlaps(
    tokenizers: TokenizerPair, piece_ends: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        a_ids, b_ids = tokenizers.encode(chunk["text"])
        a_ends, b_ends = tokenizers.ends(a_ids, b_ids)
        a, b, group = merge_token_ends(a_ends, b_ends, piece_ends)
        end = np.minimum(a_ends[a], b_ends[b])
        fields = {
            "a": a,
            "b": b,
            "start": np.insert(end, 0, 0)[:-1],
            "end": end,
            "group": group,
        }
        offsets = np.searchsorted(a, get_list_offsets(a_ids))
        doc_starts, base_values = offsets[get_parent_indices(offsets)], fields | {
            "end": fields["start"]
        }
        overlaps = to_list_array(
            offsets,
            to_struct_array(
                **{
                    name: fields[name] - base_values[name][doc_starts]
                    for name in fields
                }
            ),
        )
        yield pa.record_batch(
            {"id": chunk["id"], "a_ids": a_ids, "b_ids": b_ids, "overlaps": overlaps}
        )


def _build_block(
    tokenizers: TokenizerPair, piece_ends: int, chunk: pa.RecordBatch
) -> Block:
    """Dictionary-encode the token groups of a chunk and compute the document frequency of each linked id pair."""
    token_ids = tokenizers.encode(chunk["text"])
    group_offsets = merge_token_ends(
        *tokenizers.ends(*token_ids), piece_ends
    ).group_offsets()
    a_runs, b_runs = (
        to_list_array(offsets, ids.flatten())
        for offsets, ids in zip(group_offsets, token_ids)
    )
    encoded_groups = pa.array(
        _factorize_id_lists(a_runs) << _ID_BITS | _factorize_id_lists(b_runs)
    ).dictionary_encode()
    codes = encoded_groups.indices.to_numpy()
    unique_indices = np.empty(len(encoded_groups.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    a_runs = a_runs.take(unique_indices)
    b_runs = b_runs.take(unique_indices)

    links = _build_links(a_runs, b_runs)
    offsets = np.searchsorted(group_offsets[0], get_list_offsets(token_ids[0]))
    _, doc_pair_codes, _ = _count_list_values(
        expand_codes(offsets, codes, to_list_array(links.offsets, links.codes))
    )
    a, b = np.divmod(links.pairs, 1 << _ID_BITS)
    return {
        "ids": chunk["id"],
        "n_groups": np.diff(offsets),
        "codes": pack(codes),
        "a_runs": a_runs,
        "b_runs": b_runs,
        "pairs": to_struct_array(a=a, b=b, documents=np.bincount(doc_pair_codes)),
    }


def _summarize_block(block: Block) -> dict:
    a_runs, b_runs = block["a_runs"], block["b_runs"]
    links = _build_links(a_runs, b_runs)
    codes = unpack(block["codes"])
    offsets = lengths_to_offsets(block["n_groups"].to_numpy())

    def sum_over_groups(values: np.ndarray) -> np.ndarray:
        return reduce_lists(np.add, offsets, values[codes])

    def sum_over_links(field: str) -> np.ndarray:
        values = (
            to_dense_array(block["counts"], field, len(links.pairs))[links.codes]
            * links.times
        )
        return sum_over_groups(reduce_lists(np.add, links.offsets, values))

    a_sizes = np.diff(get_list_offsets(a_runs))
    b_sizes = np.diff(get_list_offsets(b_runs))
    formatted_runs = [
        pc.binary_join(runs.cast(pa.list_(pa.string())), ",")
        for runs in (a_runs, b_runs)
    ]
    return {
        "id": block["ids"],
        "n_a": sum_over_groups(a_sizes),
        "n_b": sum_over_groups(b_sizes),
        "n_groups": block["n_groups"],
        "n_links": sum_over_groups(a_sizes * b_sizes),
        "n_best": sum_over_links("best"),
        "count_sum": sum_over_links("documents"),
        "groups": pc.binary_join(
            to_list_array(
                offsets, pc.binary_join_element_wise(*formatted_runs, "|").take(codes)
            ),
            ";",
        ),
    }


def _factorize_id_lists(id_lists: pa.ListArray) -> np.ndarray:
    """Assign an integer code to each list of ids, so that equal lists share a code."""
    ids = id_lists.flatten().to_numpy()
    return (
        to_binary_array(get_list_offsets(id_lists), ids)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _build_links(a_runs: pa.ListArray, b_runs: pa.ListArray) -> _GroupLinks:
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = _count_list_values(
        a_runs
    ), _count_list_values(b_runs)
    a_offsets, b_offsets = (
        np.searchsorted(groups, np.arange(len(a_runs) + 1))
        for groups in (a_groups, b_groups)
    )
    linked_indices = to_list_array(b_offsets, np.arange(len(b_ids))).take(a_groups)
    a = get_parent_indices(get_list_offsets(linked_indices))
    b = linked_indices.flatten().to_numpy()
    pairs, codes = np.unique(a_ids[a] << _ID_BITS | b_ids[b], return_inverse=True)
    return _GroupLinks(
        get_list_offsets(linked_indices)[a_offsets],
        codes.astype(np.int32),
        a_counts[a] * b_counts[b],
        pairs,
    )


def _count_list_values(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list index, value and occurrence count for each distinct value in each list."""
    keys, counts = np.unique(
        get_parent_indices(get_list_offsets(lists)) << _ID_BITS
        | lists.flatten().to_numpy(),
        return_counts=True,
    )
    return keys >> _ID_BITS, keys & ((1 << _ID_BITS) - 1), counts
