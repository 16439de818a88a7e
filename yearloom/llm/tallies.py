"""Sparse all-reduce that gives each block the corpus-wide totals of its keys, shuffling them as packed arrays.

Each block range-partitions its sorted keys. A *node* collects one range from a cohort of blocks, sums their counts and
returns the totals in each block's key order, so keys are never sent back. With multiple cohorts, a node first obtains
the totals of its own keys recursively, using narrower ranges. This is the nested butterfly of Zhao and Canny (2014).
A node holds about as many keys as a block, regardless of corpus size or key skew.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from yearloom.llm.batches import to_binary_array, flatten_bytes
from yearloom.llm.blocks import Block, repartition_by_heavy_key, map_blocks
from yearloom.llm.varints import pack, pack_lists, unpack
from yearloom.session import release_unused_resources
from yearloom.sources.scratch import stage, staging

BLOCKS_PER_COHORT = 1024

BlockCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]
TotalsFinalizer = Callable[[np.ndarray, int, int], tuple[np.ndarray, int]]

_PARTIAL_COUNTS_SCHEMA = "block long, range long, keys binary, counts binary"
_TOTALS_SCHEMA = "block long, range long, totals binary, marked long"


def plain_totals(
    totals: np.ndarray, number: int, ranges: int
) -> tuple[np.ndarray, int]:
    """Return the totals unchanged, with the number of non-zero totals as the marked key count."""
    return totals, np.count_nonzero(totals)


def aggregate_corpus_counts(
    blocks_df: DataFrame,
    n_blocks: int,
    tally: BlockCounter,
    *,
    settle: TotalsFinalizer = plain_totals,
    cohort_blocks: int = BLOCKS_PER_COHORT,
    store: Callable = stage,
) -> tuple[DataFrame, int]:
    """Sum counts by key across all blocks.

    ``tally`` returns a block's sorted, distinct 64-bit hashes and a count for each. ``settle`` receives the totals of
    all keys in one range, the range index and the number of ranges. It returns the final value for each key and the
    number of keys it marks. ``n_blocks`` and ``cohort_blocks`` only affect node sizing.

    Return a DataFrame of packed ``totals`` per ``block``, and the total number of marked keys. The DataFrame is
    materialised by ``store``, and its totals can be decoded with ``unpack_totals``.
    """
    if cohort_blocks < 2:
        raise ValueError("a cohort needs at least two blocks")

    def aggregate_level(
        blocks_df: DataFrame,
        tally: BlockCounter,
        ranges: int,
        blocks_per_range: int,
        store: Callable,
    ) -> DataFrame:
        """Compute totals for blocks that each lie in one of ``ranges`` ranges of up to ``blocks_per_range`` blocks."""
        n_cohorts = math.ceil(blocks_per_range / cohort_blocks)
        ranges *= math.ceil(blocks_per_range / n_cohorts)
        node = col("range") * n_cohorts + pmod(xxhash64("block"), lit(n_cohorts))
        pieces = map_blocks(
            blocks_df,
            partial(_partition_block_counts, tally, ranges),
            _PARTIAL_COUNTS_SCHEMA,
        ).withColumn("node", node)
        with staging() as stage_fn:
            by_node = repartition_by_heavy_key(
                stage_fn(pieces) if n_cohorts > 1 else pieces,
                "node",
                ranges * n_cohorts,
            ).groupBy("node")
            if n_cohorts == 1:
                range_totals_df = by_node.applyInArrow(
                    lambda table: _finalize_root_totals(settle, ranges, table),
                    _TOTALS_SCHEMA,
                )
            else:
                merged_df = stage_fn(
                    by_node.applyInArrow(
                        _merge_partial_counts, "block long, keys binary, counts binary"
                    ),
                    large_rows=True,
                )
                parent_totals_df = aggregate_level(
                    merged_df, _decode_merged_counts, ranges, n_cohorts, stage_fn
                )
                range_totals_df = by_node.cogroup(
                    parent_totals_df.groupBy("block")
                ).applyInArrow(_propagate_totals, _TOTALS_SCHEMA)
            ordered_totals = sort_array(collect_list(struct("range", "totals")))[
                "totals"
            ]
            totals_df = range_totals_df.groupBy("block").agg(
                ordered_totals.alias("totals"), F.sum("marked").alias("marked")
            )
            return store(totals_df, large_rows=True)

    totals_df = aggregate_level(blocks_df, tally, 1, max(n_blocks, 1), store)
    release_unused_resources(blocks_df.sparkSession)
    return totals_df.drop("marked"), totals_df.agg(F.sum("marked")).first()[0] or 0


def unpack_totals(totals: pa.Array) -> np.ndarray:
    return unpack(flatten_bytes(totals)[1])


def _partition_block_counts(tally: BlockCounter, ranges: int, block: Block) -> dict:
    keys, counts = tally(block)
    range_ids = ((keys >> 32) * np.uint64(ranges) >> 32).view(np.int64)
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = np.append(range_starts, len(keys))
    return {
        "block": np.full(len(range_starts), block["block"]),
        "range": range_ids[range_starts],
        "keys": to_binary_array(offsets, keys),
        "counts": pack_lists(offsets, counts),
    }


def _decode_merged_counts(node: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(node["keys"], np.uint64), unpack(node["counts"])


def _sum_counts_by_key(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a node's sorted distinct keys, their summed counts, and each input key's index into the distinct keys."""
    keys, inverse = np.unique(
        flatten_bytes(pieces["keys"].combine_chunks())[1].view(np.uint64),
        return_inverse=True,
    )
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, inverse, unpack_totals(pieces["counts"].combine_chunks()))
    return keys, sums, inverse


def _merge_partial_counts(pieces: pa.Table) -> pa.Table:
    keys, sums, _ = _sum_counts_by_key(pieces)
    return pa.table(
        {"block": pieces["node"][:1], "keys": [keys.tobytes()], "counts": [pack(sums)]}
    )


def _finalize_root_totals(
    settle: TotalsFinalizer, ranges: int, pieces: pa.Table
) -> pa.Table:
    _, sums, inverse = _sum_counts_by_key(pieces)
    final_totals, n_marked = settle(sums, pieces["range"][0].as_py(), ranges)
    return _build_totals_table(pieces, final_totals[inverse], n_marked)


def _propagate_totals(pieces: pa.Table, above: pa.Table) -> pa.Table:
    _, _, inverse = _sum_counts_by_key(pieces)
    return _build_totals_table(
        pieces,
        unpack_totals(above["totals"][0].values)[inverse],
        above["marked"][0].as_py(),
    )


def _build_totals_table(
    pieces: pa.Table, totals: np.ndarray, n_marked: int
) -> pa.Table:
    offsets = (
        flatten_bytes(pieces["keys"].combine_chunks())[0]
        // np.dtype(np.uint64).itemsize
    )
    # Assign the marked count to the lowest block id rather than the first row, so task retries are deterministic.
    block_ids = pieces["block"].to_numpy()
    result = pieces.select(["block", "range"]).append_column(
        "totals", pack_lists(offsets, totals)
    )
    return result.append_column(
        "marked", pa.array(np.where(block_ids == block_ids.min(), n_marked, 0))
    )
