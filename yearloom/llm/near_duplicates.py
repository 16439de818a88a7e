"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Only connected components are needed, so already connected pairs are skipped and the full list of pairs is never
materialized. After identical shingle sets are deduplicated, documents that share a band are linked in two passes:

1. Documents with the same anchor (their minimum bucket leader) are split into blocks and compared within each block.
   Each document also adds its largest bucket's leader to its block, which connects the blocks of a large group. This
   pass is linear in the group size.
2. Buckets that still span multiple components are screened in tiles using signatures only. If a pair passes pruning,
   its two blocks are compared, loading only the required texts.

Every candidate pair is therefore connected, pruned or verified on its full shingle sets, regardless of bucket size.

Per-document tables use sort-merge joins. Otherwise Spark would broadcast them based on their compressed file size, and
each would take many times that size in driver memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    min_by,
)

from yearloom.llm.batches import (
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    reduce_lists,
    iter_text_chunks,
)
from yearloom.llm.frames import (
    BROADCAST_BYTES,
    broadcast_ids_if_small,
    fits_broadcast,
    limit_batch_bytes,
    unwrap_columns,
    sanitize_text,
    wrap_columns,
)
from yearloom.llm.minhash import HASHES_PER_BAND, MinHashScheme, shingle_sets
from yearloom.llm.tiles import compare_in_tiles, to_single_batch
from yearloom.operators.graphs import connected_components
from yearloom.operators.partitioning import prepare_lookup, spread
from yearloom.operators.sieve import bloom_filter_rows
from yearloom.session import release_unused_resources
from yearloom.sources.scratch import stage, staging

# A block of texts holds about ``block_rows`` documents with this many shingles, or fewer if they are longer.
_TYPICAL_SHINGLE_COUNT = 2000
# Signatures are much smaller than texts, so a signature block holds this many times more rows.
_SCREENING_FACTOR = 8
# The low bits of a bucket id store its band index.
_BAND_BITS = 12
# Size of the Bloom filter that selects candidate texts (a 1 MB bit array), and its memory footprint when broadcast.
_SIEVE_WORD_BITS, _SIEVE_BYTES = 17, 8 << 20


def near_duplicate_groups(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss: float = 1e-6,
    block_rows: int = 128,
    broadcast_bytes: int = BROADCAST_BYTES,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking texts with a shingle Jaccard similarity >= ``threshold``.

    The result has one row per id: ``id_column``, ``n_shingles``, ``component_id`` (the minimum id in the component),
    ``kept`` (whether the row has that id) and ``n_rows``. Every edge is verified on the full shingle sets, compared as
    64-bit hashes. ``miss`` bounds the false-negative probability for a pair exactly at the threshold; more similar
    pairs are missed far less often.

    ``block_rows`` and ``broadcast_bytes`` do not affect the result. ``block_rows`` controls task size. Candidate texts
    are filtered before shuffling: by a broadcast join if their ids fit within both ``broadcast_bytes`` and 8 MB, and
    by a fixed-size Bloom filter otherwise.

    Null texts and texts without words have no shingles and match nothing. Long texts are never truncated. The
    ``n_rows`` rows that share an id are treated as one document, with the edges of all its texts and the shingle count
    of the largest. Rows with a null id are excluded because the result could not identify them. Other columns are not
    read. Empty input returns no rows.
    """
    scheme = MinHashScheme.design(threshold, miss, shingle_words, seed)
    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    texts = texts.filter("id IS NOT NULL")
    sketches = stage(
        texts.mapInArrow(
            partial(_compute_signatures, scheme),
            "id long, size long, digest binary, signature binary",
        )
    )

    non_empty = sketches.filter("size > 0")
    with staging() as stage_temp:
        distinct_sets = stage_temp(
            non_empty.groupBy("digest", "size", "signature").agg(
                F.min("id").alias("id")
            )
        )
        release_unused_resources(documents.sparkSession)
        representatives = distinct_sets.selectExpr("digest", "id AS b").hint("merge")
        exact_edges = non_empty.selectExpr("digest", "id AS a").join(
            representatives, "digest"
        )
        edges = _find_duplicate_edges(
            texts, distinct_sets, scheme, block_rows, broadcast_bytes
        ).unionByName(exact_edges.drop("digest"))
        release_unused_resources(documents.sparkSession)
        components = connected_components(edges).toDF("id", "root")
    release_unused_resources(documents.sparkSession)

    doc_stats = sketches.groupBy("id").agg(
        F.max("size").alias("n_shingles"), count("*").alias("n_rows")
    )
    return doc_stats.join(components.hint("merge"), "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("root", "id").alias("component_id"),
        col("root").isNull().alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Keep the document with the minimum id in each of the ``near_duplicate_groups``, preserving all columns.

    If several rows share a retained id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    column_options = {"id_column": id_column, "text_column": text_column}
    groups = near_duplicate_groups(
        documents, broadcast_bytes=broadcast_bytes, **column_options, **options
    )
    affected = stage(
        groups.filter("NOT kept OR n_rows > 1").select(
            col(id_column).alias("id"), "kept"
        )
    )
    rows = wrap_columns(documents, id=col(id_column), text=sanitize_text(text_column))
    unaffected = rows.join(
        broadcast_ids_if_small(affected.select("id"), broadcast_bytes),
        "id",
        "left_anti",
    )
    duplicate_id_rows = rows.join(
        broadcast_ids_if_small(affected.filter("kept").select("id"), broadcast_bytes),
        "id",
        "left_semi",
    )
    deduplicated = duplicate_id_rows.groupBy("id").agg(
        min_by("row", "text").alias("row")
    )
    return unwrap_columns(unaffected.select("row").union(deduplicated.select("row")))


def _compute_signatures(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], scheme.width)
        signatures = iter(
            scheme.signatures([shingles for shingles in sets if len(shingles)])
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "size": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signature": [
                    next(signatures).tobytes() if len(shingles) else b""
                    for shingles in sets
                ],
            }
        )


def _find_shared_buckets(sketches: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return the ``id``, ``bucket``, ``leader`` (minimum id) and ``n_members`` for members of non-singleton buckets."""
    band_expr = f"substring(signature, band * {HASHES_PER_BAND} + 1, {HASHES_PER_BAND})"
    bands = sketches.selectExpr(
        "*", f"explode(sequence(0, {scheme.bands - 1})) AS band"
    ).selectExpr(
        "id", f"shiftleft(xxhash64({band_expr}), {_BAND_BITS}) | band AS bucket"
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("n_members")
    )
    return bands.join(prepare_lookup(buckets.filter("n_members > 1")), "bucket")


def _find_duplicate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    scheme: MinHashScheme,
    block_rows: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same components as all near-duplicate pairs that share a bucket."""
    with staging() as stage_temp:
        members = stage_temp(_find_shared_buckets(sketches, scheme))
        largest_bucket_leader = expr("min_by(leader, struct(-n_members, leader))")
        leaders = stage_temp(
            members.groupBy("id").agg(
                F.min("leader").alias("anchor"), largest_bucket_leader.alias("guest")
            )
        )
        candidate_texts = _lookup_texts(
            texts, leaders.select("id"), broadcast_bytes
        ).distinct()
        candidates = stage_temp(
            candidate_texts.join(
                sketches.drop("digest").join(leaders.hint("merge"), "id").hint("merge"),
                "id",
            )
        )

        initial_blocks = stage_temp(
            _assign_blocks(
                candidates.select("id", "size", "anchor", "guest"),
                col("anchor"),
                block_rows,
            )
        )
        release_unused_resources(texts.sparkSession)
        tile_members = initial_blocks.selectExpr(
            "home AS tile", "explode(array(id, guest)) AS id"
        ).distinct()
        first_pass_edges = _verify_candidates(
            tile_members.withColumn("component", col("id")), candidates, scheme
        )
        components = connected_components(first_pass_edges).toDF("id", "root")
        release_unused_resources(texts.sparkSession)

        assignments = stage_temp(
            _reassign_blocks(initial_blocks, components, block_rows)
        )
        signatures = candidates.select("id", "size", "signature").hint("merge")
        unresolved = stage_temp(
            _filter_unresolved_members(members, assignments).join(signatures, "id")
        )
        release_unused_resources(texts.sparkSession)
        screen_tile = partial(_screen_tile, scheme)
        signature_rows = _SCREENING_FACTOR * block_rows
        block_pairs = compare_in_tiles(
            unresolved,
            "bucket",
            signature_rows,
            screen_tile,
            "tile array<long>, ids array<long>",
        )
        tile_members = block_pairs.groupBy("tile").agg(
            explode(array_distinct(flatten(collect_list("ids")))).alias("id")
        )
        second_pass_edges = _verify_candidates(
            tile_members.join(
                assignments.select("id", "component").hint("merge"), "id"
            ),
            candidates,
            scheme,
        )
        return stage(second_pass_edges.union(components))


def _lookup_texts(texts: DataFrame, ids: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Semi-join ``texts`` with the staged ``ids``, keeping driver memory use within a fixed bound."""
    if fits_broadcast(ids, min(broadcast_bytes, _SIEVE_BYTES)):
        return texts.join(broadcast(ids), "id", "left_semi")
    return bloom_filter_rows(texts, ids, ["id"], _SIEVE_WORD_BITS).join(
        ids.hint("merge"), "id", "left_semi"
    )


def _verify_candidates(
    tile_members: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Shuffle each text to its assigned tiles and return verified edges between each tile's ``component`` values."""
    tiles = spread(
        tile_members.join(
            candidates.select("id", "text", "signature").hint("merge"), "id"
        ),
        ["tile"],
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _link_tile(scheme, to_single_batch(tile)), "a long, b long"
    )


def _assign_blocks(
    documents: DataFrame, blocking_key: Column, block_rows: int
) -> DataFrame:
    """Hash-partition each blocking key's documents into size-bounded blocks, storing the block id in ``home``."""
    keyed = documents.withColumn("party", blocking_key)
    block_counts = keyed.groupBy("party").agg(
        expr(
            f"ceil(sum(1 + size DIV {_TYPICAL_SHINGLE_COUNT}) / {block_rows}) AS blocks"
        )
    )
    block_id = expr("xxhash64(party, pmod(xxhash64(id), blocks))")
    return (
        keyed.join(prepare_lookup(block_counts), "party")
        .withColumn("home", block_id)
        .drop("party", "blocks")
    )


def _reassign_blocks(
    initial_blocks: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Return each document's component and its block ids for both passes.

    Large components get dedicated second-pass blocks, which co-locates the few nearby documents outside them.
    """
    component_sizes = components.groupBy("root").count()
    large_components = component_sizes.filter(col("count") >= block_rows).selectExpr(
        "root AS component", "true AS large"
    )
    labelled = (
        initial_blocks.join(components.hint("merge"), "id", "left")
        .selectExpr(
            "id",
            "size",
            "anchor",
            "home AS first_home",
            "coalesce(root, id) AS component",
        )
        .join(prepare_lookup(large_components), "component", "left")
    )
    blocking_key = expr("struct(large IS NOT NULL, IF(large, component, anchor))")
    return _assign_blocks(labelled, blocking_key, block_rows).select(
        "id", "component", "first_home", "home"
    )


def _filter_unresolved_members(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return members of buckets that may have undiscovered edges, flagging each bucket's largest component ``passive``."""
    labelled = members.select("bucket", "id").join(assignments.hint("merge"), "id")
    buckets = (
        labelled.groupBy("bucket", "component")
        .agg(
            count("*").alias("n"),
            F.min("first_home").alias("low"),
            F.max("first_home").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            expr("max(struct(n, component)).component AS main"),
            expr("count(*) > 1 AND min(low) < max(high) AS open"),
        )
    )
    unresolved = labelled.join(prepare_lookup(buckets.filter("open")), "bucket")
    return unresolved.select(*labelled.columns, expr("component = main AS passive"))


def _screen_tile(
    scheme: MinHashScheme, tile: pa.RecordBatch, pairs: np.ndarray
) -> pa.Table:
    """Return the document ids of unresolved pairs that pass pruning, grouped by block pair."""
    ids, sizes, block_ids = (tile[name].to_numpy() for name in ("id", "size", "home"))
    for group_ids in (tile["component"].to_numpy(), tile["first_home"].to_numpy()):
        pairs = pairs & (group_ids[: len(pairs), None] != group_ids)
    left, right = np.nonzero(pairs)
    band = tile["bucket"][0].as_py() % (1 << _BAND_BITS)
    passing_pairs = scheme.plausible(_decode_signatures(tile), sizes, left, right, band)
    left = left[passing_pairs]
    right = right[passing_pairs]

    distinct_blocks, block_indices = np.unique(block_ids, return_inverse=True)
    needs_comparison = np.zeros((len(ids), len(distinct_blocks)), bool)
    needs_comparison[left, block_indices[right]] = needs_comparison[
        right, block_indices[left]
    ] = True
    rows, other_block_indices = np.nonzero(needs_comparison)
    low, high = np.sort([block_ids[rows], distinct_blocks[other_block_indices]], axis=0)
    tile_members = pa.table({"low": low, "high": high, "id": ids[rows]})
    block_pairs = tile_members.group_by(["low", "high"], use_threads=False).aggregate(
        [("id", "list")]
    )
    tiles = to_list_array(
        2 * np.arange(len(block_pairs) + 1),
        np.column_stack([block_pairs["low"], block_pairs["high"]]).ravel(),
    )
    return pa.table({"tile": tiles, "ids": block_pairs["id_list"]})


def _link_tile(scheme: MinHashScheme, tile: pa.RecordBatch) -> pa.Table:
    """Merge a tile's components on verified matches, returning an edge from each merged one to its new minimum id."""
    signatures = _decode_signatures(tile)
    sets = shingle_sets(tile["text"], scheme.width)
    sizes = np.array([len(shingles) for shingles in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingles = to_list_array(lengths_to_offsets(sizes), encoded.indices)
    in_row_set = np.zeros(len(encoded.dictionary), np.int32)

    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    for row in range(len(tile) - 1):
        candidates = row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
        candidates = candidates[
            scheme.share_a_band(signatures[row], signatures[candidates])
        ]
        candidates = candidates[
            scheme.plausible(
                signatures, sizes, np.full(len(candidates), row), candidates
            )
        ]
        if not len(candidates):
            continue
        row_shingles = shingles[row].values.to_numpy()
        candidate_shingles = shingles.take(candidates)
        in_row_set[row_shingles] = 1
        intersection = reduce_lists(
            np.add,
            get_list_offsets(candidate_shingles),
            in_row_set[candidate_shingles.flatten().to_numpy()],
        )
        in_row_set[row_shingles] = 0
        is_match = (intersection > 0) & scheme.reached(
            intersection, sizes[row] + sizes[candidates] - intersection
        )
        linked_components = components[[row, *candidates[is_match]]]
        components[np.isin(components, linked_components)] = linked_components.min()
    is_merged = components != initial_components
    return pa.table({"a": initial_components[is_merged], "b": components[is_merged]})


def _decode_signatures(tile: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        b"".join(tile["signature"].to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(tile), -1)
