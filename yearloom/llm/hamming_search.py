"""Exact nearest neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m segments, each used as an index key. Two codes that differ in fewer than m * (r + 1) bits
differ in at most r bits of some segment. Probing all keys within r bits of a query's keys therefore finds every
code below that distance.
"""

from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    forall,
    inline,
    lit,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from yearloom.operators.partitioning import spread
from yearloom.sources.scratch import IterationCheckpointer, stage

_WORD_BITS = 64
_MIN_SEGMENT_BITS = 8
# Each probe is shuffled while each matching code only costs a comparison, so several codes per key is cheaper.
_CODES_PER_KEY = 8


class _Segment(NamedTuple):
    word: int
    shift: int
    width: int


def sign_code(vector_column: str, bits: int) -> Column:
    """Encode a vector as an array of 64-bit words, with bit i set if component i is positive.

    Return null if the vector is null, its length is not ``bits``, or it contains a null, NaN or infinity.
    """

    def pack_word(offset: int) -> Column:
        flags = transform(
            F.slice(vector_column, offset + 1, _WORD_BITS),
            lambda value, bit: call_function(
                "shiftleft", (value > 0).cast("long"), bit
            ),
        )
        return aggregate(
            flags, lit(0).cast("long"), lambda acc, flag: acc.bitwiseOR(flag)
        )

    is_valid = (size(vector_column) == bits) & forall(
        vector_column, lambda value: F.abs(value) < float("inf")
    )
    return when(is_valid, array(*map(pack_word, range(0, bits, _WORD_BITS))))


def nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    bits: int,
    *,
    id_column: str = "id",
    code_column: str = "code",
) -> DataFrame:
    """Return each query's ``k`` nearest items by Hamming distance: ``query_id``, ``rank``, ``item_id``, ``distance``.

    Codes are arrays of 64-bit words, zero-padded beyond ``bits``. Each iteration increases the segment radius by one
    bit, joins the keys at that radius to the index, and verifies the full distance inside the join. A query finishes
    once the search covers its k-th distance. Identical codes are indexed and queried only once.

    Ties go to the lowest item id, and a query that is also an item matches itself. Rows are ignored if the id is null
    or the code is null, contains a null or has the wrong length. Duplicate rows count once. With fewer than ``k``
    items, each query returns all of them, or no rows if there are none. Other columns are not read.
    """
    if k < 1 or bits < 1:
        raise ValueError("k and bits must be positive")
    n_words = -(-bits // _WORD_BITS)
    id_rank = row_number().over(Window.partitionBy("code").orderBy("id"))
    item_codes = (
        _select_valid_codes(items, id_column, code_column, n_words)
        .withColumn("copy", id_rank)
        .filter(col("copy") <= k)
    )
    codes = stage(item_codes.groupBy("code").agg(collect_list("id").alias("ids")))
    valid_queries = stage(
        _select_valid_codes(queries, id_column, code_column, n_words).toDF(
            "query_id", "query"
        )
    )

    n_codes, n_items = codes.agg(F.count("*"), F.sum(size("ids"))).first()
    segments = _plan_segments(bits, n_codes)
    index = stage(
        codes.select("code", "ids", inline(_segment_keys("code", segments))).drop(
            "width"
        )
    )
    effective_k = min(k, n_items or 0)

    checkpointer = IterationCheckpointer()
    neighbours = valid_queries.sparkSession.createDataFrame(
        [], "query array<long>, item_id long, distance int, rank int"
    )
    active_queries = valid_queries.select("query", lit(bits).alias("bound")).distinct()
    for radius in count():
        if not effective_k or active_queries.isEmpty():
            break
        candidates = _verify_candidates(
            _generate_probes(active_queries, segments, radius), index, n_words
        )
        neighbours = checkpointer.stage(
            _top_k_per_query(neighbours.drop("rank").unionByName(candidates), k)
        )
        bounds = neighbours.filter(col("rank") == effective_k).select(
            "query", col("distance").alias("bound")
        )
        bounded_queries = (
            valid_queries.select("query")
            .distinct()
            .join(bounds, "query", "left")
            .fillna({"bound": bits})
        )
        active_queries = bounded_queries.filter(
            col("bound") >= len(segments) * (radius + 1)
        )
    return valid_queries.join(neighbours, "query").select(
        "query_id", "rank", "item_id", "distance"
    )


def _select_valid_codes(
    df: DataFrame, id_column: str, code_column: str, n_words: int
) -> DataFrame:
    codes = df.select(
        col(id_column).cast("long").alias("id"),
        col(code_column).cast("array<long>").alias("code"),
    )
    is_valid = f"id IS NOT NULL AND size(code) = {n_words} AND forall(code, word -> word IS NOT NULL)"
    return stage(codes).filter(is_valid).distinct()


def _plan_segments(bits: int, n_codes: int) -> list[_Segment]:
    """Split each word evenly into segments just wide enough to give a few codes per key."""
    target_width = max((n_codes // _CODES_PER_KEY).bit_length(), _MIN_SEGMENT_BITS)
    segments = []
    for word, offset in enumerate(range(0, bits, _WORD_BITS)):
        width = min(_WORD_BITS, bits - offset)
        n_segments = -(-width // target_width)
        boundaries = [width * i // n_segments for i in range(n_segments + 1)]
        segments += [
            _Segment(word, start, end - start) for start, end in pairwise(boundaries)
        ]
    return segments


def _segment_keys(code_column: str, segments: Sequence[_Segment]) -> Column:
    keys = [
        f"struct({i} AS segment, {width} AS width, shiftright({code_column}[{word}], {shift}) & {(1 << width) - 1}L AS key)"
        for i, (word, shift, width) in enumerate(segments)
    ]
    return expr(f"array({', '.join(keys)})")


def _generate_probes(
    active_queries: DataFrame, segments: Sequence[_Segment], radius: int
) -> DataFrame:
    """Generate the keys exactly ``radius`` bits from each query key, flipping bits in ascending order."""
    query_keys = active_queries.select(
        "*", inline(_segment_keys("query", segments)), lit(-1).alias("bit")
    )
    probes = spread(query_keys.filter(col("width") >= radius), ["query", "segment"])
    for remaining_flips in range(radius, 0, -1):
        next_bit = explode(sequence(col("bit") + 1, col("width") - remaining_flips))
        probes = probes.withColumn("bit", next_bit).withColumn(
            "key", expr("key ^ shiftleft(1L, bit)")
        )
    return probes.select("query", "bound", "segment", "key")


def _verify_candidates(probes: DataFrame, index: DataFrame, n_words: int) -> DataFrame:
    """Join probes to the index and keep items within the query's current k-th nearest distance."""
    distance_expr = " + ".join(
        f"bit_count(query[{word}] ^ code[{word}])" for word in range(n_words)
    )
    # Force a sort-merge join: Spark estimates the probes' size from the unexploded queries and would broadcast them.
    matches = probes.join(index.hint("merge"), ["segment", "key"]).filter(
        f"{distance_expr} <= bound"
    )
    return matches.selectExpr(
        "query", "explode(ids) AS item_id", f"{distance_expr} AS distance"
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the k nearest items per query. A dense rank lets Spark apply the limit per task before the shuffle."""
    rank = dense_rank().over(Window.partitionBy("query").orderBy("distance", "item_id"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k).distinct()
