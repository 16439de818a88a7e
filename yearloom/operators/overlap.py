"""Find pairs of sets with high Jaccard similarity, using MinHash LSH and fixed-size Theta sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from yearloom.sources.scratch import stage

# Two sets are compared if all MinHash values in any band match. With these settings a pair with similarity 0.6 is
# missed with probability 1e-6, while 15% of the pairs at 0.2 are compared, and 1% of those at 0.1.
_NUM_BANDS = 100
_HASHES_PER_BAND = 4

# Theta sketches with 2**11 entries are exact for smaller sets and estimate similarity to within about 0.01.
_SKETCH_BITS = 11


def find_overlapping_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs ``name_a`` < ``name_b`` whose estimated Jaccard ``overlap`` is at least ``threshold``.

    ``memberships`` has the columns ``name`` and ``member`` (bigint). Members are only aggregated, never joined on.
    Candidate pairs come from MinHash bands, so sets that merely share a frequent member are not paired. Sets with
    the same signature are deduplicated before the bucket join.
    """
    members = stage(memberships.select("name", "member").distinct())
    summaries = members.groupBy("name").agg(
        count("*").alias("size"),
        theta_sketch_agg("member", _SKETCH_BITS).alias("sketch"),
    )
    sets = stage(
        summaries.join(band_buckets(members), "name").withColumn(
            "signature", xxhash64("buckets", "size")
        )
    )
    candidates = candidate_pairs(sets, threshold)
    sketches = sets.select("signature", "name", "sketch")
    # All three estimates use the same sampling rate, so it cancels out of the ratio.
    intersection = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    only_a = theta_sketch_estimate(theta_difference("sketch_a", "sketch_b"))
    only_b = theta_sketch_estimate(theta_difference("sketch_b", "sketch_a"))
    return (
        candidates.join(_add_side_suffix(sketches, "a"), "signature_a")
        .join(_add_side_suffix(sketches, "b"), "signature_b")
        .filter(col("name_a") < col("name_b"))
        .select(
            "name_a",
            "name_b",
            (intersection / (intersection + only_a + only_b)).alias("overlap"),
        )
        .filter(col("overlap") >= threshold)
    )


def band_buckets(members: DataFrame) -> DataFrame:
    """Compute the LSH ``buckets`` for each ``name``, one per band."""
    minhashes = (
        F.min(xxhash64("band", lit(seed), "member")) for seed in range(_HASHES_PER_BAND)
    )
    return (
        members.withColumn("band", explode(sequence(lit(1), lit(_NUM_BANDS))))
        .groupBy("name", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .groupBy("name")
        .agg(sort_array(collect_list("bucket")).alias("buckets"))
    )


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the signature pairs that share a bucket and whose size ratio allows a similarity of ``threshold``."""
    buckets = sets.select(
        "signature", "size", explode("buckets").alias("bucket")
    ).distinct()
    return (
        _add_side_suffix(buckets, "a", "bucket")
        .join(_add_side_suffix(buckets, "b", "bucket"), "bucket")
        .filter(least("size_a", "size_b") >= threshold * greatest("size_a", "size_b"))
        .select("signature_a", "signature_b")
        .distinct()
    )


def _add_side_suffix(
    df: DataFrame, suffix: str, join_key: str | None = None
) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != join_key}
    )
