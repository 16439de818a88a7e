"""Downscale coarse totals to the ten regions, using regional shares learned from comparable runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    grouping_id,
    lit,
    size,
    try_divide,
    when,
)

from yearloom.errors import DataError
from yearloom.functions.vectors import build_vector, sum_elements, aggregate_elementwise
from yearloom.learning.coarse_totals import (
    CASE_KEYS,
    compute_coarse_totals,
    select_disjoint_areas,
)
from yearloom.learning.membership import MAX_CANDIDATES, load_or_infer_membership
from yearloom.operators.partitioning import broadcast_if_small
from yearloom.operators.reshape import pivot, drop_nulls
from yearloom.operators.runs import (
    distinct_runs,
    get_known_families,
    filter_to_runs,
    get_categorized_runs,
    exclude_runs,
)
from yearloom.operators.sampling import assign_holdout
from yearloom.operators.selection import (
    filter_additive,
    collect_region_names,
    filter_regional,
)
from yearloom.products.product import publish_report
from yearloom.sources.scratch import stage
from yearloom.sources.tables import Workspace, read_table, read_tables
from yearloom.vocabulary import REGIONAL_SERIES_KEY, REST_OF_WORLD, RUN_KEY

# Donor grouping levels, from broadest to narrowest. Each group's shares are shrunk towards its parent's, which act as
# a prior worth PRIOR_DONORS donors, so a small group shifts the estimate slightly and a large one dominates it.
PEER_LEVELS = ["variable", "decade", "ssp", "category"]
PRIOR_DONORS = 20


def compute_regional_splits(
    observations: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Pivot regional values into a ``parts`` array for each run, variable and year that has all the regions."""
    region_columns = {f"region_{i}": region for i, region in enumerate(regions)}
    wide_df = pivot(
        filter_additive(filter_regional(observations)),
        CASE_KEYS,
        "region",
        region_columns,
    )
    return drop_nulls(wide_df, *region_columns).select(
        *CASE_KEYS, array(*region_columns).alias("parts")
    )


def add_peer_attributes(
    df: DataFrame, run_categories: DataFrame, run_families: DataFrame
) -> DataFrame:
    """Add the ``PEER_LEVELS`` columns. A run with no family or category matches no peers at that level or below."""
    return (
        df.withColumn("decade", expr("year div 10"))
        .join(get_known_families(run_families), RUN_KEY, "left")
        .join(get_categorized_runs(run_categories), RUN_KEY, "left")
    )


def estimate_regional_shares(
    targets: DataFrame, donors: DataFrame, num_regions: int
) -> DataFrame:
    """Add ``shares`` that sum to 1 to each target, and a ``basis`` naming the narrowest level at which it has donors.

    Both inputs need the ``PEER_LEVELS`` columns. Each donor's absolute parts are normalised by their sum, so neither
    units nor outliers dominate. A variable without donors falls back to the global mean shares and a null basis.
    """
    donor_shares = _add_gross_total(donors, num_regions).withColumn(
        "vote", build_vector("abs(parts[{i}]) / gross", num_regions)
    )
    leaf_stats = donor_shares.groupBy(PEER_LEVELS).agg(
        count("*").alias("donors"),
        aggregate_elementwise("sum", "vote", num_regions).alias("votes"),
    )
    peer_stats = stage(
        leaf_stats.rollup(PEER_LEVELS).agg(
            (len(PEER_LEVELS) - bit_count(grouping_id())).alias("level"),
            F.sum("donors").alias("donors"),
            aggregate_elementwise("sum", "votes", num_regions).alias("votes"),
        )
    )

    smoothed_shares = build_vector(
        f"(votes[{{i}}] + {PRIOR_DONORS} * shares[{{i}}]) / (donors + {PRIOR_DONORS})",
        num_regions,
    )
    global_shares = (
        peer_stats.filter(col("level") == 0)
        .select(build_vector("votes[{i}] / donors", num_regions))
        .scalar()
    )
    estimates = targets.withColumns(
        {
            "shares": coalesce(global_shares, lit([1 / num_regions] * num_regions)),
            "basis": lit(None).cast("string"),
        }
    )
    has_peers = col("donors").isNotNull()
    # Prefer a broadcast join: variable has low cardinality, so shuffling on it would skew most targets into a few tasks.
    peer_stats = broadcast_if_small(peer_stats)
    for level, level_name in enumerate(PEER_LEVELS, start=1):
        level_stats = peer_stats.filter(col("level") == level).select(
            *PEER_LEVELS[:level], "donors", "votes"
        )
        estimates = estimates.join(level_stats, PEER_LEVELS[:level], "left").select(
            *targets.columns,
            when(has_peers, smoothed_shares).otherwise(col("shares")).alias("shares"),
            when(has_peers, level_name).otherwise(col("basis")).alias("basis"),
        )
    return estimates


def disaggregate_totals(totals: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Split each ``total`` into one row per ``region`` in ``members``, with its renormalised ``share`` and ``value``.

    If the learned ``shares`` of the members sum to zero, the total is split equally.
    """
    weight_sum = sum_elements(
        "IF(array_contains(members, regions[{i}]), coalesce(shares[{i}], 0D), 0D)",
        len(regions),
    )
    return (
        totals.withColumn("regions", lit(list(regions)))
        .withColumn("weight_sum", weight_sum)
        .withColumn("region", explode_outer("members"))
        .withColumn(
            "weight",
            expr("coalesce(get(shares, int(array_position(regions, region)) - 1), 0D)"),
        )
        .withColumn(
            "share", coalesce(try_divide("weight", "weight_sum"), 1 / size("members"))
        )
        .withColumn("value", col("total") * col("share"))
    )


def _add_gross_total(splits: DataFrame, num_regions: int) -> DataFrame:
    """Add ``gross``, the sum of the absolute parts, and drop rows whose parts are all zero."""
    return splits.withColumn(
        "gross", sum_elements("abs(parts[{i}])", num_regions)
    ).filter(col("gross") > 0)


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str], list[DataFrame]]:
    regions = collect_region_names(read_table(spark, data_dir, "region_list"))
    if not regions:
        raise DataError("the region list is empty")
    observations, *lookup_tables = read_tables(
        spark, data_dir, "observations", "run_categories", "run_families"
    )
    return observations, regions, lookup_tables


def downscale_coarse_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate ten-region pathways for the runs that report only the world or coarser regions.

    Each r5 or r6 region's total is preserved and split among the members that ``infer_region_membership`` finds
    for it. The other regions share the remainder of the run's total. Shares are learned from fully reporting runs
    with the same variable, decade, family and category. Prices are not additive and are excluded. Coarse values that
    cannot be allocated are written to the ``left_out`` report.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    observations, regions, lookup_tables = _read_inputs(spark, data_dir)
    areas = (
        select_disjoint_areas(load_or_infer_membership(workspace))
        if len({*regions, REST_OF_WORLD}) <= MAX_CANDIDATES
        else {}
    )
    totals, unallocated_df = compute_coarse_totals(observations, areas, regions)
    publish_report(workspace, "downscale_coarse_runs", "left_out", unallocated_df)
    donors = add_peer_attributes(
        compute_regional_splits(observations, regions), *lookup_tables
    )
    return disaggregate_totals(
        estimate_regional_shares(
            add_peer_attributes(totals, *lookup_tables), donors, len(regions)
        ),
        regions,
    ).select(
        *REGIONAL_SERIES_KEY,
        "unit",
        "year",
        "value",
        "share",
        "source_scale",
        "source_region",
        "basis",
    )


def downscaling_error(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Measure the downscaling error per variable on a 20% holdout set of runs.

    The error for a year is the sum of the absolute regional errors divided by the sum of the absolute regional values.
    It is reported for the learned shares and for an equal-shares baseline.
    """
    observations, regions, lookup_tables = _read_inputs(spark, data_dir)
    splits = stage(
        add_peer_attributes(
            compute_regional_splits(observations, regions), *lookup_tables
        )
    )
    holdout_runs = stage(
        distinct_runs(
            assign_holdout(
                distinct_runs(splits), col("model").isNotNull(), seed
            ).filter("held_out")
        )
    )
    num_regions = len(regions)
    estimates = estimate_regional_shares(
        filter_to_runs(splits, holdout_runs),
        exclude_runs(splits, holdout_runs),
        num_regions,
    )
    learned_abs_error = sum_elements(
        "abs(total * shares[{i}] - parts[{i}])", num_regions
    )
    baseline_abs_error = sum_elements(
        "abs(total / size(parts) - parts[{i}])", num_regions
    )
    return (
        _add_gross_total(estimates, num_regions)
        .withColumn("total", sum_elements("parts[{i}]", num_regions))
        .groupBy("variable")
        .agg(
            count("*").alias("cases"),
            avg(learned_abs_error / col("gross")).alias("learned_error"),
            avg(baseline_abs_error / col("gross")).alias("equal_shares_error"),
        )
    )
