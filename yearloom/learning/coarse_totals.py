"""Derive totals over subsets of the ten regions for runs that have no ten-region data.

An *area* is an r5 or r6 region with known members, and its value is the total for exactly those members. The world
and the other coarse regions are *unmapped* (``loose`` in column names): they provide a single total for all the
regions that no area covers.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    col,
    collect_list,
    count_if,
    create_map,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from yearloom.operators import strips
from yearloom.operators.partitioning import spread
from yearloom.operators.runs import distinct_runs, exclude_runs
from yearloom.operators.selection import filter_additive, filter_regional
from yearloom.sources.scratch import stage, staged
from yearloom.vocabulary import (
    COARSE_SCALES,
    OBSERVATION_KEY,
    RUN_KEY,
    SERIES_KEY,
    WORLD,
    WORLD_SCALE,
)

# A coarse region whose best-fit member set has a higher error than this is not treated as a union of the ten regions.
MAX_MEMBERSHIP_ERROR = 0.2

CASE_KEYS = [*RUN_KEY, "variable", "year"]

AreaMembers = Mapping[tuple[str, str], Sequence[str]]


def select_disjoint_areas(membership: DataFrame) -> AreaMembers:
    """Map each well-fitting (scale, region) to its members, unless it overlaps a better fit at the same scale.

    Each member belongs to at most one region per scale, which keeps the collected result small.
    """
    best_fit = F.min(struct("mean_error", "region")).over(
        Window.partitionBy("scale", "member")
    )
    areas = (
        membership.filter(col("mean_error") <= MAX_MEMBERSHIP_ERROR)
        .withColumn("granted", best_fit["region"] == col("region"))
        .groupBy("scale", "region")
        .agg(
            sort_array(collect_list("member")).alias("members"),
            bool_and("granted").alias("granted"),
        )
    )
    return {
        (area.scale, area.region): area.members
        for area in areas.filter("granted").collect()
    }


def compute_coarse_totals(
    observations: DataFrame, areas: AreaMembers, regions: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the totals for runs without ten-region data, and the years in which coarse values were excluded.

    Totals have the columns ``CASE_KEYS``, ``source_scale``, ``source_region``, ``unit``, ``total`` and ``members``.
    Each year uses the areas of the scale that covers the most regions. The remaining regions share the residual of the
    world value. If there is no world value, they share the sum of the unmapped regions, provided the year has every
    unmapped region that the run reports for the variable. As a result, no series depends on another variable or run.
    """
    with staged(
        observations.sparkSession, _get_coarse_points(observations, areas, regions)
    ) as points:
        best_scales = stage(_select_best_scales(points, regions))
    area_totals = best_scales.selectExpr(
        *CASE_KEYS, "scale AS source_scale", "inline(areas)"
    )
    rest_of_world = best_scales.filter("world IS NOT NULL").select(
        *CASE_KEYS,
        lit(WORLD_SCALE).alias("source_scale"),
        lit(WORLD).alias("source_region"),
        "world.unit",
        expr(
            "aggregate(areas.total, world.total, (rest, taken) -> rest - taken) AS total"
        ),
        array_except(lit(list(regions)), flatten("areas.members")).alias("members"),
    )
    reason = when(size("unclaimed") == 0, "no_region_left").when(
        ~col("complete"), "lacks_regions"
    )
    unmapped_df = best_scales.filter("world IS NULL AND loose_regions > 0").withColumn(
        "reason", reason
    )
    pooled_totals = unmapped_df.filter("reason IS NULL").selectExpr(
        *CASE_KEYS,
        "scale AS source_scale",
        "string(NULL) AS source_region",
        "unit",
        "total",
        "unclaimed AS members",
    )
    totals = area_totals.unionByName(
        rest_of_world.filter("size(members) > 0")
    ).unionByName(pooled_totals)
    return totals, unmapped_df.filter("reason IS NOT NULL").select(
        "scale", *CASE_KEYS, "loose_regions", "total", "reason"
    )


def _get_coarse_points(
    observations: DataFrame, areas: AreaMembers, regions: Sequence[str]
) -> DataFrame:
    """Deduplicate the coarse observations to one ``value`` and ``unit`` per key, and add each area's ``members``.

    Members are restricted to ``regions``, unless that would leave the area empty.
    """
    observations = filter_additive(observations).filter(
        (col("scale") != WORLD_SCALE) | (col("region") == WORLD)
    )
    regional_runs = distinct_runs(filter_regional(observations))
    series = strips.pack(
        observations.filter(col("scale").isin(*COARSE_SCALES)), [*SERIES_KEY, "unit"]
    )
    deduplicated_series = strips.keep_max_per_year(
        exclude_runs(stage(series), regional_runs), SERIES_KEY, "unit"
    )
    map_entries = (
        (
            lit(list(area)),
            lit([member for member in members if member in regions] or list(members)),
        )
        for area, members in areas.items()
    )
    members_by_area = create_map(*chain.from_iterable(map_entries)).cast(
        "map<array<string>, array<string>>"
    )
    points = strips.unpack(deduplicated_series, "value")
    return points.select(
        *OBSERVATION_KEY,
        "value",
        "unit",
        members_by_area[array("scale", "region")].alias("members"),
    )


def _select_best_scales(points: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Per run, variable and year, return the ``world`` value and the best ``scale``'s ``areas`` and unmapped total.

    The points are shuffled once, by run and variable. Both aggregations and their join reuse that partitioning.
    """
    pathway_keys = [*RUN_KEY, "variable"]
    group_keys = ["scale", *pathway_keys]
    is_unmapped = col("members").isNull()
    expected_coverage = (
        points.select(*group_keys, "region", "members")
        .distinct()
        .groupBy(group_keys)
        .agg(
            count_if(is_unmapped).alias("usual_regions"),
            array_except(lit(list(regions)), flatten(collect_list("members"))).alias(
                "unclaimed"
            ),
        )
        .groupBy(pathway_keys)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(scale, struct(usual_regions, unclaimed)))) AS habits"
            )
        )
    )
    area_struct = expr("struct(region AS source_region, unit, value AS total, members)")
    scale_totals = (
        spread(points, pathway_keys)
        .groupBy(*group_keys, "year")
        .agg(
            sort_array(collect_list(when(~is_unmapped, area_struct))).alias("areas"),
            count_if(is_unmapped).alias("loose_regions"),
            F.sum(when(is_unmapped, col("value"))).alias("total"),
            F.min(when(is_unmapped, col("unit"))).alias("unit"),
        )
    )
    best_scale_sql = """
        min_by(struct(scale, areas, loose_regions, total, unit, complete, unclaimed),
               struct(-size(flatten(areas.members)), NOT complete, -size(areas), scale)) AS best"""
    return (
        scale_totals.join(expected_coverage, pathway_keys)
        .selectExpr(
            "*",
            "habits[scale].usual_regions AS usual_regions",
            "habits[scale].unclaimed AS unclaimed",
        )
        .withColumn("complete", col("loose_regions") == col("usual_regions"))
        .groupBy(CASE_KEYS)
        .agg(
            expr(best_scale_sql),
            F.max(when(col("scale") == WORLD_SCALE, struct("total", "unit"))).alias(
                "world"
            ),
        )
        .select(*CASE_KEYS, "world", "best.*")
    )
