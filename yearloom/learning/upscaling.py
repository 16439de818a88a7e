"""Aggregation of ten-region values to the coarser regions that a run does not report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count_if, when

from yearloom.learning.membership import load_or_infer_membership
from yearloom.operators import strips
from yearloom.operators.partitioning import broadcast_if_small, spread
from yearloom.operators.selection import filter_additive, collect_region_names
from yearloom.products.product import publish_report
from yearloom.session import release_unused_resources
from yearloom.sources.scratch import staged
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import (
    COARSE_SCALES,
    REGIONAL_SCALE,
    REST_OF_WORLD,
    RUN_KEY,
    SERIES_KEY,
    WORLD,
    WORLD_SCALE,
)


def build_upscaling_targets(membership: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Return one row per ``member`` of each coarse region and of the world, with the ``required`` member count."""
    world_rows = [
        (WORLD_SCALE, WORLD, member) for member in sorted({*regions, REST_OF_WORLD})
    ]
    world = membership.sparkSession.createDataFrame(
        world_rows, "scale string, region string, member string"
    )
    required_count = count_if(col("member") != REST_OF_WORLD).over(
        Window.partitionBy("scale", "region")
    )
    return (
        membership.select(world.columns)
        .union(world)
        .withColumn("required", required_count)
    )


def sum_member_regions(observations: DataFrame, targets: DataFrame) -> DataFrame:
    """Sum member values for each unobserved target key, requiring every member except the rest of the world.

    ``unit`` and ``other_unit`` are the min and max unit among the values. Observed keys go through the same
    aggregation as the values, which avoids joining two large tables. Strips are partitioned by run and variable
    before the join fans them out to their targets, so neither the copies nor individual points are shuffled.
    """
    points = filter_additive(observations).filter(
        col("scale").isin(REGIONAL_SCALE, *COARSE_SCALES)
    )
    series = strips.keep_max_per_year(
        spread(strips.pack(points, [*SERIES_KEY, "unit"]), [*RUN_KEY, "variable"]),
        SERIES_KEY,
        "unit",
    )
    targets = broadcast_if_small(
        targets.withColumnsRenamed({"scale": "target_scale", "region": "target"})
    )
    member = col("member")
    year_mask = strips.non_null_year_mask("value")
    sums_by_unit = (
        series.join(
            targets,
            (col("scale") == REGIONAL_SCALE) & (col("region") == member),
            "left",
        )
        .filter(member.isNotNull() | (col("scale") != REGIONAL_SCALE))
        .withColumns(
            {
                "scale": coalesce("target_scale", "scale"),
                "region": coalesce("target", "region"),
            }
        )
        .groupBy(*SERIES_KEY, "origin", "unit")
        .agg(
            strips.agg_across_strips("sum", "value").alias("value"),
            strips.agg_across_strips("count", "value").alias("members"),
            F.max("required").alias("required"),
            bit_or(when(member.isNull(), year_mask).otherwise(0)).alias("observed"),
            bit_or(when(member == REST_OF_WORLD, year_mask).otherwise(0)).alias(
                "with_rest"
            ),
        )
    )
    sums = sums_by_unit.groupBy(*SERIES_KEY, "origin").agg(
        strips.agg_across_strips("sum", "value").alias("value"),
        strips.agg_across_strips("sum", "members").alias("members"),
        strips.agg_across_labels("min", "unit", "value").alias("unit"),
        strips.agg_across_labels("max", "unit", "value").alias("other_unit"),
        F.max("required").alias("required"),
        *(bit_or(mask).alias(mask) for mask in ("observed", "with_rest")),
    )
    return (
        strips.unpack(
            sums,
            "value",
            "members",
            "unit",
            "other_unit",
            masks=["observed", "with_rest"],
        )
        .filter("NOT observed AND members - int(with_rest) = required")
        .select(*SERIES_KEY, "unit", "other_unit", "year", "value", "members")
    )


def upscale_regional_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ten-region values into a run's missing r5, r6 and world values, so those scales also cover the run.

    Membership comes from ``infer_region_membership``. Prices are excluded because they are not additive. Duplicate
    keys keep their maximum value. Nothing is converted or interpolated, so values with mixed units produce no sum and
    are listed in the ``mixed_units`` report. The sums are published as ``upscaled_observations``, partitioned by scale.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    targets = build_upscaling_targets(
        load_or_infer_membership(workspace),
        collect_region_names(workspace.table("region_list")),
    )
    units_match = col("unit").eqNullSafe(col("other_unit"))
    with staged(spark, targets) as targets, staged(
        spark, sum_member_regions(workspace.table("observations"), targets)
    ) as sums:
        release_unused_resources(spark)
        publish_report(
            workspace,
            "upscale_regional_runs",
            "mixed_units",
            sums.filter(~units_match).drop("value"),
        )
        return workspace.dataset("upscaled_observations").write(
            sums.filter(units_match).drop("other_unit"), "scale"
        )
