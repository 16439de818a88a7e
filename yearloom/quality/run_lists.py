"""Validate the manually maintained run lists and corrections against the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    lit,
    shiftright,
    when,
)

from yearloom.operators.graphs import follow_links
from yearloom.operators.reshape import pivot, drop_nulls
from yearloom.operators.runs import flag_members, get_run_list_entries, without_excluded
from yearloom.operators.selection import filter_product_scope, collect_region_names
from yearloom.products.capacity import flag_wind_as_onshore
from yearloom.session import run_concurrently
from yearloom.sources.csv_files import publish_csv
from yearloom.sources.tables import Workspace, read_table, read_tables
from yearloom.vocabulary import (
    CAPACITY_VARIABLES,
    GDP,
    RUN_REGION_KEY,
    RUN_REGION_YEAR_KEY,
    POPULATION,
    RUN_KEY,
    RUN_LISTS,
)


def derive_run_list_entries(
    observations: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Derive the expected run list entries from the observations.

    A run belongs in ``exclude`` if it lacks a listed region, in ``fill`` if it never has GDP and population for the
    same region and year, and in ``wind`` if it reports total wind capacity but neither onshore nor offshore.
    """
    inputs = filter_product_scope(observations)
    variable = col("variable")
    # Encode years as one bitmask per 64-year block, so the same scan detects whether GDP and population share a year.
    year_bit = expr("IF(value IS NULL, 0L, shiftleft(1L, coalesce(year, 0) & 63))")
    gdp_mask, population_mask = (
        bit_or(when(variable == name, year_bit).otherwise(0))
        for name in (GDP, POPULATION)
    )
    block_flags = inputs.groupBy(*RUN_REGION_KEY, shiftright("year", 6)).agg(
        bool_or(variable == CAPACITY_VARIABLES["wind"]).alias("has_wind"),
        bool_or(
            variable.isin(CAPACITY_VARIABLES["onshore"], CAPACITY_VARIABLES["offshore"])
        ).alias("has_wind_parts"),
        (gdp_mask.bitwiseAND(population_mask) != 0).alias("has_income"),
    )
    return (
        block_flags.groupBy(RUN_KEY)
        .agg(
            (
                count_distinct(when(col("region").isin(*regions), col("region")))
                < len(regions)
            ).alias("exclude"),
            (bool_or("has_wind") & ~bool_or("has_wind_parts")).alias("wind"),
            (~bool_or("has_income")).alias("fill"),
        )
        .unpivot(RUN_KEY, list(RUN_LISTS), "list_name", "needed")
        .filter("needed")
        .select("list_name", *RUN_KEY)
    )


def compare_run_lists(derived_entries: DataFrame, run_lists: DataFrame) -> DataFrame:
    """Flag each entry as derived from the data (``needed``), present in ``run_lists`` (``listed``) or both."""
    listed_entries = run_lists.filter(col("list_name").isin(*RUN_LISTS)).dropna()
    entries = derived_entries.withColumn("derived", lit(True)).unionByName(
        listed_entries.withColumn("derived", lit(False))
    )
    return entries.groupBy("list_name", *RUN_KEY).agg(
        bool_or("derived").alias("needed"), bool_or(~col("derived")).alias("listed")
    )


def summarize_relabelled_runs(
    observations: DataFrame, run_lists: DataFrame
) -> DataFrame:
    """Count, per run, the wind capacity points relabelled as onshore and their collisions with existing points."""
    columns = {name: CAPACITY_VARIABLES[name] for name in ("wind", "onshore")}
    points = drop_nulls(
        pivot(
            filter_product_scope(observations), RUN_REGION_YEAR_KEY, "variable", columns
        ),
        "wind",
    )
    runs = points.groupBy(RUN_KEY).agg(
        count("*").alias("relabelled"), count("onshore").alias("collisions")
    )
    relabelled_runs = flag_wind_as_onshore(
        without_excluded(runs, run_lists), run_lists
    ).filter("wind_as_onshore")
    return flag_members(
        relabelled_runs, get_run_list_entries(run_lists, "wind"), RUN_KEY, "pair_listed"
    ).select(*RUN_KEY, "pair_listed", "relabelled", "collisions")


def correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve each correction to the first source in its chain that is not itself corrected."""
    edges = corrections.selectExpr(
        "struct(model, target_scenario AS scenario) AS node",
        "struct(model, source_scenario AS scenario) AS next",
    )
    return follow_links(edges).selectExpr(
        "node.model",
        "node.scenario AS target_scenario",
        "end.scenario AS final_source",
        "int(hops) AS hops",
        "end IS NULL AS in_loop",
    )


def publish_run_lists(workspace: Workspace, entries: DataFrame) -> dict[str, str]:
    """Publish each run list as CSV in its own directory under ``derived_run_lists``, and return the paths by name."""

    def publish_list(name: str) -> str:
        return str(
            publish_csv(
                get_run_list_entries(entries, name),
                workspace.output / "derived_run_lists" / name,
            )
        )

    return dict(
        zip(RUN_LISTS, run_concurrently(workspace.spark, publish_list, RUN_LISTS))
    )


def run_list_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the exclusion, fill and wind lists from the data, and compare them with the imported lists.

    The derived lists are also published as CSV files under ``derived_run_lists``, ready to use as build inputs.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    derived_entries = derive_run_list_entries(
        workspace.table("observations"),
        collect_region_names(workspace.table("region_list")),
    )
    audit = workspace.dataset("run_list_audit").write(
        compare_run_lists(derived_entries, workspace.table("run_lists"))
    )
    publish_run_lists(workspace, audit.filter("needed"))
    return audit


def wind_relabel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runs affected by wind relabelling, to find unlisted runs and duplicated onshore capacity."""
    return summarize_relabelled_runs(
        *read_tables(spark, data_dir, "observations", "run_lists")
    )


def resolve_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve corrections to their final source and detect cycles, since the supply product follows only one hop."""
    return correction_chains(read_table(spark, data_dir, "run_corrections"))
