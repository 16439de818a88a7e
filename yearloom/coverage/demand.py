"""Check whether the products cover the runs used by the metal demand study.

Pass ``product_path`` to check a written product. Pass ``demand_source`` to read the demand table from a source
other than the input directory; see ``read_demand``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from yearloom.coverage.checked_products import (
    emissions_runs,
    supply_runs,
    transport_runs,
)
from yearloom.operators.runs import (
    distinct_runs,
    flag_members,
    filter_to_runs,
    exclude_runs,
)
from yearloom.operators.selection import filter_variables, filter_regional
from yearloom.products.emissions import select_scope_inputs, scope_name
from yearloom.sources.demand import (
    filter_demand_by_technology,
    filter_demand_totals,
    read_demand,
)
from yearloom.sources.tables import read_table
from yearloom.vocabulary import CAPTURE_SCOPES, RUN_KEY, SCOPES


def demand_runs_without_transport(
    spark: SparkSession,
    data_dir: str,
    product_path: str | None = None,
    demand_source: str | None = None,
) -> DataFrame:
    """List the runs in the demand table that are missing from the transport product."""
    demand_runs = distinct_runs(read_demand(spark, data_dir, demand_source, *RUN_KEY))
    return exclude_runs(demand_runs, transport_runs(spark, data_dir, product_path))


def supply_demand_overlap(
    spark: SparkSession,
    data_dir: str,
    product_path: str | None = None,
    demand_source: str | None = None,
) -> DataFrame:
    """List the runs present in both the supply product and the demand table's totals."""
    totals = filter_demand_totals(
        read_demand(spark, data_dir, demand_source, "subdim", *RUN_KEY)
    )
    return filter_to_runs(
        supply_runs(spark, data_dir, product_path), distinct_runs(totals)
    )


def emissions_demand_coverage(
    spark: SparkSession,
    data_dir: str,
    product_path: str | None = None,
    demand_source: str | None = None,
) -> DataFrame:
    """Count the demand runs in total, with emissions data, and with fossil power carbon capture data."""
    demand = filter_demand_by_technology(
        read_demand(spark, data_dir, demand_source, "dim", "subdim", *RUN_KEY)
    )
    capture = filter_variables(
        filter_regional(read_table(spark, data_dir, "observations")),
        [CAPTURE_SCOPES["ccs_ele"]],
    )
    runs = flag_members(
        distinct_runs(demand).dropna(),
        emissions_runs(spark, data_dir, product_path),
        RUN_KEY,
        "emits",
    )
    return flag_members(runs, capture, RUN_KEY, "captures").agg(
        count("*").alias("demand_runs"),
        count_if("emits").alias("with_emissions"),
        count_if("captures").alias("with_ccs_ele"),
    )


def emission_scope_coverage(
    spark: SparkSession, data_dir: str, demand_source: str | None = None
) -> DataFrame:
    """For each of the seven scopes, count the runs that report it and the demand runs with and without it.

    Uses the observations because the emissions product has every scope for every run, so it cannot show which
    zeros and nulls were filled in.
    """
    demand = filter_demand_by_technology(
        read_demand(spark, data_dir, demand_source, "dim", "subdim", *RUN_KEY)
    )
    demand_runs = distinct_runs(demand).dropna()
    run_variables = (
        select_scope_inputs(read_table(spark, data_dir, "observations"))
        .select(*RUN_KEY, "variable")
        .distinct()
    )
    counts = (
        flag_members(run_variables, demand_runs, RUN_KEY, "in_demand")
        .groupBy(scope_name().alias("scope"))
        .agg(count("*").alias("runs"), count_if("in_demand").alias("demand_runs_with"))
    )
    scopes = spark.range(1).select(explode(lit(list(SCOPES))).alias("scope"))
    missing_count = demand_runs.agg(count("*")).scalar() - col("demand_runs_with")
    return (
        scopes.join(counts, "scope", "left")
        .fillna(0)
        .withColumn("demand_runs_without", missing_count)
    )
