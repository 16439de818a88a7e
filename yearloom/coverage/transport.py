"""Coverage of detailed transport variables, which limits the granularity of electric vehicle analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    expr,
    inline_outer,
    lit,
)

from yearloom.coverage.checked_products import read_product, transport_runs
from yearloom.operators.runs import distinct_runs, exclude_runs
from yearloom.operators.selection import (
    filter_product_scope,
    filter_variables,
    filter_regional,
)
from yearloom.products.transport import (
    TRANSPORT_PRODUCT,
    transport_electricity,
    transport_inputs,
)
from yearloom.sources.tables import read_table, read_tables
from yearloom.vocabulary import (
    RUN_REGION_KEY,
    RUN_REGION_YEAR_KEY,
    PRODUCT_CATEGORIES,
    RUN_KEY,
    TRANSPORT_VARIABLES,
)

DETAIL_VARIABLES = [
    variable for name, variable in TRANSPORT_VARIABLES.items() if name != "electricity"
]
REPORTERS_VIEW = "transport_reporters"


def find_transport_reporters(observations: DataFrame) -> DataFrame:
    """Return the distinct pairs of run and reported detailed transport variable.

    Vehicle stock is rarely reported, so it is exempt from the category filter.
    """
    is_in_scope = col("category").isin(*PRODUCT_CATEGORIES) | (
        col("variable") == TRANSPORT_VARIABLES["road_stock"]
    )
    return (
        filter_variables(filter_regional(observations), DETAIL_VARIABLES)
        .filter(is_in_scope)
        .select(*RUN_KEY, "variable")
        .distinct()
    )


def compute_detail_coverage(reporters: DataFrame, product_runs: DataFrame) -> DataFrame:
    """Count the runs per detailed variable, overall and within ``product_runs``. Includes unreported variables."""
    runs = (
        reporters.unionByName(
            product_runs.withColumn("in_product", lit(True)), allowMissingColumns=True
        )
        .groupBy(RUN_KEY)
        .agg(
            collect_set("variable").alias("variables"),
            bool_or("in_product").alias("in_product"),
        )
    )

    def build_counts(variable: str) -> Column:
        has_variable = f"array_contains(variables, '{variable}')"
        return expr(
            f"""
            struct('{variable}' AS variable,
                   count_if({has_variable}) AS runs,
                   count(DISTINCT model) FILTER (WHERE {has_variable}) AS models,
                   count_if(in_product AND {has_variable}) AS product_runs_with,
                   count_if(in_product AND NOT {has_variable}) AS product_runs_without)"""
        )

    return runs.agg(array(*map(build_counts, DETAIL_VARIABLES)).alias("counts")).select(
        inline_outer("counts")
    )


def join_transport_product(
    observations: DataFrame, variable: str, product: DataFrame
) -> DataFrame:
    """Left join the observations of ``variable`` to the transport product on run, region and year."""
    value_cols = ["trp_ele_ev", "pas_ele", "fre_ele"]
    return (
        filter_variables(filter_product_scope(observations), [variable])
        .join(
            product.select(*RUN_REGION_YEAR_KEY, *value_cols),
            RUN_REGION_YEAR_KEY,
            "left",
        )
        .select("category", *RUN_REGION_KEY, "unit", "year", "value", *value_cols)
    )


def transport_coverage_audit(
    spark: SparkSession, data_dir: str, product_path: str | None = None
) -> DataFrame:
    """Count the runs that report each detailed transport variable, and compare them with the transport product.

    Also registers the underlying runs as the temporary view ``transport_reporters`` for SQL queries.
    """
    reporters = find_transport_reporters(read_table(spark, data_dir, "observations"))
    reporters.createOrReplaceTempView(REPORTERS_VIEW)
    return compute_detail_coverage(
        reporters, transport_runs(spark, data_dir, product_path)
    )


def transport_runs_without_road_passenger(
    spark: SparkSession, data_dir: str, product_path: str | None = None
) -> DataFrame:
    """List the runs of the transport product that report no road passenger energy."""
    observations = read_table(spark, data_dir, "observations")
    reporting_runs = distinct_runs(
        filter_variables(
            filter_product_scope(observations), [TRANSPORT_VARIABLES["road_passenger"]]
        )
    )
    return exclude_runs(transport_runs(spark, data_dir, product_path), reporting_runs)


def road_freight_side_by_side(
    spark: SparkSession, data_dir: str, product_path: str | None = None
) -> DataFrame:
    """Join reported electric road freight to the transport product to check their consistency."""
    observations = read_table(spark, data_dir, "observations")
    if product_path:
        product = read_product(spark, product_path, TRANSPORT_PRODUCT)
    else:
        lookups = read_tables(spark, data_dir, "run_lists", "region_ratios")
        product = transport_electricity(transport_inputs(observations), *lookups)
    return join_transport_product(
        observations, TRANSPORT_VARIABLES["road_freight_electric"], product
    )
