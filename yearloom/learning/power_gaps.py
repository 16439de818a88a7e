"""Business-as-usual counterfactuals for runs that report only power-sector emissions or only power supply."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when

from yearloom.operators.counterfactual import business_as_usual, with_peak_intensity
from yearloom.operators.partitioning import prepare_lookup, broadcast_if_small, spread
from yearloom.operators.reshape import pivot, drop_nulls
from yearloom.operators.runs import get_known_families
from yearloom.products.emissions import EMISSIONS_PRODUCT
from yearloom.products.product import publish_report
from yearloom.products.supply import SUPPLY_PRODUCT
from yearloom.sources.scratch import stage
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import (
    ELECTRICITY,
    RUN_REGION_KEY,
    RUN_REGION_YEAR_KEY,
    RUN_KEY,
)

_QUANTITIES = ("co2", "supply")
_PEER_KEYS = ["ssp", "region", "year"]


def join_yearly_power(
    emissions: DataFrame, supply: DataFrame, run_families: DataFrame
) -> DataFrame:
    """Combine yearly ``co2`` and ``supply`` with the run's ``ssp`` and flag the quantity to impute.

    ``filled`` names the quantity that is missing in every year for the run and region, or is "none".
    """
    long_df = (
        emissions.withColumnRenamed("scope", "variable")
        .unionByName(supply)
        .filter(col("value").isNotNull())
    )
    # The products have one row per key, so map-side aggregation would not shrink this shuffle, which the window reuses.
    # Yearly rows compress so well that partitions sized by shuffle bytes would hold millions of rows.
    wide_df = pivot(
        spread(long_df, RUN_REGION_KEY),
        RUN_REGION_YEAR_KEY,
        "variable",
        {"co2": "ele", "supply": ELECTRICITY},
    )
    missing_quantities = [
        when(count(name).over(Window.partitionBy(RUN_REGION_KEY)) == 0, name)
        for name in _QUANTITIES
    ]
    families = broadcast_if_small(stage(get_known_families(run_families)))
    return wide_df.withColumn(
        "filled", coalesce(*missing_quantities, lit("none"))
    ).join(families, RUN_KEY, "left")


def impute_missing_years(yearly_power: DataFrame) -> DataFrame:
    """Impute missing series with the family mean and return only the affected rows, with the number of ``donors``."""
    family_means = (
        yearly_power.filter(col("ssp").isNotNull())
        .unpivot(_PEER_KEYS, list(_QUANTITIES), "filled", "value")
        .groupBy(*_PEER_KEYS, "filled")
        .agg(avg("value").alias("mean"), count("value").alias("donors"))
    )
    incomplete = yearly_power.filter(col("filled") != "none").join(
        prepare_lookup(family_means), [*_PEER_KEYS, "filled"], "left"
    )
    return incomplete.withColumns(
        {name: coalesce(name, "mean") for name in _QUANTITIES}
    ).drop("mean")


def find_unfilled_series(imputed: DataFrame) -> DataFrame:
    """Return the series still missing some or all of their ``years`` after imputation, with the ``reason``."""
    reason = when(col("ssp").isNull(), "no_family").otherwise("no_donors")
    return (
        imputed.groupBy(
            *RUN_REGION_KEY, col("filled").alias("missing"), reason.alias("reason")
        )
        .agg(
            count("*").alias("years"),
            expr("count_if(co2 IS NULL OR supply IS NULL) AS unfilled_years"),
        )
        .filter(col("unfilled_years") > 0)
    )


def infill_power_counterfactual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute business as usual for runs with only power emissions or only power supply, using mean imputation.

    The emissions product has ``ele_bau`` only where a run reports both. Here the missing series is imputed with the
    mean over runs in the same socio-economic family, region and year. Results for runs with both series match the
    product. Series with no family or no donor are written to the ``unfilled_series`` report.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    yearly_power = stage(
        join_yearly_power(
            EMISSIONS_PRODUCT.provide(workspace),
            SUPPLY_PRODUCT.read(workspace),
            workspace.table("run_families"),
        )
    )
    imputed = stage(impute_missing_years(yearly_power))
    publish_report(
        workspace,
        "infill_power_counterfactual",
        "unfilled_series",
        find_unfilled_series(imputed),
    )
    combined = yearly_power.filter(col("filled") == "none").unionByName(
        imputed, allowMissingColumns=True
    )
    return with_peak_intensity(
        spread(drop_nulls(combined, *_QUANTITIES), RUN_REGION_KEY),
        RUN_REGION_KEY,
        {"ele": _QUANTITIES},
    ).select(
        *RUN_REGION_YEAR_KEY,
        *_QUANTITIES,
        "filled",
        "donors",
        business_as_usual("ele", "supply").alias("bau")
    )
