"""Access to the metal demand table, which another team maintains in an external database."""

import tomllib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearloom.sources.files import Location
from yearloom.sources.schemas import TEXT, conform_to_schema, build_schema
from yearloom.sources.tables import read_table

# The model value for historical data (not a model run), and the subdim value for the total across technologies.
HISTORICAL = "historical"
ALL_TECHNOLOGIES = "total"


def read_demand(
    spark: SparkSession, data_dir: str, source: str | None, *columns: str
) -> DataFrame:
    """Read the given string ``columns`` from the demand table. Access is read-only.

    If ``source`` is None, read the extract in the input directory. Otherwise ``source`` is a Parquet path or a
    ``.toml`` file of Spark JDBC options: ``url``, ``dbtable``, ``user``, ``password`` and, to read a large
    table in parallel, ``partitionColumn`` with its bounds. This keeps credentials in a file secured by the
    operator rather than in code or on the command line.
    """
    if source is None:
        return read_table(spark, data_dir, "element_demand").select(*columns)
    if source.endswith(".toml"):
        jdbc_options = tomllib.loads(Location(spark, source).read_text())
        demand = spark.read.format("jdbc").options(**jdbc_options).load()
    else:
        demand = spark.read.parquet(source)
    return conform_to_schema(
        demand, build_schema(**dict.fromkeys(columns, TEXT)), "demand table"
    )


def filter_demand_by_technology(demand: DataFrame) -> DataFrame:
    """Return per-technology demand rows, excluding stocks, scrap, totals and historical data."""
    is_technology_demand = (col("dim") == "demand") & (
        col("subdim") != ALL_TECHNOLOGIES
    )
    return demand.filter(is_technology_demand & (col("model") != HISTORICAL))


def filter_demand_totals(demand: DataFrame) -> DataFrame:
    """Return the rows with totals across all technologies, excluding historical data."""
    return demand.filter(
        (col("subdim") == ALL_TECHNOLOGIES) & (col("model") != HISTORICAL)
    )
