"""The wide CSV exchange format used by the modelling teams: one row per series and one column per year."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from yearloom.errors import SchemaError
from yearloom.functions.csv_text import parse_decimal
from yearloom.operators.reshape import melt_years
from yearloom.sources.csv_files import read_csv_header, read_csv
from yearloom.sources.schemas import TEXT, build_schema

# Maps the leading ID columns of the CSV header to their names in the observations table.
ID_COLUMN_MAPPING = {
    "Model": "model",
    "Scenario": "scenario",
    "Region": "region",
    "Variable": "variable",
    "Unit": "unit",
}
YEAR_PATTERN = "[0-9]{4}"


def read_wide_csv(spark: SparkSession, path: object) -> DataFrame:
    """Read wide CSV files with a common header and unpivot them to the ID columns, ``year`` and ``value``.

    Year columns are taken from the header, and empty cells are dropped. An invalid year header or a non-numeric
    value fails the job. The schema is not inferred: values are read as strings and parsed strictly, because
    Spark's CSV reader would accept ``NaN``, ``1e999`` or ``7d`` as doubles.
    """
    header = read_csv_header(spark, path)
    id_columns = header[: len(ID_COLUMN_MAPPING)]
    year_columns = header[len(ID_COLUMN_MAPPING) :]
    if id_columns != list(ID_COLUMN_MAPPING) or not year_columns:
        raise SchemaError(
            f"{path}: the header must be {', '.join(ID_COLUMN_MAPPING)} and then the years"
        )
    if invalid_columns := [
        year for year in year_columns if not re.fullmatch(YEAR_PATTERN, year)
    ]:
        raise SchemaError(
            f"{path}: repeated or not a year: {', '.join(invalid_columns)}"
        )

    wide_df = read_csv(spark, path, build_schema(**dict.fromkeys(header, TEXT))).toDF(
        *ID_COLUMN_MAPPING.values(), *year_columns
    )
    long_df = melt_years(wide_df, {year: int(year) for year in year_columns}).filter(
        col("value") != ""
    )
    error_message = format_string(
        "not a number: '%s' in %s, %s, %s, %s, %d",
        "value",
        "model",
        "scenario",
        "region",
        "variable",
        "year",
    )
    return long_df.withColumn(
        "value", coalesce(parse_decimal(col("value")), raise_error(error_message))
    )


def to_exchange_format(
    wide_df: DataFrame, year_columns: Mapping[str, int], *extra_columns: str
) -> DataFrame:
    """Rename and reorder the columns of ``wide_df`` to match the exchange format, followed by ``extra_columns``."""
    return wide_df.select(
        *[col(column).alias(header) for header, column in ID_COLUMN_MAPPING.items()],
        *[
            col(column).alias(str(year_columns[column]))
            for column in sorted(year_columns, key=year_columns.get)
        ],
        *extra_columns,
    )
