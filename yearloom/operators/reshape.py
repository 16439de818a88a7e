"""Reshape between long format and wide format with one column per variable or year.

Pivots resolve duplicate keys by taking the maximum value. They use conditional aggregation, which needs one
shuffle where ``DataFrame.pivot`` needs two, and combines duplicates on the map side.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    on: str,
    columns: Mapping[str, object],
    *extra_aggs: Column,
) -> DataFrame:
    """Filter to the requested values of ``on`` and pivot them into columns, with one row per ``keys``.

    ``columns`` maps each output column name to the value of ``on`` whose ``value`` it holds.
    ``extra_aggs`` are additional aggregates over the same filtered rows.
    """
    pivot_col, value = col(on), col("value")
    return (
        df.filter(pivot_col.isin(*columns.values()))
        .groupBy(*keys)
        .agg(
            *[
                F.max(when(pivot_col == label, value)).alias(name)
                for name, label in columns.items()
            ],
            *extra_aggs,
        )
    )


def collect_year_vectors(
    points: DataFrame, keys: Sequence[str], years: Iterable[int]
) -> DataFrame:
    """Collect the values for ``years`` into one ``vector`` per ``keys``, dropping series that miss any year."""
    columns = {f"y{year}": year for year in years}
    return drop_nulls(pivot(points, keys, "year", columns), *columns).select(
        *keys, array(*columns).alias("vector")
    )


def melt_years(wide_df: DataFrame, year_cols: Mapping[str, int]) -> DataFrame:
    """Unpivot to ``year`` and ``value`` rows, dropping null values. ``year_cols`` maps column names to years."""
    stack_args = ", ".join(f"{year}, `{column}`" for column, year in year_cols.items())
    id_cols = [f"`{column}`" for column in wide_df.columns if column not in year_cols]
    melted = wide_df.selectExpr(
        *id_cols, f"stack({len(year_cols)}, {stack_args}) AS (year, value)"
    )
    return melted.filter(col("value").isNotNull())


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
