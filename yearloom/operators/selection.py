"""Common filters on the observations table. All of them are pushed down to the Parquet scan."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yearloom.errors import DataError
from yearloom.functions.names import SEPARATOR
from yearloom.vocabulary import (
    CO2,
    CO2_UNIT,
    PRICE_PREFIX,
    PRODUCT_CATEGORIES,
    REGIONAL_SCALE,
    WORLD,
    WORLD_SCALE,
)

# The number of world regions does not grow with the data, so a longer list indicates the wrong input file.
MAX_REGIONS = 10_000


def filter_regional(observations: DataFrame) -> DataFrame:
    """Filter to rows at the ten-region scale."""
    return observations.filter(col("scale") == REGIONAL_SCALE)


def filter_world(observations: DataFrame) -> DataFrame:
    """Filter to world-level rows."""
    return observations.filter((col("scale") == WORLD_SCALE) & (col("region") == WORLD))


def filter_world_co2(observations: DataFrame) -> DataFrame:
    """Filter to world CO2 emissions in the standard unit, which are used to compare runs."""
    return filter_variables(filter_world(observations), [CO2]).filter(
        col("unit") == CO2_UNIT
    )


def filter_product_scope(observations: DataFrame) -> DataFrame:
    """Filter to the rows used by the data products: the ten-region scale and the four lowest warming categories."""
    return filter_regional(observations).filter(
        col("category").isin(*PRODUCT_CATEGORIES)
    )


def filter_additive(observations: DataFrame) -> DataFrame:
    """Filter to variables that can be summed across regions, which excludes prices."""
    return observations.filter(~col("variable").startswith(PRICE_PREFIX))


def filter_variables(observations: DataFrame, variables: Iterable[str]) -> DataFrame:
    """Filter to rows whose variable exactly matches one of ``variables``."""
    return observations.filter(col("variable").isin(*variables))


def filter_topics(observations: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter to rows whose variable is one of ``topics`` or a descendant of one."""
    variable = col("variable")
    prefix_matches = [variable.startswith(topic + SEPARATOR) for topic in topics]
    return observations.filter(reduce(or_, prefix_matches, variable.isin(*topics)))


def collect_region_names(region_list: DataFrame) -> list[str]:
    """Collect the distinct region names to the driver as a sorted list, for use as a literal."""
    rows = region_list.select("region").limit(MAX_REGIONS + 1).collect()
    if len(rows) > MAX_REGIONS:
        raise DataError(f"the region list has more than {MAX_REGIONS} entries")
    return sorted({row.region for row in rows if row.region is not None})
