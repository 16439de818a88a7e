"""Look up, filter and exclude runs.

Tables with one row per run grow with the database, so none of these joins has a broadcast hint.
Spark broadcasts them while they are small and otherwise shuffles, splitting skewed partitions.
Only ``stage_runs`` requests a broadcast, after estimating the size of the runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from yearloom.operators.partitioning import prepare_lookup, broadcast_if_small
from yearloom.sources.scratch import stage
from yearloom.vocabulary import RATED_CATEGORIES, RUN_KEY


def distinct_runs(rows: DataFrame) -> DataFrame:
    return rows.select(RUN_KEY).distinct()


def get_run_list_entries(run_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the raw entries of a run list, including incomplete keys and duplicates."""
    return run_lists.filter(col("list_name") == list_name).select(RUN_KEY)


def get_listed_runs(run_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct runs in a run list, dropping incomplete keys."""
    return get_run_list_entries(run_lists, list_name).dropna().distinct()


def stage_runs(runs: DataFrame) -> DataFrame:
    """Stage runs used to filter points, broadcasting them if small enough to avoid shuffling the points."""
    return broadcast_if_small(stage(runs))


def filter_to_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return rows.join(prepare_lookup(runs), RUN_KEY, "left_semi")


def exclude_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return rows.join(prepare_lookup(runs), RUN_KEY, "left_anti")


def without_excluded(rows: DataFrame, run_lists: DataFrame) -> DataFrame:
    """Drop the runs on the ``exclude`` list, which lack some of the regions."""
    return exclude_runs(rows, get_listed_runs(run_lists, "exclude"))


def with_category(rows: DataFrame, run_categories: DataFrame) -> DataFrame:
    """Set ``category`` to the current category of each row's run, or null if it has none."""
    return rows.drop("category").join(run_categories, RUN_KEY, "left")


def get_categorized_runs(run_categories: DataFrame) -> DataFrame:
    """Return the runs assigned to a warming category, with their ``category``."""
    return run_categories.filter(col("category").isin(*RATED_CATEGORIES))


def get_known_families(run_families: DataFrame) -> DataFrame:
    """Return one row per run whose socio-economic family ``ssp`` is known."""
    return run_families.filter(col("ssp").isNotNull()).distinct()


def flag_members(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row has a match in ``members`` on ``keys``."""
    member_keys = members.select(*keys).distinct().withColumn(flag_col, lit(True))
    return rows.join(prepare_lookup(member_keys), list(keys), "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )
