"""Infer which of the ten regions make up each coarse region, using the runs that report both scales."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
)

from yearloom.errors import DataError
from yearloom.functions.numeric import EPSILON
from yearloom.operators.partitioning import spread
from yearloom.operators.reshape import pivot
from yearloom.operators.runs import distinct_runs, filter_to_runs, stage_runs
from yearloom.operators.selection import (
    filter_additive,
    collect_region_names,
    filter_regional,
)
from yearloom.operators.series import max_value_per_year
from yearloom.session import register_pickle_by_value
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import REST_OF_WORLD, RUN_KEY, SERIES_KEY

register_pickle_by_value(__name__)

# The subset search is exhaustive, so each additional candidate doubles the cost.
MAX_CANDIDATES = 20

_CASE_KEYS = [*RUN_KEY, "variable", "year"]
_COARSE_REGION_KEYS = ["scale", "region"]
_MAX_ERRORS_PER_CHUNK = 1 << 16
_INPUT_TABLES = ("observations", "region_list")


def build_membership_cases(
    observations: DataFrame, regions: Sequence[str], candidates: Sequence[str]
) -> DataFrame:
    """Join each coarse ``value`` to the candidates' values (``parts``), dropping cases that lack any of ``regions``."""
    observations = filter_additive(observations)
    coarse = observations.where(col("scale").isin("r5", "r6"))
    columns = {f"part_{i}": candidate for i, candidate in enumerate(candidates)}
    regional = pivot(
        filter_to_runs(
            filter_regional(observations), stage_runs(distinct_runs(coarse))
        ),
        _CASE_KEYS,
        "region",
        columns,
    )
    parts = [
        col(column) if name in regions else coalesce(column, lit(0.0))
        for column, name in columns.items()
    ]
    cases = (
        max_value_per_year(coarse, SERIES_KEY)
        .join(regional, _CASE_KEYS, "left")
        .withColumn("parts", array(*parts))
    )
    complete_cases = cases.where("forall(parts, part -> part IS NOT NULL)")
    return spread(complete_cases, _CASE_KEYS).select(
        *_COARSE_REGION_KEYS, "value", "parts"
    )


def select_best_members(cases: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """For each coarse region, select the subset of the sorted ``candidates`` whose sum has the lowest mean error.

    Tasks pre-aggregate the errors over their own cases, so only one sum per task and subset is shuffled. Ties are
    broken by smallest subset, then by member names. Returns one row per member.
    """
    if len(candidates) > MAX_CANDIDATES:
        raise DataError(f"cannot try every set of {len(candidates)} regions")
    schema = "scale string, region string, cases long, sets array<long>, errors array<double>"
    errors = (
        cases.mapInPandas(partial(_sum_subset_errors, len(candidates)), schema)
        .select("*", posexplode("errors").alias("precedence", "error"))
        .groupBy(
            *_COARSE_REGION_KEYS, "precedence", expr("sets[precedence] AS members")
        )
        .agg(
            F.sum("cases").alias("cases"),
            (F.sum("error") / F.sum("cases")).alias("mean_error"),
        )
    )
    return (
        errors.withColumn(
            "least_error",
            F.min("mean_error").over(Window.partitionBy(_COARSE_REGION_KEYS)),
        )
        .where(col("mean_error") <= col("least_error") + EPSILON)
        .groupBy(_COARSE_REGION_KEYS)
        .agg(
            min_by(struct("members", "cases", "mean_error"), "precedence").alias("best")
        )
        .select(
            *_COARSE_REGION_KEYS,
            "best.*",
            posexplode(lit(list(candidates))).alias("bit", "member"),
        )
        .where("getbit(members, bit) = 1")
        .select(*_COARSE_REGION_KEYS, "member", "cases", "mean_error")
    )


def _sum_subset_errors(
    size: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield one row per batch and coarse region with all subset bitmasks, in tie-break order, and their error sums."""
    bits = 1 << np.arange(size)
    subset_masks = np.array(
        [
            sum(subset)
            for count in range(1, size + 1)
            for subset in combinations(bits, count)
        ]
    )
    indicator_matrix = (subset_masks & bits[:, None] > 0).astype(float)
    chunk_size = max(_MAX_ERRORS_PER_CHUNK // len(subset_masks), 1)
    for batch in batches:
        for (scale, region), cases in batch.groupby(_COARSE_REGION_KEYS):
            parts = np.stack(cases["parts"])
            values = cases[["value"]].to_numpy()
            total_errors = np.zeros(len(subset_masks))
            for start in range(0, len(cases), chunk_size):
                sums = parts[start : start + chunk_size] @ indicator_matrix
                expected = values[start : start + chunk_size]
                with np.errstate(invalid="ignore"):
                    errors = np.abs(sums - expected) / (np.abs(sums) + np.abs(expected))
                total_errors += np.where(errors >= EPSILON, errors, 0).sum(axis=0)
            yield pd.DataFrame(
                {
                    "scale": scale,
                    "region": region,
                    "cases": len(cases),
                    "sets": [subset_masks],
                    "errors": [total_errors],
                }
            )


def load_or_infer_membership(workspace: Workspace) -> DataFrame:
    """Load the ``region_membership`` dataset, inferring it first if it is missing or its inputs have changed."""
    dataset = workspace.dataset("region_membership")
    fingerprints = [workspace.fingerprint(name) for name in _INPUT_TABLES]
    if (dataset.marker() or {}).get("source") == fingerprints:
        return dataset.read()
    observations, region_list = workspace.tables(*_INPUT_TABLES)
    regions = collect_region_names(region_list)
    candidates = sorted({*regions, REST_OF_WORLD})
    return dataset.write(
        select_best_members(
            build_membership_cases(observations, regions, candidates), candidates
        ),
        source=fingerprints,
    )


def infer_region_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer which of the ten regions make up each r5 and r6 region and publish the result as ``region_membership``.

    A subset's error for one run, variable and year is |sum - value| / (|sum| + |value|). Prices are excluded because
    they are not additive. The rest of the world is also a candidate and defaults to 0 where a run does not report it.
    """
    return load_or_infer_membership(Workspace(spark, data_dir, output_dir))
