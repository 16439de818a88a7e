"""Compare the distributed operators with brute-force results on skewed inputs (one key has a third of the rows)."""

import math
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, desc, lit

from tests.tables import START_TIME
from yearloom.errors import DataError
from yearloom.functions.numeric import ieee_divide
from yearloom.operators.balancing import balance_matrix
from yearloom.operators.graphs import connected_components, follow_links
from yearloom.operators.neighbours import (
    MAX_LEAF_SIZE,
    NUM_TREES,
    partition_into_leaves,
    nearest_neighbours,
)
from yearloom.operators.overlap import (
    band_buckets,
    candidate_pairs,
    find_overlapping_sets,
)
from yearloom.operators.percentiles import exact_percentiles
from yearloom.operators.reshape import drop_nulls
from yearloom.operators.sampling import stratified_sample_runs
from yearloom.operators.series import (
    find_conflicting_keys,
    max_value_per_year,
    require_unique_years,
)
from yearloom.operators.versions import build_value_versions


@pytest.fixture
def chance():
    return np.random.default_rng(11)


def test_division_by_zero_returns_inf_or_nan_and_survives_drop_nulls(spark):
    operands_df = spark.createDataFrame(
        [(6.0, 3.0), (2.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 0.0), (1.0, None)],
        ["a", "b"],
    )
    quotients_df = drop_nulls(
        operands_df.select(ieee_divide(col("a"), col("b")).alias("q")), "q"
    )
    assert [str(row.q) for row in quotients_df.collect()] == [
        "2.0",
        "inf",
        "-inf",
        "nan",
    ]


def test_yearly_max_and_conflicts_match_pandas_over_wide_year_range(spark, chance):
    points = pd.DataFrame(
        {"name": chance.integers(0, 3, 4000), "year": chance.integers(-50, 3000, 4000)}
    )
    points["value"] = chance.integers(0, 3, len(points)).astype(float)
    df = spark.createDataFrame(points, "name int, year int, value double")
    by_key = points.groupby(["name", "year"])["value"]
    max_values = {
        (name, year): value
        for name, year, value in max_value_per_year(df, ["name"]).collect()
    }
    assert max_values == by_key.max().to_dict()
    conflicts = {
        (row.name, row.year) for row in find_conflicting_keys(df, ["name"]).collect()
    }
    assert conflicts == {
        key for key, num_distinct in by_key.nunique().items() if num_distinct > 1
    }


def test_require_unique_years_rejects_duplicates(spark):
    unique_df = spark.range(1900, 2200).selectExpr("1 AS name", "int(id) AS year")
    require_unique_years(unique_df, ["name"])
    with pytest.raises(DataError, match="not unique"):
        require_unique_years(unique_df.union(unique_df.where("year = 2047")), ["name"])


def test_percentiles_are_exact(spark, chance):
    groups = {
        "large": chance.lognormal(0, 3, 60_000),
        "tied": np.concatenate([np.zeros(10_000), chance.normal(size=20_000)]),
        "coarse": chance.integers(0, 4, 1000).astype(float),
        **{f"few {size}": chance.normal(size=size) for size in (1, 2, 3, 4, 21)},
    }
    df = spark.createDataFrame(
        pd.concat(
            pd.DataFrame({"name": name, "value": v}) for name, v in groups.items()
        )
    )
    fractions = {"least": 0.0, "p05": 0.05, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    rows = exact_percentiles(df, ["name"], fractions).collect()
    assert {row.name: row.n for row in rows} == {
        name: len(v) for name, v in groups.items()
    }
    for name, _, *percentiles in rows:
        assert percentiles == pytest.approx(
            np.quantile(groups[name], list(fractions.values())), rel=1e-10
        )


def test_stratified_sample_has_exact_sizes_and_is_deterministic_and_uniform(spark):
    runs_df = spark.range(9000).selectExpr(
        "'m' AS model", "string(id) AS scenario", "nullif(least(id % 7, 2), 0) AS class"
    )

    def collect_sample(df, seed):
        sampled_df = stratified_sample_runs(
            df, col("class"), lambda size: ceil(size / 10), seed
        ).where("drawn")
        return (
            sampled_df.toPandas()
            .astype({"scenario": int})
            .sort_values("scenario", ignore_index=True)
        )

    sample = collect_sample(runs_df, seed=1)
    strata = sample.groupby("class", dropna=False)["stratum_runs"]
    assert strata.first().sum() == 9000
    assert list(strata.size()) == [math.ceil(size / 10) for size in strata.first()]
    assert sample.equals(
        collect_sample(runs_df.orderBy(desc("scenario")).repartition(5), seed=1)
    )
    assert (
        len(set(sample["scenario"]) & set(collect_sample(runs_df, seed=2)["scenario"]))
        < 150
    )
    assert sample["scenario"].mean() == pytest.approx(4500, abs=350)


def test_follow_links_finds_terminal_nodes_and_detects_cycles(spark, chance):
    links = {node: node + 1 for node in range(130)}
    links |= {200: 200, 201: 202, 202: 201} | {
        node: node - 1 for node in range(203, 260)
    }
    links |= {node: 50 for node in range(300, 450)}
    links |= {node: int(chance.integers(500, 620)) for node in range(500, 600)}

    def traverse(node):
        for hops in range(1, len(links) + 1):
            if (node := links[node]) not in links:
                return node, hops
        return None, None

    result_df = follow_links(
        spark.createDataFrame(list(links.items()), ["node", "next"])
    )
    assert sorted(result_df.collect()) == [
        (node, *traverse(node)) for node in sorted(links)
    ]


def test_connected_components_of_path_star_and_random_graphs(spark, chance):
    path = chance.permutation(200).tolist()
    edges = [
        *zip(path, path[1:]),
        *[(399, leaf) for leaf in range(200, 399)],
        (900, 900),
    ]
    edges += chance.integers(400, 700, (200, 2)).tolist()
    roots = {node: node for edge in edges for node in edge}
    for a, b in edges:
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    components_df = connected_components(spark.createDataFrame(edges, ["a", "b"]))
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("items", [1, 4, 900])
def test_nearest_neighbours_are_exact_on_small_input_with_duplicates_ties_and_outliers(
    spark, chance, items
):
    vectors = chance.integers(0, 12, (items, 3)).astype(float)
    vectors[::3] = 5
    vectors[1::50] *= 1000
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), ["id", "vector"])
    expected = []
    for item, vector in enumerate(vectors):
        neighbours = sorted(
            (dist, other)
            for other, dist in enumerate(np.linalg.norm(vectors - vector, axis=1))
            if other != item
        )
        expected += [
            (item, position, other, dist)
            for position, (dist, other) in enumerate(neighbours[:5], start=1)
        ]
    assert sorted(nearest_neighbours(df, 3, 5, leaf_sites=900).collect()) == expected


def test_approximate_neighbours_are_close_to_exact_on_large_input(spark, chance):
    vectors = chance.normal(size=(12_000, 9))
    vectors[::3] *= 0.01
    vectors[1::100, 4] *= 1000
    df = spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "vector": list(vectors)})
    )
    actual = (
        nearest_neighbours(df, 9, 5)
        .toPandas()
        .pivot(index="id", columns="position", values="distance")
    )
    assert actual.shape == (len(vectors), 5) and actual.notna().all(axis=None)
    exact = np.array(
        [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[1:6]
            for vector in vectors[:1000]
        ]
    )
    assert (actual.to_numpy()[:1000] <= 1.1 * exact).mean() >= 0.97


def test_comparisons_per_point_do_not_grow_with_input_size(spark):
    def count_comparisons_per_point(num_points):
        vector = array(*(F.hash("id", lit(axis)) / 1e9 for axis in range(9)))
        points_df = spark.range(num_points).select(
            col("id").alias("site"), vector.alias("vector")
        )
        leaves_df = partition_into_leaves(points_df, 9, MAX_LEAF_SIZE)
        leaf_sizes = leaves_df.groupBy("cell").count().toPandas()["count"]
        assert (
            leaf_sizes.max() <= MAX_LEAF_SIZE
            and leaf_sizes.sum() == NUM_TREES * num_points
        )
        return (leaf_sizes**2).sum() / num_points

    assert count_comparisons_per_point(70_000) <= 1.2 * count_comparisons_per_point(
        2000
    )


def test_estimates_jaccard_similarity_of_sets_much_larger_than_sketches(spark):
    ranges = {
        "a": (0, 60_000),
        "b": (0, 60_000),
        "c": (14_000, 74_000),
        "d": (2000, 61_000),
        "e": (55_000, 99_000),
    }
    ranges |= {"tiny": (0, 2), "small": (0, 3), "single": (2, 3)}
    sets = {name: set(range(*bounds)) for name, bounds in ranges.items()}
    ranges_df = spark.createDataFrame(
        [(name, *bounds) for name, bounds in ranges.items()], ["name", "low", "high"]
    )
    result_df = find_overlapping_sets(
        ranges_df.selectExpr("name", "explode(sequence(low, high - 1)) AS member"), 0.5
    )
    jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    expected = {pair: overlap for pair, overlap in jaccard.items() if overlap > 0.5}
    assert {(a, b): overlap for a, b, overlap in result_df.collect()} == pytest.approx(
        expected, abs=0.04
    )


def test_low_similarity_sets_yield_few_candidate_pairs(spark):
    members_df = (
        spark.range(60 * 300)
        .selectExpr("id div 300 AS name", "id % 300 AS member")
        .where("hash(id) % 3 = 0")
    )
    sets_df = band_buckets(members_df).selectExpr(
        "name AS signature", "100 AS size", "buckets"
    )
    assert candidate_pairs(sets_df, 0.5).where(
        "signature_a < signature_b"
    ).count() < 0.25 * math.comb(60, 2)


def test_balancing_matches_marginals_for_nearly_decomposable_matrices(spark, chance):
    spread = np.repeat([0.5, 3, 8], 200)
    matrices = 10 ** (spread[:, None, None] * chance.uniform(-1, 1, (600, 4, 3)))
    matrices[0] = np.eye(4, 3) + 1e-9
    weights = matrices.sum(axis=2)
    col_sums = 10 ** (spread[:, None] * chance.uniform(-1, 1, (600, 3)))
    df = spark.createDataFrame(
        zip(matrices.reshape(600, -1).tolist(), weights.tolist(), col_sums.tolist()),
        ["c", "w", "s"],
    )
    fitted = np.array(
        df.select(balance_matrix(col("c"), col("w"), col("s"))).collect()
    ).reshape(matrices.shape)

    np.testing.assert_allclose(fitted.sum(axis=1), col_sums, rtol=1e-10)
    np.testing.assert_allclose(
        fitted.sum(axis=2),
        weights * (col_sums.sum(axis=1) / weights.sum(axis=1))[:, None],
        rtol=1e-10,
    )
    factors = fitted / matrices
    np.testing.assert_allclose(
        factors * factors[:, :1, :1], factors[:, :, :1] * factors[:, :1, :], rtol=1e-10
    )


def test_versions_of_hot_key_split_across_partitions_match_single_window(spark, chance):
    seconds = {
        1: chance.choice(3000, 600, replace=False),
        2: chance.choice(3000, 40, replace=False),
        3: [5],
    }
    events = [
        (
            key,
            START_TIME + timedelta(seconds=int(second)),
            float(chance.random() < 0.15),
        )
        for key in seconds
        for second in sorted(seconds[key])
    ]
    expected = []
    for key in seconds:
        key_events = [event for event in events if event[0] == key]
        changes = [
            event
            for event, prev in zip(key_events, [None, *key_events])
            if prev is None or prev[2] != event[2]
        ]
        end_times = [event[1] for event in changes[1:]] + [None]
        expected += [
            (*event, version, end)
            for version, (event, end) in enumerate(zip(changes, end_times), start=1)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events_df = session.createDataFrame(
        events, "name int, valid_from timestamp_ntz, value double"
    )
    versions_df = build_value_versions(events_df, ["name"])
    assert (
        sorted(versions_df.select(*events_df.columns, "version", "valid_to").collect())
        == expected
    )
    partitions_df = (
        session.read.parquet(*versions_df.inputFiles())
        .where("name = 1")
        .select("stretch")
        .distinct()
    )
    assert partitions_df.count() >= 7
