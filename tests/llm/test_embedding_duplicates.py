"""Test embedding duplicate groups against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tests.llm.corpus import (
    create_df,
    find_connected_components,
    add_conflicting_columns,
)
from yearloom.llm.embedding_duplicates import embedding_duplicate_groups
from yearloom.llm.queries import vector_duplicate_groups
from yearloom.llm.spherical_kmeans import normalise_rows
from yearloom.llm.tiles import compare_in_tiles
from yearloom.llm.vector_cells import CellConfig, partition_into_cells
from yearloom.sources.scratch import stage

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_each_pair_with_an_active_row_is_compared_in_exactly_one_bounded_tile(spark):
    def list_pairs(tile, pair_mask):
        left, right = np.nonzero(pair_mask)
        ids = tile["id"].to_numpy()
        return pa.table(
            {"a": ids[left], "b": ids[right], "rows": np.full(len(left), len(tile))}
        )

    rows = [(i, min(i % 7, 2), i % 5 < 3 or i % 7 == 0) for i in range(150)]
    members = create_df(spark, rows, "id long, cell int, passive boolean")
    compared_pairs = compare_in_tiles(
        members, "cell", 4, list_pairs, "a long, b long, rows long"
    ).collect()
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and not (a[2] and b[2])
    ]
    assert sorted(tuple(sorted(pair[:2])) for pair in compared_pairs) == expected
    assert max(pair.rows for pair in compared_pairs) <= 20


def generate_near_threshold_vectors(spark, rng, dimension):
    """Return vectors with many cosine similarities near the threshold, and their expected groups."""
    vectors = rng.normal(size=(60, dimension))[rng.integers(60, size=1500)]
    vectors[::3] = vectors[0]
    vectors += rng.normal(0, 0.27, vectors.shape)
    vectors[1::5] = vectors[1]
    vectors *= rng.choice([1, 1, 1e-3, 50], (1500, 1))
    labels = rng.integers(2, size=1500)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None]), 1
        )
    ).tolist()
    component_ids = find_connected_components(range(1500), edges)
    degrees = Counter(np.ravel(edges).tolist())
    vectors_df = add_conflicting_columns(
        create_df(
            spark, zip(range(1500), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
        )
    )
    return vectors_df, [
        (i, degrees[i], component_ids[i], component_ids[i] == i) for i in range(1500)
    ]


@pytest.mark.parametrize("length", [3, 64])
def test_unlimited_probes_count_each_edge_once_across_levels_blocks_and_duplicates(
    spark, chance, length
):
    vectors_df, expected = generate_near_threshold_vectors(spark, chance, length)
    groups = embedding_duplicate_groups(
        vectors_df,
        spare_probes=None,
        sample_rows=400,
        cell_rows=60,
        group_column="label",
    )
    assert sorted(groups.collect()) == expected


def test_default_probes_have_no_false_positives_and_high_recall(spark, chance):
    vectors_df, expected = generate_near_threshold_vectors(spark, chance, 64)
    actual = np.array(
        sorted(embedding_duplicate_groups(vectors_df, group_column="label").collect())
    )
    ground_truth = np.array(expected)
    assert (actual[:, 1] <= ground_truth[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.9999 * ground_truth[:, 1].sum()


def add_similar_vectors(rng, vectors, cosine):
    """Return the normalised vectors, followed by one neighbour each at the given cosine similarity."""
    unit_vectors = normalise_rows(vectors)
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return np.concatenate(
        [unit_vectors, cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal]
    )


def get_cell_assignments(spark, vectors, cell_rows):
    points = create_df(
        spark, enumerate(vectors.tolist()), "point long, vector array<float>"
    ).withColumn("group", lit(0))
    return partition_into_cells(
        stage(points), CellConfig(0.93, 2, cell_rows, 512, 0), stage
    ).toPandas()


def test_second_level_bounds_cell_size_and_colocates_pairs_at_threshold(spark, chance):
    assignments = get_cell_assignments(
        spark, add_similar_vectors(chance, chance.normal(size=(4000, 64)), 0.93), 400
    )
    cells = assignments.groupby("point")["cell"].agg(set).to_numpy()
    assert (
        assignments["cell"].nunique() > 32
        and assignments["cell"].value_counts().max() <= 400
        and len(assignments) <= 9 * 8000
    )
    assert (
        np.mean(
            [
                bool(left & right)
                for left, right in zip(cells[:4000], cells[4000:], strict=True)
            ]
        )
        >= 0.99
    )


def test_dense_cluster_gets_all_edges_without_replication_or_pairwise_comparison(
    spark, chance
):
    vectors = chance.normal(size=(9000, 64))
    vectors[:3000] = vectors[0] + chance.normal(0, 0.05, (3000, 64))
    assignments = get_cell_assignments(spark, vectors, 400)
    assert assignments[assignments["point"] < 3000]["inner"].tolist() == [True] * 3000
    assert assignments[~assignments["inner"]]["cell"].value_counts().max() <= 400
    vectors_df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    groups = embedding_duplicate_groups(vectors_df)
    assert sorted(groups.collect()) == [
        (i, 2999, 0, i == 0) if i < 3000 else (i, 0, i, True) for i in range(9000)
    ]


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (3, [1e-310, 2e-310], 0),
    ]
    rows += [
        (4, [1.0, 2.0], None),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], 1),
        (None, [1.0, 2.0], 0),
    ]
    rows += [(7, [1.0, 2.0, 0.0], 0), (8, [1.0, 2.0, 0.1], 0)]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    connected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    singletons = [(i, 0, i, True) for i in (4, 5, 6, *range(10, 22))]
    groups = embedding_duplicate_groups(
        create_df(spark, rows, VECTOR_SCHEMA), group_column="label"
    )
    assert sorted(groups.collect()) == sorted(connected + singletons)


def test_empty_input_returns_no_groups(spark):
    assert embedding_duplicate_groups(create_df(spark, [], VECTOR_SCHEMA)).isEmpty()
