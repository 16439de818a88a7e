"""Test multi-index Hamming search against brute-force search."""

import math

import pytest
from tests.llm.corpus import create_df, add_conflicting_columns
from yearloom.llm.hamming_search import nearest_codes, sign_code
from yearloom.llm.queries import hamming_neighbours

CODE_SCHEMA = "id long, code array<long>"


@pytest.mark.parametrize("bits", [13, 100])
def test_neighbours_are_exact_for_duplicate_near_duplicate_and_isolated_codes(
    spark, chance, bits
):
    signs = chance.random((900, bits)) < 0.5
    signs[::3] = signs[0]
    signs[1::6] = signs[1] ^ (chance.random((150, bits)) < 0.05)
    vectors = create_df(
        spark, enumerate((signs - 0.5).tolist()), "id long, vector array<double>"
    )
    codes = add_conflicting_columns(
        vectors.select("id", sign_code("vector", bits).alias("code"))
    )
    expected = [
        (query, rank, item, distance)
        for query in range(0, 900, 25)
        for rank, (distance, item) in enumerate(
            sorted(zip((signs != signs[query]).sum(axis=1), range(900)))[:7], 1
        )
    ]
    assert (
        sorted(nearest_codes(codes, codes.filter("id % 25 = 0"), 7, bits).collect())
        == expected
    )


def test_ignores_invalid_rows_and_returns_all_items_when_fewer_than_k(spark):
    items = [
        (1, [0]),
        (1, [0]),
        (2, [7]),
        (3, None),
        (None, [0]),
        (4, [None]),
        (5, [0, 0]),
        (6, []),
    ]
    queries = create_df(
        spark, [(8, [1]), (8, [1]), (9, None), (None, [1])], CODE_SCHEMA
    )
    assert sorted(
        nearest_codes(create_df(spark, items, CODE_SCHEMA), queries, 5, 3).collect()
    ) == [(8, 1, 1, 1), (8, 2, 2, 2)]
    assert nearest_codes(create_df(spark, [], CODE_SCHEMA), queries, 5, 3).isEmpty()


def test_sign_code_requires_finite_vector_of_expected_length(spark):
    vectors = [
        [1.0, -1.0, 2.0],
        [0.0, -0.0, 0.0],
        None,
        [1.0],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf] * 3,
    ]
    codes = create_df(spark, zip(vectors), "v array<float>").select(sign_code("v", 3))
    assert [code for (code,) in codes.collect()] == [
        [0b101],
        [0],
        None,
        None,
        None,
        None,
        None,
    ]
