"""Test budget allocation on hand-computed trees, and sampling against a sequential pass over each epoch."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import create_df, get_physical_plan, add_conflicting_columns
from tests.tables import load
from yearloom.llm.frames import seeded_uniform
from yearloom.llm.mixing import (
    MixtureLevel,
    allocate_leaf_budgets,
    sample_mixture,
    word_count,
)
from yearloom.llm.queries import weighted_mixture
from yearloom.llm.recipe import DOMAIN_WEIGHTS

AVAILABLE_TOKENS = {
    "web/en/a": 1000,
    "web/en/b": 20,
    "web/de/a": 1000,
    "book/en/c": 50,
    "book/de/c": 200,
    "spam/en/d": 900,
}


@pytest.mark.parametrize(
    ("budget", "epochs", "expected"),
    [
        (80, 1, [15, 15, 10, 20, 20]),
        # Source b is exhausted, and its shortfall goes only to its sibling a.
        (200, 1, [55, 20, 25, 50, 50]),
        # English books are exhausted, and their shortfall goes to German books rather than to web.
        (400, 1, [130, 20, 50, 50, 150]),
        # Web gets more than its 50% share only once all books are exhausted.
        (1050, 1, [580, 20, 200, 50, 200]),
        (1000, 2, [335, 40, 125, 100, 400]),
        (10**15, 1, [1000, 20, 1000, 50, 200]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, budget, epochs, expected
):
    levels = [
        MixtureLevel(lit(0), {"spam": 0}),
        MixtureLevel(lit(0), {"en": 3, "book/en": 1}),
        MixtureLevel(lit(0)),
    ]
    leaves = [(path.split("/"), tokens) for path, tokens in AVAILABLE_TOKENS.items()]
    supply_df = create_df(spark, leaves, "leaf array<string>, supply long")
    budgets = {
        "/".join(row.leaf): row.budget
        for row in allocate_leaf_budgets(supply_df, levels, budget, epochs).collect()
    }
    assert budgets == dict(zip(AVAILABLE_TOKENS, expected))


def compute_expected_allocation(
    budget: float, supply: dict[tuple, int], weights: dict[str, float], depth: int = 0
) -> dict[tuple, float]:
    """Allocate by water-filling: cap each child at its supply, split the remainder by weight, and recurse."""
    if depth == 3:
        return dict.fromkeys(supply, budget)
    subtrees = {
        path[depth]: {
            leaf: n for leaf, n in supply.items() if leaf[depth] == path[depth]
        }
        for path in supply
    }
    capacity, allocated = {
        name: sum(leaves.values()) for name, leaves in subtrees.items()
    }, {}
    while pending := [name for name in subtrees if name not in allocated]:
        rate = (budget - sum(allocated.values())) / sum(
            weights[name] for name in pending
        )
        saturated = {
            name: capacity[name]
            for name in pending
            if capacity[name] <= rate * weights[name]
        }
        allocated |= saturated or {name: rate * weights[name] for name in pending}
    child_allocations = (
        compute_expected_allocation(allocated[name], leaves, weights, depth + 1)
        for name, leaves in subtrees.items()
    )
    return {
        path: tokens
        for allocation in child_allocations
        for path, tokens in allocation.items()
    }


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_budgets_match_recursive_reference_on_random_trees(spark, share):
    rng = np.random.default_rng(round(10 * share))
    weights = dict(zip("abcd", rng.uniform(0.1, 3, 4).tolist()))
    supply = {
        tuple(path): int(10 ** rng.uniform(1, 6))
        for path in rng.choice(list(weights), (40, 3)).tolist()
    }
    supply_df = create_df(
        spark,
        [(list(path), tokens) for path, tokens in supply.items()],
        "leaf array<string>, supply long",
    )
    budget = round(share * sum(supply.values()))
    budgets = allocate_leaf_budgets(
        supply_df, [MixtureLevel(lit(0), weights)] * 3, budget, 1
    ).collect()
    assert {tuple(row.leaf): row.budget for row in budgets} == pytest.approx(
        compute_expected_allocation(budget, supply, weights), abs=3
    )
    assert sum(row.budget for row in budgets) == budget


def test_empty_input_returns_empty_mixture(spark):
    documents = create_df(spark, [], "doc_id long, text string, source string")
    assert sample_mixture(
        documents, [MixtureLevel(col("source"))], word_count("text")
    ).isEmpty()


def test_each_leaf_samples_epochs_in_order_until_budget_is_reached(spark, capsys):
    source_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 15 = 1 THEN 'rare' WHEN id % 3 = 0 THEN 'some' END"
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "pmod(hash(id), 50) AS tokens"
    )
    mixture = sample_mixture(
        documents,
        [MixtureLevel(col("source"))],
        col("tokens"),
        budget=70_001,
        max_epochs=3,
        seed=5,
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixture, capsys))
    sampled_rows = mixture.collect()
    budgets = {row.source: row.leaf_budget for row in sampled_rows}
    assert sum(budgets.values()) == 70_001 and budgets["rare"] < budgets["hot"]

    expected = []
    tokens_used = dict.fromkeys(budgets, 0)
    for epoch in range(3):
        for doc_id, source, tokens in documents.orderBy(
            seeded_uniform(5, lit(epoch), "doc_id")
        ).collect():
            if tokens_used[source] < budgets[source]:
                expected.append((doc_id, epoch))
                tokens_used[source] += tokens
    assert sorted((row.doc_id, row.epoch) for row in sampled_rows) == sorted(expected)


def test_preserves_columns_of_edge_case_rows_and_skips_leaves_without_tokens(spark):
    rows = [(1, "a b", "x")] * 2 + [
        (None, "c " * 200_000, None),
        (2, None, "x"),
        (3, "", "y"),
        (4, None, "y"),
    ]
    documents = add_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, source string")
    )
    levels = [MixtureLevel(col("source"))]
    mixture = sample_mixture(documents, levels, word_count("text"))
    assert mixture.columns == [
        *documents.columns,
        "epoch",
        "leaf_budget",
        "token_limit",
    ]
    sampled_rows = mixture.select("doc_id", "leaf", "leaf_budget", "tokens").collect()
    assert sorted(sampled_rows, key=lambda row: row.doc_id or 0) == [
        (None, [None], 200_000, "mine"),
        *[(doc_id, ["x"], 4, "mine") for doc_id in (1, 1, 2)],
    ]
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel(col("source"), {"x": -1})


def test_report_matches_domain_weights(spark, sample_dir):
    report = weighted_mixture(spark, sample_dir).toPandas()
    total_words = sum(
        len(text.split()) for text in load(sample_dir, "documents")["text"]
    )
    leaves = report.groupby(["domain", "lang", "source"]).agg(
        {"leaf_budget": "first", "tokens_taken": "sum"}
    )
    assert (leaves["tokens_taken"] == leaves["leaf_budget"]).all() and report[
        "epoch"
    ].between(0, 3).all()
    assert (
        leaves.groupby("domain")["leaf_budget"].sum() / total_words
    ).to_dict() == pytest.approx(DOMAIN_WEIGHTS, abs=1e-4)
