"""Sample a corpus to match hierarchical mixture weights, for example by domain, then language, then source."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from yearloom.llm.frames import (
    seeded_uniform,
    unwrap_columns,
    with_exclusive_cumsum,
    wrap_columns,
)
from yearloom.sources.scratch import stage, staged


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: the column that names each row's node, and node weights relative to siblings.

    Keys of ``weights`` are node names or paths such as ``"web/de"``; paths take precedence. Unlisted nodes and the
    node for null names use ``default``. A node with zero weight is excluded along with its subtree.
    """

    name: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        entries = chain.from_iterable(
            (lit(key), lit(float(weight))) for key, weight in self.weights.items()
        )
        weights = create_map(*entries).cast("map<string, double>")
        return coalesce(
            weights[array_join(path, "/", "")],
            weights[element_at(path, -1)],
            lit(self.default),
        )


def word_count(text_column: str) -> Column:
    """Count whitespace-separated words, as a tokenizer-free proxy for the token count."""
    return coalesce(regexp_count(text_column, lit(r"\S+")), lit(0)).cast("long")


def sample_mixture(
    documents: DataFrame,
    levels: Sequence[MixtureLevel],
    tokens: Column,
    *,
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample ``budget`` tokens, or ``budget_share`` of the corpus if it is unset, according to the mixture weights.

    ``allocate_leaf_budgets`` splits the budget. Each leaf then samples its documents epoch by epoch, in a separate
    seeded random order per epoch, up to and including the document that reaches its budget. The result has one row per
    sampled document and epoch: the input columns, ``epoch`` (zero-based), ``draw`` (the sort key within the epoch),
    ``leaf`` (the path), ``leaf_budget`` and ``token_limit``, which is set on the last document of a partial epoch to
    the number of its tokens that fit the budget. Existing columns with these names are overwritten. Only ids and token
    counts are sorted; full rows are just compared against their leaf's cutoff.

    Null or negative token counts are treated as zero, and a leaf with no tokens yields no rows. Within a leaf, rows
    that share an id (including null) all count towards the budget and are included or excluded together. Empty input
    returns no rows.
    """
    if not levels or max_epochs < 1 or budget_share < 0 or (budget or 0) < 0:
        raise ValueError(
            "a mix needs a level, an epoch and a budget that is not negative"
        )
    spark = documents.sparkSession
    doc_id = col(id_column)
    leaf = array(*(level.name.cast("string") for level in levels))
    token_counts = documents.select(
        doc_id.alias("id"), leaf.alias("leaf"), greatest(tokens, lit(0)).alias("tokens")
    )
    with staged(spark, token_counts) as staged_counts:
        leaf_totals = stage(
            staged_counts.groupBy("leaf").agg(F.sum("tokens").alias("supply"))
        )
        if budget is None:
            budget = round(
                budget_share * (leaf_totals.agg(F.sum("supply")).first()[0] or 0)
            )
        budgets = stage(
            allocate_leaf_budgets(leaf_totals, levels, budget, max_epochs).filter(
                "budget > 0"
            )
        )
        cutoffs = stage(_compute_epoch_cutoffs(staged_counts, budgets, seed))

    in_last_epoch = _epoch_sort_key(seed, "full_epochs") <= col("cut")
    sampled = (
        wrap_columns(documents, id=doc_id, leaf=leaf)
        .join(cutoffs, "leaf")
        .withColumn("epochs", col("full_epochs") + when(in_last_epoch, 1).otherwise(0))
        .filter("epochs > 0")
        .withColumn("epoch", explode(F.expr("sequence(0, epochs - 1)")))
        .withColumn("draw", _epoch_sort_key(seed, "epoch")["draw"])
        .withColumn(
            "token_limit",
            when(_epoch_sort_key(seed, "epoch") == col("cut"), col("room")),
        )
    )
    return unwrap_columns(
        sampled, "epoch", "draw", "leaf", "leaf_budget", "token_limit"
    )


def allocate_leaf_budgets(
    leaf_totals: DataFrame, levels: Sequence[MixtureLevel], budget: int, max_epochs: int
) -> DataFrame:
    """Allocate a token budget top-down, adding a ``budget`` column to ``leaf_totals`` (``leaf``, ``supply``).

    A node's capacity is ``max_epochs`` times the tokens in its subtree. Any excess is redistributed to its siblings by
    weight, and spills over to the parent's siblings only when all of the parent's children are saturated. Budgets are
    integers that sum to ``budget``, or to the total capacity if that is smaller. Leaves that cannot receive any
    tokens are omitted.
    """
    paths = [F.slice("leaf", 1, depth) for depth in range(len(levels) + 1)]
    eligible = leaf_totals.filter("supply > 0")
    for level, path in zip(levels, paths[1:]):
        eligible = eligible.filter(level.weight(path) > 0)

    parents = None
    for level, parent, path in zip(levels, paths, paths[1:]):
        nodes = (
            eligible.groupBy(parent.alias("parent"), path.alias("node"))
            .agg((F.sum("supply") * max_epochs).alias("capacity"))
            .withColumn("weight", level.weight(col("node")))
        )
        with_parent_budget = (
            nodes.withColumn("funds", lit(budget))
            if parents is None
            else nodes.join(parents, "parent")
        )
        parents = (
            _allocate_sibling_budgets(with_parent_budget)
            .selectExpr("node AS parent", "budget AS funds")
            .hint("merge")
        )
    return eligible.join(
        parents.selectExpr("parent AS leaf", "funds AS budget"), "leaf"
    )


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split the parent's budget (``funds``) by weighted water-filling: each node gets ``min(capacity, rate * weight)``.

    With siblings sorted by capacity / weight, a node is saturated if its share of the remaining budget meets or exceeds
    its capacity. Rounding the cumulative allocation of the unsaturated nodes keeps the sum exact.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "node"
    )
    preceding_rows, through_current, all_rows = (
        sibling_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0, Window.unboundedFollowing)
    )

    def sum_over(expr: str, frame: Window) -> Column:
        return coalesce(F.sum(F.expr(expr)).over(frame), lit(0))

    remaining_budget = col("funds") - sum_over("capacity", preceding_rows)
    remaining_weight = sum_over("weight", all_rows) - sum_over("weight", preceding_rows)
    flagged = nodes.withColumn(
        "used_up",
        col("capacity") * remaining_weight <= remaining_budget * col("weight"),
    )
    residual = col("funds") - sum_over("IF(used_up, capacity, 0)", all_rows)

    def sum_allocations(frame: Window) -> Column:
        return floor(
            residual
            * (
                sum_over("IF(used_up, 0, weight)", frame)
                / sum_over("IF(used_up, 0, weight)", all_rows)
            )
        )

    allocation = when(
        ~col("used_up"),
        sum_allocations(through_current) - sum_allocations(preceding_rows),
    )
    return flagged.withColumn("budget", least("capacity", allocation))


def _compute_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Per leaf, compute the full epoch count and the sort key and token limit of the partial epoch's last document."""
    epochs = budgets.selectExpr(
        "leaf",
        "budget AS leaf_budget",
        "int(budget DIV supply) AS full_epochs",
        "budget % supply AS remainder",
    )
    keyed = token_counts.join(epochs.filter("remainder > 0"), "leaf").withColumn(
        "draw", _epoch_sort_key(seed, "full_epochs")["draw"]
    )
    selected = with_exclusive_cumsum(
        keyed, "before", col("tokens"), ["leaf"], "draw", ["id"]
    ).filter("before < remainder")
    cutoffs = selected.groupBy("leaf").agg(
        F.expr("max(struct(draw, id)) AS cut"),
        F.expr("min(remainder - before) AS room"),
    )
    return epochs.join(cutoffs.hint("merge"), "leaf", "left")


def _epoch_sort_key(seed: int, epoch_column: str) -> Column:
    """Return the seeded random sort key that orders a leaf's documents within an epoch."""
    return struct(seeded_uniform(seed, epoch_column, "id").alias("draw"), "id")
