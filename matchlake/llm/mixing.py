"""Mix a corpus to target weights by allocating a token budget down a tree and sampling each leaf to its budget.

Each tree level is a column, such as domain, language or source. Sampling shuffles only ids and token counts, and
avoids a full sort of any leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from matchlake.llm.lookups import with_lookup
from matchlake.runtime import unique_name, written


@dataclass(frozen=True)
class MixtureLevel:
    """One tree level: the weights of a column's values relative to their siblings. Nulls use the ``default`` weight."""

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min((self.default, *self.weights.values())) < 0:
            raise ValueError(f"The weights of {self.column} must not be negative.")

    def weight_of(self, value: Column) -> Column:
        cases = (
            when(value == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """Mixture config: ``levels`` from the root down, and a budget of ``total_tokens`` or, if unset, a ``share`` of all tokens.

    Each leaf's budget is capped at ``max_epochs`` times its token count.
    """

    levels: Sequence[MixtureLevel]
    share: float = 1.0
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``budget`` by ``weight``, redistributing any excess over ``capacity`` to siblings.

    Uses water-filling: children that saturate first get their full capacity, and the others share the remainder at
    a common rate per unit of weight. The correct rate is the maximum over all such splits. Rounding cumulative sums
    keeps the total exact.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(col("capacity") / col("weight"), "node")
    cumulative_window = saturation_window.rowsBetween(Window.unboundedPreceding, 0)

    def sum_preceding(column: str) -> Column:
        return zeroifnull(
            F.sum(column).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )

    rate = try_divide(
        col("budget") - sum_preceding("capacity"),
        F.sum("weight").over(sibling_window) - sum_preceding("weight"),
    )
    exact_budget = least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    rounded_budget = F.round(F.sum("exact").over(cumulative_window)) - F.round(
        sum_preceding("exact")
    )
    allocated = children.withColumn("rate", rate).withColumn("exact", exact_budget)
    return allocated.select(
        "node", least("capacity", rounded_budget.cast("bigint")).alias("budget")
    )


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` to each row, given its ``leaf`` (the path from the root, as an array) and ``tokens``.

    A node's capacity is the sum of its leaves' capacities. A shortfall is therefore redistributed to siblings first,
    and moves to the parent's siblings only once the parent's whole subtree is exhausted.
    """
    leaf = col("leaf")
    has_positive_weight = reduce(
        and_,
        (
            level.weight_of(leaf[depth]) > 0
            for depth, level in enumerate(mixture.levels)
        ),
    )
    capacity = F.sum(
        when(has_positive_weight, floor(col("tokens") * mixture.max_epochs)).otherwise(
            0
        )
    )
    target_tokens = (
        F.round(F.sum("tokens") * mixture.share)
        if mixture.total_tokens is None
        else lit(mixture.total_tokens)
    )
    budgets = leaves.groupBy(F.slice(leaf, 1, 0)).agg(
        least(target_tokens.cast("bigint"), capacity)
    )
    for depth, level in enumerate(mixture.levels):
        nodes = leaves.groupBy(F.slice(leaf, 1, depth + 1).alias("node")).agg(
            capacity.alias("capacity")
        )
        child_columns = {
            "parent": F.slice("node", 1, depth),
            "weight": level.weight_of(col("node")[depth]),
        }
        children = nodes.filter(col("capacity") > 0).withColumns(child_columns)
        budgets = _allocate_child_budgets(
            children.join(budgets.toDF("parent", "budget"), "parent")
        )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        {"budget": 0}
    )


def _shuffle_position(doc_id: Column, epoch: Column, seed: int) -> Column:
    """Return a document's sort key in the seeded random order of an epoch."""
    return struct(xxhash64(lit(seed), epoch, doc_id).alias("draw"), doc_id.alias("id"))


def _find_cutoff_positions(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """For each leaf with a partial epoch, find the ``last`` position needed to fill its remaining budget (``rest``).

    A leaf's n documents are bucketed into about sqrt(n) hash ranges. Per-range token totals identify the range in
    which the budget is reached, and only that range is sorted.
    """
    partial_epochs = quotas.filter(col("rest") > 0).select(
        "leaf", struct("epochs", "rest", "documents")
    )
    position = _shuffle_position(col("id"), col("quota.epochs"), seed)
    range_id = floor(position["draw"] / 2.0**64 * sqrt("quota.documents"))
    candidates = with_lookup(
        token_counts, "quota", col("leaf"), partial_epochs, spread=col("id")
    ).filter("quota IS NOT NULL")
    candidates = candidates.select(
        "leaf",
        "tokens",
        "quota.rest",
        position.alias("position"),
        range_id.alias("range"),
    )

    def cumulative_tokens(order_column: str) -> Column:
        return F.sum("tokens").over(Window.partitionBy("leaf").orderBy(order_column))

    ranges = candidates.groupBy("leaf", "rest", "range").agg(
        F.sum("tokens").alias("tokens")
    )
    ranges = ranges.withColumn(
        "missing", col("rest") - cumulative_tokens("range") + col("tokens")
    )
    range_key = struct("leaf", "range")
    cutoff_ranges = ranges.filter(col("missing").between(1, col("tokens"))).select(
        range_key, "missing"
    )
    cutoff_range_docs = with_lookup(
        candidates, "missing", range_key, cutoff_ranges
    ).filter("missing IS NOT NULL")
    budget_reached = cutoff_range_docs.withColumn(
        "reached", cumulative_tokens("position")
    ).filter(col("reached") >= col("missing"))
    return budget_reached.groupBy("leaf").agg(F.min("position").alias("last"))


def mix(
    documents: DataFrame,
    mixture: Mixture,
    token_count: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``n_tokens``, a zero-based ``epoch`` and ``leaf_budget``.

    ``token_count`` gives each document's size. Each leaf is sampled epoch by epoch, in a new seeded order each time,
    up to and including the document that reaches its budget. Documents are never truncated, so a leaf overshoots by
    less than one document. Equally entitled siblings differ in budget by at most one token, assigned in name order,
    and hash ties between documents are broken by id. The sample is therefore independent of input order and partitioning.

    Null is a regular value in the tree. Documents with no tokens, such as null or empty texts, are never sampled.
    Rows in a leaf with the same id, including null, all count and are sampled together. Empty input produces empty
    output. Other columns pass through unless overwritten by a result column.
    """
    doc_id = col(id_column)
    cutoff_column = unique_name("choice")
    leaf = array(*(col(level.column).cast("string") for level in mixture.levels))
    with_tokens = documents.withColumn("n_tokens", token_count.cast("bigint"))
    token_counts = written(
        with_tokens.select(leaf, doc_id, "n_tokens").toDF("leaf", "id", "tokens")
    ).filter("tokens > 0")
    leaves = written(
        token_counts.groupBy("leaf").agg(
            F.sum("tokens").alias("tokens"), count("*").alias("documents")
        )
    )
    epoch_columns = {
        "epochs": expr("budget div tokens"),
        "rest": col("budget") % col("tokens"),
    }
    quotas = written(allocate_leaf_budgets(leaves, mixture).withColumns(epoch_columns))
    cutoffs = quotas.join(
        _find_cutoff_positions(token_counts, quotas, mixture.seed), "leaf", "left"
    )

    with_cutoffs = with_lookup(
        with_tokens,
        cutoff_column,
        leaf,
        cutoffs.select("leaf", struct("budget", "epochs", "last")),
        doc_id,
    )
    budget, full_epochs, cutoff = (
        col(cutoff_column)[name] for name in ("budget", "epochs", "last")
    )
    num_epochs = full_epochs + when(
        _shuffle_position(doc_id, full_epochs, mixture.seed) <= cutoff, 1
    ).otherwise(0)
    epoch_indices = when(
        (num_epochs > 0) & (col("n_tokens") > 0),
        sequence(lit(0), (num_epochs - 1).cast("int")),
    )
    # Use explode_outer so Spark does not duplicate the token count expression in an inferred filter.
    sampled = with_cutoffs.withColumn("epoch", explode_outer(epoch_indices)).filter(
        col("epoch").isNotNull()
    )
    return sampled.withColumn("leaf_budget", budget).drop(cutoff_column)
