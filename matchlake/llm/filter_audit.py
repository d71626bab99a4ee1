"""Audit filter interactions: the documents each filter removes in every valid order, and its Shapley value.

What a filter removes depends only on the *set* of filters applied before it. These sets form a lattice in which each
edge adds one filter and each order is a path from the empty set to the full set, so documents are counted once per
edge. The number of orders that use an edge is its incoming path count times its outgoing path count. Weighting each
edge's removals by that number gives Shapley values, and the same edges provide the step counts for any single order.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from matchlake.functions.numeric import total
from matchlake.llm.columns import (
    count_matches,
    let,
    sanitize_text,
    with_struct_fields,
    extract_words,
)
from matchlake.llm.lookups import with_lookup
from matchlake.runtime import unique_name, written

# Limits the size of the broadcast steps table: seven filters have 5,040 orders.
MAX_FILTERS = 7

# Text filter columns keyed by letter, followed by the thresholds for the first four.
TEXT_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbol",
    "E": "is_copy",
}
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOL_PATTERN = r"[#$%&*|]"


class FilterEdge(NamedTuple):
    """A lattice edge: the filter identified by ``bit``, applied after the filters in the ``state`` bitmask."""

    state: int
    bit: int


class FilterLattice:
    """The lattice of applied filter sets allowed by the ``(earlier, later)`` constraints in ``precedence``."""

    def __init__(
        self, names: Sequence[str], precedence: Collection[tuple[str, str]] = ()
    ):
        if not 0 < len(names) <= MAX_FILTERS:
            raise ValueError(
                f"An audit takes 1 to {MAX_FILTERS} filters, not {len(names)}."
            )
        self.bits = {name: 1 << i for i, name in enumerate(names)}
        self._full = sum(self.bits.values())
        self._needs = dict.fromkeys(self.bits.values(), 0)
        for earlier, later in precedence:
            self._needs[self.bits[later]] |= self.bits[earlier]

    def _edges_from(self, state: int) -> list[FilterEdge]:
        return [
            FilterEdge(state, bit)
            for bit, required in self._needs.items()
            if not state & bit and state & required == required
        ]

    def orders_through(self) -> dict[FilterEdge, int]:
        """Count the orders using each edge. Numeric state order is topological, so one pass each way is enough."""
        edges = [
            edge for state in range(self._full) for edge in self._edges_from(state)
        ]
        paths_to = Counter({0: 1})
        paths_from = Counter({self._full: 1})
        for state, bit in edges:
            paths_to[state | bit] += paths_to[state]
        for state, bit in reversed(edges):
            paths_from[state] += paths_from[state | bit]
        if not paths_from[0]:
            raise ValueError("No order of the filters keeps the precedence.")
        weights = {
            edge: paths_to[edge.state] * paths_from[edge.state | edge.bit]
            for edge in edges
        }
        return {edge: num_orders for edge, num_orders in weights.items() if num_orders}

    def paths(self, state: int = 0) -> Iterator[tuple[FilterEdge, ...]]:
        """Yield every valid order of the filters not yet in ``state``, as a tuple of edges."""
        if state == self._full:
            yield ()
        for edge in self._edges_from(state):
            yield from ((edge, *rest) for rest in self.paths(state | edge.bit))

    def steps(self, separator: str) -> pa.Table:
        """Return a table mapping each ``filter_order`` and ``step`` to its edge."""
        bit_to_name = {bit: name for name, bit in self.bits.items()}
        rows = [
            {
                "filter_order": separator.join(bit_to_name[bit] for _, bit in path),
                "step": step,
                "filter": bit_to_name[edge.bit],
            }
            | edge._asdict()
            for path in self.paths()
            for step, edge in enumerate(path, start=1)
        ]
        return pa.Table.from_pylist(rows)


def _edge_counts(
    failure_counts: DataFrame, lattice: FilterLattice, loss_columns: Sequence[str]
) -> DataFrame:
    """Aggregate metrics per ``part`` and edge from the document counts per failure bitmask."""
    edge_structs = (
        f"struct({state}, {bit}, {num_orders})"
        for (state, bit), num_orders in lattice.orders_through().items()
    )
    edge_array = expr(f"array({', '.join(edge_structs)})")
    fails_current = col("fails").bitwiseAND(col("bit")) != 0
    passes_previous = col("fails").bitwiseAND(col("state")) == 0

    def sum_if(condition: Column, column: str = "documents") -> Column:
        return total(when(condition, col(column)))

    counts = (
        failure_counts.select("*", inline(edge_array).alias("state", "bit", "orders"))
        .groupBy("part", "state", "bit", "orders")
        .agg(
            sum_if(passes_previous & ~fails_current).alias("kept"),
            sum_if(passes_previous & fails_current).alias("removed"),
            sum_if(~passes_previous & fails_current).alias("redundant"),
            sum_if(col("fails") == col("bit")).alias("unique_fails"),
            *(
                sum_if(passes_previous & fails_current, name).alias(name)
                for name in loss_columns
            ),
        )
    )
    shapley = F.sum(col("orders") * col("removed")).over(
        Window.partitionBy("part", "bit")
    )
    return counts.withColumn("shapley", shapley).drop("orders")


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    marks: Mapping[str, Column] | None = None,
    precedence: Collection[tuple[str, str]] = (),
    separator: str = "",
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` and 1-based ``step``, given ``filters`` as failure conditions.

    Within each ``part`` group, ``kept`` counts the documents remaining after the step, ``removed`` those it drops,
    ``redundant`` those that fail its ``filter`` but were already dropped, and ``unique_fails`` those that fail only
    that filter. ``<mark>_lost`` counts the removed documents matching each condition in ``marks``. ``shapley`` is the
    filter's removals summed over all orders; divide by the number of orders to get its Shapley value. ``precedence``
    restricts the valid orders, as in ``FilterLattice``.

    Null conditions are treated as false, and a null ``part`` forms its own group. Duplicate rows are all counted, and
    empty input produces empty output. Only the given expressions are read, so other column names cannot conflict.
    """
    lattice = FilterLattice(list(filters), precedence)
    loss_conditions = {
        f"{name}_lost": condition for name, condition in (marks or {}).items()
    }
    failure_mask = reduce(
        add,
        (when(filters[name], bit).otherwise(0) for name, bit in lattice.bits.items()),
    )
    failure_counts = (
        documents.select(
            part.alias("part"),
            failure_mask.alias("fails"),
            *(condition.alias(name) for name, condition in loss_conditions.items()),
        )
        .groupBy("part", "fails")
        .agg(
            count("*").alias("documents"),
            *(count_if(name).alias(name) for name in loss_conditions),
        )
    )
    steps = broadcast(documents.sparkSession.createDataFrame(lattice.steps(separator)))
    metric_columns = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    ]
    step_metrics = _edge_counts(failure_counts, lattice, list(loss_conditions)).join(
        steps, list(FilterEdge._fields)
    )
    return step_metrics.select(
        "part", "filter_order", col("step").cast("int"), *metric_columns, "filter"
    )


def evaluate_text_filters(
    documents: DataFrame,
    keep: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, the columns in ``keep``, and a failure flag for each of the ``TEXT_FILTERS``.

    Words are case-sensitive and split on ASCII whitespace. A document is a duplicate (``is_copy``) if its text has
    the same SHA-256 digest as a document with a smaller id. Texts are read once, without truncation, and only their
    digests are shuffled.

    Null text is treated as empty. A document exactly at a threshold passes. Rows tied for the minimum id of a text
    are all originals, and a row with a null id is neither a duplicate nor an original. Empty input produces empty
    output. Output columns overwrite ``keep`` columns of the same name.
    """
    text = sanitize_text(text_column)
    digest_column = unique_name("digest")
    min_id_column = unique_name("first_id")

    def build_flags_and_digest(words: Column) -> Column:
        return struct(
            (size(words) < MIN_WORDS).alias("is_short"),
            (
                100 * _size(array_distinct(words)) < MIN_DISTINCT_PERCENT * _size(words)
            ).alias("is_repetitive"),
            (
                100 * count_matches(text, "[A-Z]")
                > MAX_CAPITAL_PERCENT * length(text).cast("bigint")
            ).alias("is_shouting"),
            text.rlike(SYMBOL_PATTERN).alias("has_symbol"),
            unhex(sha2(text, 256)).alias(digest_column),
        )

    row_level_flags = [name for name in TEXT_FILTERS.values() if name != "is_copy"]
    columns = dict.fromkeys([id_column, *keep, *row_level_flags, digest_column])
    flagged = written(
        with_struct_fields(
            documents, let(extract_words(text), build_flags_and_digest)
        ).select(*columns)
    )
    id_ranges = flagged.groupBy(digest_column).agg(
        F.min(id_column).alias("first"), F.max(id_column).alias("last")
    )
    canonical_ids = id_ranges.filter(col("first") < col("last")).select(
        digest_column, "first"
    )
    joined = with_lookup(
        flagged, min_id_column, col(digest_column), canonical_ids, spread=col(id_column)
    )
    return joined.withColumn(
        "is_copy", (col(min_id_column) < col(id_column)).eqNullSafe(True)
    ).drop(digest_column, min_id_column)


def _size(items: Column) -> Column:
    return size(items).cast("bigint")
