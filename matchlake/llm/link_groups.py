"""Cluster similar items without materializing all pairs in a cluster.

Exact duplicates are represented by one canonical item. Canonical items are partitioned into tiles of bounded size,
which are compared pairwise. Each tile-pair comparison emits one row per linked item rather than per link, with
the item's link count and the smallest id connected to it within that tile pair.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, struct

from matchlake.functions.frames import repartition_for_compute
from matchlake.llm.lookups import with_lookup
from matchlake.operators.components import smallest_connected
from matchlake.runtime import written

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def with_canonical_ids(items: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with the smallest ``id`` sharing it (``leader``) and its item count (``copies``).

    Items with a null fingerprint are never treated as duplicates.
    """
    by_fingerprint = items.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    summary = by_fingerprint.agg(
        struct(F.min("id").alias("leader"), count("*").alias("copies")).alias("class")
    )
    joined = with_lookup(
        items,
        "class",
        col("fingerprint"),
        summary.filter("class.copies > 1"),
        spread=col("id"),
    )
    columns = {
        "leader": coalesce("class.leader", "id"),
        "copies": coalesce("class.copies", lit(1)),
    }
    return joined.withColumns(columns).drop("class", "fingerprint")


def _label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0..num_nodes-1`` with the smallest node in their component, given edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _link_tile_pair(items: pa.Table, compare: Comparison) -> pa.Table:
    items = items.sort_by("id")
    ids, copies, tile, partner = (
        items[name].to_numpy() for name in ("id", "copies", "tile", "partner")
    )
    left = np.flatnonzero(tile <= partner)
    right = np.flatnonzero(tile >= partner)
    adjacency = np.zeros((len(left), len(right)), bool)
    if adjacency.size and len(ids) > 1:
        adjacency = compare(items.take(left), items.take(right))
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if tile[0] == partner[0] else adjacency
    )
    src, dst = left[rows], right[columns]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[_label_connected_components(len(ids), src, dst)]
    return pa.table(
        {"id": ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def hold_meetings(
    comparison_rows: DataFrame, compare: Comparison, scope: Sequence[str] = ()
) -> DataFrame:
    """Compare tile pairs and return one row per pair and linked ``id``, with its ``links`` count and local ``root``.

    ``comparison_rows`` has one row per canonical item (``id``, ``copies``, ``tile``) and ``partner`` tile to compare
    against, including its own. Tiles are compared only if they match on the ``scope`` columns. ``compare`` takes the
    rows of both tiles and returns their adjacency matrix; it must report each item pair in only one tile pair.
    """
    keys = [*scope, "low", "high"]
    schema = "id long, root long, links long"
    paired = comparison_rows.withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )
    by_tile_pair = repartition_for_compute(paired, *keys).groupBy(*keys)
    return written(
        by_tile_pair.applyInArrow(lambda items: _link_tile_pair(items, compare), schema)
    )


def merge_link_results(link_results: DataFrame) -> DataFrame:
    """Aggregate ``hold_meetings`` output into the total ``links`` and component ``root`` of each linked ``id``.

    An item with different roots in different tile pairs connects those roots. Connected components are computed only
    over such roots, so a cluster resolved within a single tile pair adds no cost to that step.
    """
    aggregations = [
        F.sum("links").alias("links"),
        F.min("root").alias("least"),
        F.max("root").alias("greatest"),
    ]
    items = written(link_results.groupBy("id").agg(*aggregations))
    root_edges = link_results.join(
        items.filter(col("least") < col("greatest")), "id"
    ).select("root", "least")
    merged = with_lookup(
        items, "root", col("least"), smallest_connected(root_edges), spread=col("id")
    )
    return merged.select("id", "links", coalesce("root", "least").alias("root"))


def link_groups(members: DataFrame, link_results: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the output of ``with_canonical_ids``, using ``hold_meetings`` results."""
    by_canonical_id = merge_link_results(link_results).select(
        "id", struct("links", "root")
    )
    columns = {
        "n_links": col("copies") - 1 + coalesce("outcome.links", lit(0)),
        "component_id": coalesce("outcome.root", "leader"),
    }
    joined = with_lookup(
        members, "outcome", col("leader"), by_canonical_id, spread=col("id")
    )
    return joined.withColumns(columns).drop("outcome", "leader", "copies")
