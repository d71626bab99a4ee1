"""Infer links within a cluster of near-duplicates without pairwise comparisons.

A cluster's *pivot* is a set of representative shingles. If two documents are missing ``m`` and ``n`` of the pivot's
``p`` shingles and have ``e`` and ``f`` extra ones, their intersection is at least ``p - m - n`` and their union at most
``p + e + f``. Documents that each use no more than half of the difference allowed by the Jaccard threshold are
therefore guaranteed to link with each other. They form the cluster's *core*.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from matchlake.functions.frames import repartition_for_compute
from matchlake.llm.arrays import sizes_to_offsets, unpack_binary
from matchlake.llm.lookups import with_lookup
from matchlake.runtime import written

_TILE_KEY = ["anchor", "part"]


def _compute_pivot(tile: pa.Table) -> pa.Table:
    """Build the pivot from the shingles that occur in more than half of the tile's documents."""
    shingles, doc_counts = np.unique(
        unpack_binary(tile["shared"], np.uint64)[0], return_counts=True
    )
    pivot = pa.array([shingles[2 * doc_counts > len(tile)].tobytes()])
    return tile.select(["anchor", "tiles"])[:1].append_column("pivot", pivot)


def _select_core_members(tile: pa.Table, pivots: pa.Table, percent: int) -> pa.Table:
    (shingles, offsets), (pivot, _) = unpack_binary(
        tile["shared"], np.uint64
    ), unpack_binary(pivots["pivot"], np.uint64)
    num_common = np.diff(sizes_to_offsets(np.isin(shingles, pivot))[offsets])
    num_missing = len(pivot) - num_common
    num_extra = tile["size"].to_numpy() - num_common
    is_core = 2 * (100 * num_missing + percent * num_extra) <= (100 - percent) * len(
        pivot
    )
    return tile.select(["id", "anchor", "copies"]).filter(is_core)


def find_cluster_cores(clusters: DataFrame, percent: int) -> DataFrame:
    """Return each core member's ``id``, the core's minimum id (``root``) and its ``links`` count to the other members.

    ``clusters`` must contain each document's ``id``, ``copies``, ``size`` and ``shared`` shingles, its cluster's
    ``anchor`` and number of ``tiles``, and its tile index (``part``).
    """
    first_tiles = repartition_for_compute(
        clusters.filter(col("part") == 0), "anchor"
    ).groupBy("anchor")
    pivots = first_tiles.applyInArrow(
        _compute_pivot, "anchor long, tiles long, pivot binary"
    )
    replicated_pivots = pivots.withColumn(
        "part", explode(sequence(lit(0), col("tiles") - 1))
    )
    cogrouped = (
        repartition_for_compute(clusters, *_TILE_KEY)
        .groupBy(_TILE_KEY)
        .cogroup(
            repartition_for_compute(replicated_pivots, *_TILE_KEY).groupBy(_TILE_KEY)
        )
    )
    schema = "id long, anchor long, copies long"
    cores = written(
        cogrouped.applyInArrow(
            lambda tile, pivot: _select_core_members(tile, pivot, percent), schema
        )
    )
    core_stats = cores.groupBy("anchor").agg(
        struct(F.min("id").alias("root"), F.sum("copies").alias("copies"))
    )
    members = with_lookup(cores, "core", col("anchor"), core_stats, spread=col("id"))
    return members.select(
        "id", "core.root", (col("core.copies") - col("copies")).alias("links")
    )
