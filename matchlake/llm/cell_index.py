"""Hierarchical spherical k-means index that groups similar vectors into cells, for any row count and dimension.

All vectors of the same dimension start in one cell, and oversized cells are split recursively with k-means. Each
split is fitted in its own task, so the number of cells scales with the table and nothing is broadcast. A vector is
assigned to several of its nearest subcells, so pairs that straddle a boundary are still compared. A cluster of
near-duplicates is never split, because boundaries through it would separate most of its pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from matchlake.functions.frames import repartition_for_compute
from matchlake.operators.skew import skewed_join
from matchlake.runtime import written

_MAX_PRODUCTS_PER_BATCH = 2**21
_SAMPLE_ROWS_PER_CELL = 16
_SAMPLE_COMPONENTS = 2**23


@dataclass(frozen=True)
class CellIndex:
    """Configuration for assigning vectors to cells.

    The initial cell for each dimension is split if it exceeds one tile of ``tile_vectors`` vectors. Subcells that
    exceed ``max_tiles`` tiles are split again, to a maximum depth of ``levels``. With ``levels=0`` the comparison is
    exhaustive and no link is missed.

    Splitting ``n`` vectors produces up to ``2 * sqrt(n)`` subcells, capped at ``max_cells``. Centroids are fitted on
    a seeded sample of about 16 full vectors per subcell, limited to roughly eight million components. Each vector is
    then assigned to up to ``probes`` subcells; more probes improve recall at a higher cost.
    """

    levels: int = 3
    max_cells: int = 8192
    probes: int = 4
    iterations: int = 8
    tile_vectors: int = 1024
    max_tiles: int = 16
    seed: int = 0


def to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix with L2-normalized rows."""
    return _normalize_rows(
        pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two first is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _nearest_cells(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    k = min(k, len(centroids))
    batches = np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_PRODUCTS_PER_BATCH + 1
    )
    nearest = [
        np.argpartition(batch @ -centroids.T, k - 1, axis=1)[:, :k].astype(np.int32)
        for batch in batches
    ]
    return np.concatenate(nearest)


def _deduplicate_centroids(
    centroids: np.ndarray, cell_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Drop near-duplicate centroids, keeping the one with the largest cell."""
    centroids, keep_mask = centroids[np.argsort(-cell_sizes, kind="stable")], np.ones(
        len(centroids), bool
    )
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
    return centroids[keep_mask]


def _fit_centroids(
    vectors: np.ndarray, num_cells: int, threshold: float, iterations: int
) -> np.ndarray:
    """Fit spherical k-means, where each centroid is the normalized sum of the unit vectors in its cell."""
    centroids = vectors[:num_cells]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        nearest = _nearest_cells(vectors, centroids, 1)[:, 0]
        np.add.at(sums, nearest, vectors)
        updated = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centroids
        )
        centroids = _deduplicate_centroids(
            updated, np.bincount(nearest, minlength=len(updated)), threshold
        )
    return centroids


def _select_probe_cells(
    vectors: np.ndarray, centroids: np.ndarray, num_probes: int, threshold: float
) -> np.ndarray:
    """Return each vector's nearest cells, replacing any too distant to contain a match with the nearest one.

    By the triangle inequality, a linked vector's centroid is at most twice the threshold angle farther away than
    the nearest centroid.
    """
    cells = _nearest_cells(vectors, centroids, num_probes)
    cosines = np.stack(
        [np.einsum("ij,ij->i", vectors, centroids[probe]) for probe in cells.T], axis=1
    )
    angles, threshold_angle = (
        np.arccos(np.clip(cosine, -1, 1)) for cosine in (cosines, threshold)
    )
    nearest_cell = np.take_along_axis(
        cells, angles.argmin(axis=1, keepdims=True), axis=1
    )
    return np.where(
        angles <= angles.min(axis=1, keepdims=True) + 2 * threshold_angle,
        cells,
        nearest_cell,
    )


def _plan_cell_splits(
    assigned: DataFrame, max_cell_size: int, index: CellIndex
) -> DataFrame:
    """Return each oversized ``cell`` with its number of subcells (``parts``) and sample-sized buckets (``lanes``)."""
    cell_sizes = (
        assigned.select(explode("cells").alias("cell"), "width")
        .groupBy("cell", "width")
        .count()
    )
    size = col("count")
    max_sample_rows = _SAMPLE_COMPONENTS / col("width")
    num_subcells = least(
        2 * sqrt(size),
        least(size, max_sample_rows) / _SAMPLE_ROWS_PER_CELL,
        lit(index.max_cells),
    )
    num_buckets = floor(size / (floor(num_subcells) * _SAMPLE_ROWS_PER_CELL)).alias(
        "lanes"
    )
    return written(
        cell_sizes.filter((size > max_cell_size) & (num_subcells >= 2)).select(
            "cell", floor(num_subcells).alias("parts"), num_buckets
        )
    )


def _split_cells(
    assigned: DataFrame, split_plan: DataFrame, threshold: float, index: CellIndex
) -> DataFrame:
    """Reassign vectors in the planned cells to their nearest subcells, fitted on each cell's first hash bucket."""

    def fit(sample: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(sample.sort_by("draw")["vector"])
        centroids = _fit_centroids(
            vectors, sample["parts"][0].as_py(), threshold, index.iterations
        )
        return sample.select(["cell", "lanes"])[:1].append_column(
            "centres", pa.array([centroids.tobytes()])
        )

    def assign(bucket: pa.Table, model: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(bucket["vector"])
        centroids = (
            np.frombuffer(model["centres"][0].as_py()).reshape(-1, vectors.shape[1])
            if len(model)
            else vectors[:1]
        )
        subcells = _select_probe_cells(vectors, centroids, index.probes, threshold)
        repeated_keys = bucket.select(["id", "cell"]).take(
            np.repeat(np.arange(len(bucket)), subcells.shape[1])
        )
        return repeated_keys.append_column("part", pa.array(subcells.ravel()))

    members = skewed_join(
        assigned.select("id", "vector", explode("cells").alias("cell")),
        split_plan,
        ["cell"],
        "id",
        "left",
    )
    sample_hash = xxhash64(lit(index.seed), "cell", "id")
    bucket_key = ["cell", "lane"]
    bucketed = members.filter(col("parts").isNotNull()).withColumns(
        {"draw": sample_hash, "lane": pmod(sample_hash, "lanes")}
    )
    samples = repartition_for_compute(
        bucketed.filter(col("lane") == 0), "cell"
    ).groupBy("cell")
    models = written(samples.applyInArrow(fit, "cell long, lanes long, centres binary"))
    replicated_models = models.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    cogrouped = (
        repartition_for_compute(bucketed, *bucket_key)
        .groupBy(bucket_key)
        .cogroup(
            repartition_for_compute(replicated_models, *bucket_key).groupBy(bucket_key)
        )
    )
    reassigned = cogrouped.applyInArrow(assign, "id long, cell long, part int").select(
        "id", xxhash64("cell", "part")
    )
    assignments = (
        members.filter(col("parts").isNull()).select("id", "cell").union(reassigned)
    )
    return written(
        assigned.drop("cells").join(
            assignments.groupBy("id").agg(collect_set("cell").alias("cells")), "id"
        )
    )


def with_cells(vectors: DataFrame, threshold: float, index: CellIndex) -> DataFrame:
    """Add each vector's dimension (``width``) and ``cells``. Needs a unique ``id`` and a finite, nonzero ``vector``."""
    assigned = vectors.withColumns(
        {"width": F.size("vector"), "cells": array(F.size("vector").cast("bigint"))}
    )
    for level in range(index.levels):
        split_plan = _plan_cell_splits(
            assigned, index.tile_vectors * (index.max_tiles if level else 1), index
        )
        if split_plan.isEmpty():
            break
        assigned = _split_cells(assigned, split_plan, threshold, index)
    return assigned
