"""Exact k-nearest-neighbour search for low-dimensional points, without an all-pairs comparison.

The space is partitioned until no cell exceeds a fixed number of distinct points (sites). Searching a site's own
cell gives a radius that contains its true neighbours, and only cells within that radius are then searched.
Every step is a join or a group-by on the cell, so each task processes one cell at a time.
"""

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from matchlake.functions.frames import repartition_for_compute
from matchlake.functions.numeric import clamp
from matchlake.operators.ordering import top_n_per_group
from matchlake.runtime import register_module_by_value, written

register_module_by_value(__name__)

# The quartiles of a normal distribution lie at the mean and this many standard deviations to either side.
_QUARTILE = 0.6745
_QUERIES_PER_BLOCK = 128
_ROUNDING_ERROR = 1e-9


def _nearest_in_cell(
    queries: pd.DataFrame, sites: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's ``k`` nearest points, plus ties, as ``query`` index, ``neighbour`` and ``distance``."""
    ids = np.concatenate(sites["ids"].to_list())
    points = np.repeat(np.stack(sites["vector"]), sites["ids"].map(len), axis=0)
    query_vectors = np.stack(queries["vector"])
    squared_norms = (points**2).sum(axis=1)
    kth = min(k, len(ids)) - 1
    tolerance = _ROUNDING_ERROR * (
        squared_norms.max() + (query_vectors**2).sum(axis=1).max()
    )
    candidate_pairs = []
    for start in range(0, len(query_vectors), _QUERIES_PER_BLOCK):
        # Ranking by matrix product is fast but loses precision, so it is only used to select candidates.
        distance_scores = (
            squared_norms
            - 2 * query_vectors[start : start + _QUERIES_PER_BLOCK] @ points.T
        )
        cutoff = np.partition(distance_scores, kth, axis=1)[:, [kth]] + tolerance
        candidate_pairs.append(np.argwhere(distance_scores <= cutoff) + [start, 0])
    query_idx, point_idx = np.concatenate(candidate_pairs).T
    distance = np.sqrt(
        ((query_vectors[query_idx] - points[point_idx]) ** 2).sum(axis=1)
    )
    return pd.DataFrame(
        {"query": query_idx, "neighbour": ids[point_idx], "distance": distance}
    )


def _group_by_cell(df: DataFrame) -> GroupedData:
    return repartition_for_compute(df, "cell").groupBy("cell")


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))


def _partition_space(
    sites: DataFrame, axes: range, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each site to a ``cell`` and return the sites and the bounding boxes for each level below the root.

    ``reach`` is the diagonal of the site's last oversized cell, a fallback radius that contains enough neighbours.
    """
    coordinates = [col("vector")[axis] for axis in axes]
    axis_stats = [
        struct(
            stddev_pop(value).alias("deviation"),
            lit(axis).alias("axis"),
            avg(value).alias("mean"),
        )
        for axis, value in zip(axes, coordinates)
    ]
    z_score = (get("vector", col("widest.axis")) - col("widest.mean")) / col(
        "widest.deviation"
    )
    quartile = when(
        col("widest").isNotNull(), clamp(floor(z_score / _QUARTILE) + 2, 0, 3)
    )
    diagonal = _euclidean_norm([col("high")[axis] - col("low")[axis] for axis in axes])
    sites = sites.withColumns(
        {"parent": lit(""), "cell": lit(""), "reach": lit(float("inf"))}
    )
    levels = []
    while True:
        boxes = written(
            sites.groupBy("parent", "cell").agg(
                count("*").alias("sites"),
                array(*map(F.min, coordinates)).alias("low"),
                array(*map(F.max, coordinates)).alias("high"),
                array_max(array(*axis_stats)).alias("widest"),
            )
        )
        levels.append(boxes.select("parent", "cell", "low", "high"))
        oversized_cells = boxes.where(col("sites") > cell_size).select(
            "cell", "widest", diagonal.alias("diagonal")
        )
        if oversized_cells.isEmpty():
            return sites, levels[1:]
        updates = {
            "parent": col("cell"),
            "cell": concat_ws("", "cell", quartile),
            "reach": least("reach", "diagonal"),
        }
        sites = written(
            sites.join(oversized_cells, "cell", "left")
            .withColumns(updates)
            .drop("widest", "diagonal")
        )


def _with_radius(sites: DataFrame, k: int) -> DataFrame:
    """Return each ``site`` and ``vector`` with a ``radius`` containing at least ``k`` points, if that many exist."""

    def compute_radius(cell_sites: pd.DataFrame) -> pd.DataFrame:
        stats = (
            _nearest_in_cell(cell_sites, cell_sites, k)
            .groupby("query")["distance"]
            .agg(["max", "size"])
        )
        radius = np.where(stats["size"] >= k, stats["max"], cell_sites["reach"]) * (
            1 + _ROUNDING_ERROR
        )
        return cell_sites[["site", "vector"]].assign(radius=radius)

    return _group_by_cell(sites).applyInPandas(
        compute_radius, "site bigint, vector array<double>, radius double"
    )


def _find_candidate_cells(
    sites: DataFrame, levels: list[DataFrame], axes: range
) -> DataFrame:
    """Traverse the tree top-down, returning one row per site and ``cell`` whose bounding box is within its radius."""
    vector = col("vector")
    low = col("low")
    high = col("high")
    box_distance = _euclidean_norm(
        [
            greatest(low[axis] - vector[axis], vector[axis] - high[axis], lit(0.0))
            for axis in axes
        ]
    )
    candidates = sites.withColumn("cell", lit(""))
    for boxes in levels:
        children = candidates.withColumnRenamed("cell", "parent").join(boxes, "parent")
        candidates = children.where(box_distance <= col("radius")).select(
            "site", "vector", "radius", "cell"
        )
    return candidates


def _nearest_per_site(queries: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Return each ``site`` with ``best``, an array of its ``k`` nearest points sorted by distance, then id."""

    def search_cell(
        cell_queries: pd.DataFrame, cell_sites: pd.DataFrame
    ) -> pd.DataFrame:
        nearest = _nearest_in_cell(cell_queries, cell_sites, k).join(
            cell_queries[["site", "radius"]], on="query"
        )
        return nearest.loc[
            nearest["distance"] <= nearest["radius"], ["site", "neighbour", "distance"]
        ]

    # The queries derive from the sites, so re-alias the columns to avoid ambiguous references in the cogroup.
    aliased_sites = sites.select(
        *(col(name).alias(name) for name in ("cell", "vector", "ids"))
    )
    cogrouped = _group_by_cell(queries).cogroup(_group_by_cell(aliased_sites))
    candidates = cogrouped.applyInPandas(
        search_cell, "site bigint, neighbour bigint, distance double"
    )
    return (
        top_n_per_group(candidates, ["site"], ["distance", "neighbour"], k)
        .groupBy("site")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("best"))
    )


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 2000
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point, given its ``id`` and ``vector``.

    The result has columns ``id``, ``place`` (rank), ``neighbour`` and Euclidean ``distance``.
    """
    axes, k_with_self = range(dimensions), k + 1
    # Deduplicate identical vectors into one site. Ties break by id, so only its lowest ids can be neighbours.
    lowest_ids = top_n_per_group(points, ["vector"], ["id"], k_with_self).groupBy(
        "vector"
    )
    sites = written(
        lowest_ids.agg(F.min("id").alias("site"), collect_list("id").alias("ids"))
    )
    sites, levels = _partition_space(sites, axes, max(cell_size, k_with_self))
    nearest = _nearest_per_site(
        _find_candidate_cells(_with_radius(sites, k_with_self), levels, axes),
        sites,
        k_with_self,
    )
    neighbours = F.slice(
        F.filter("best", lambda entry: entry["neighbour"] != col("id")), 1, k
    )
    return (
        points.join(sites.select("site", "vector").join(nearest, "site"), "vector")
        .select("id", posexplode(neighbours).alias("position", "entry"))
        .select(
            "id",
            (col("position") + 1).alias("place"),
            "entry.neighbour",
            "entry.distance",
        )
    )
