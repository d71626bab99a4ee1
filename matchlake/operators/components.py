"""Connected components of a graph whose nodes are ids.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected components in
MapReduce and beyond" (2014). Long paths shrink geometrically, and the number of edges never grows.
Both steps use skew joins to distribute the edges of high-degree nodes across several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from matchlake.operators.skew import skewed_join
from matchlake.runtime import written


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each ``high`` node's smallest neighbour, materialised so that joins see accurate size statistics."""
    return written(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skewed_join(edges, min_neighbours, ["low"], "high", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return skewed_join(edges, min_neighbours, ["high"], "low").select(
        new_high.alias("high"), col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def smallest_connected(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its connected component.

    Root nodes themselves are omitted.
    """
    endpoints = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    canonical_edges = endpoints.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    edges = written(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = written(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")
