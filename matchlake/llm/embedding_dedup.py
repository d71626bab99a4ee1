"""Near-duplicate detection for embeddings, based on Abbas et al., "SemDeDup" (2023).

Spherical k-means partitions the vectors into cells (see ``cell_index``), and cosine similarity is computed only within
a cell, using blocked matrix products. Oversized cells are hash-partitioned into tiles, and all tile pairs are compared.
"""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from matchlake.llm.cell_index import CellIndex, to_unit_vectors, with_cells
from matchlake.llm.link_groups import hold_meetings, link_groups, with_canonical_ids
from matchlake.llm.lookups import with_lookup
from matchlake.runtime import written

_TILE_COMPONENTS = 2**22


def _cell_assignment_matrix(tile: pa.Table, fill_value: int) -> np.ndarray:
    """Return a matrix whose i-th row holds each vector's i-th cell, padded with ``fill_value``."""
    counts = pc.list_value_length(tile["cells"]).to_numpy()
    cells = np.full((len(tile), counts.max()), fill_value)
    cells[np.arange(counts.max()) < counts[:, None]] = pc.list_flatten(
        tile["cells"]
    ).to_numpy()
    return cells.T


def _compare_tiles(left: pa.Table, right: pa.Table, threshold: float) -> np.ndarray:
    """Return a boolean matrix of linked pairs. A pair sharing several cells is reported only for the lowest cell id."""
    cell = left["cell"][0].as_py()
    is_linked = (
        to_unit_vectors(left["vector"]) @ to_unit_vectors(right["vector"]).T
        >= threshold
    )
    rows, columns = np.nonzero(is_linked)
    assignments = (_cell_assignment_matrix(tile, cell) for tile in (left, right))
    shares_lower_cell = np.zeros(len(rows), bool)
    for left_cells, right_cells in product(*assignments):
        shares_lower_cell |= (left_cells[rows] == right_cells[columns]) & (
            left_cells[rows] < cell
        )
    is_linked[rows[shares_lower_cell], columns[shares_lower_cell]] = False
    return is_linked


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return is_finite & exists(vector, lambda component: component != 0)


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: CellIndex = CellIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings, returning each id with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if they share a cell and their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component, and the vector with that id is kept.

    Vectors of any dimension are indexed and compared without truncation. Identical vectors always link, and vectors
    of different dimensions never do. A vector that is null, empty or all zeros, or has a null or non-finite
    component, has no links and is kept. Rows with a null id are dropped, and the rest are deduplicated by id, taking
    the maximum valid vector. Other columns are ignored. Empty input produces empty output.
    """
    raw_vector = col(vector_column)
    validated = embeddings.select(
        col(id_column).cast("bigint").alias("id"),
        when(_is_finite_nonzero(raw_vector), raw_vector),
    )
    vectors = (
        validated.toDF("id", "vector")
        .dropna(subset="id")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    fingerprint = when(
        col("vector").isNotNull(), array(xxhash64("vector"), xxhash64(lit(1), "vector"))
    )
    members = with_canonical_ids(
        written(vectors.withColumn("fingerprint", fingerprint))
    )
    canonical_vectors = members.filter(
        (col("id") == col("leader")) & col("vector").isNotNull()
    ).drop("leader")

    assigned = with_cells(canonical_vectors, threshold, index).withColumn(
        "cell", explode("cells")
    )
    num_tiles = ceil(
        greatest(count("*") / index.tile_vectors, F.sum("width") / _TILE_COMPONENTS)
    ).alias("tiles")
    oversized_cells = assigned.groupBy("cell").agg(num_tiles).filter(col("tiles") > 1)
    tile_pair_rows = (
        with_lookup(assigned, "tiles", col("cell"), oversized_cells, spread=col("id"))
        .fillna({"tiles": 1})
        .withColumn("tile", pmod(xxhash64("id"), "tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
    )
    links = hold_meetings(
        tile_pair_rows,
        lambda left, right: _compare_tiles(left, right, threshold),
        scope=["cell"],
    )
    groups = link_groups(members, links)
    is_kept = (col("id") == col("component_id")).alias("kept")
    return groups.select(col("id").alias(id_column), "n_links", "component_id", is_kept)
