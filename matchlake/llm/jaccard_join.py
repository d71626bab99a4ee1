"""Exact Jaccard self-join of documents on word shingles, and near-duplicate removal based on it.

Prefix signatures (see ``shingle_index``) identify candidate pairs. Documents that share signatures are grouped
into tiles, and each document is compared, using exact intersection sizes, only against the tiles that one of its
signatures maps to. A large cluster of near duplicates is split into many tiles, and therefore many tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from matchlake.llm.arrays import unpack_binary
from matchlake.llm.columns import sanitize_text
from matchlake.llm.crowd_cores import find_cluster_cores
from matchlake.llm.link_groups import (
    hold_meetings,
    link_groups,
    merge_link_results,
    with_canonical_ids,
)
from matchlake.llm.lookups import with_lookup
from matchlake.llm.shingle_index import SimilarityConfig, index_shingles
from matchlake.operators.skew import salted_lookup
from matchlake.runtime import default_settings, unique_name, written

TILE_DOCUMENTS = 512
TILE_SHINGLES = 500_000
OPENING_TILES = 8

_MATRIX_CHUNK_COLUMNS = 4096
_EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets, using binary matrix products."""
    shingles, offsets = unpack_binary(
        pa.concat_tables([left, right])["shared"], np.uint64
    )
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    vocabulary, columns = np.unique(shingles, return_inverse=True)
    sides = np.split(columns, [offsets[len(left)]])
    in_both = np.logical_and(
        *(np.bincount(side, minlength=len(vocabulary)) for side in sides)
    )
    mask = in_both[columns]
    rows = rows[mask]
    columns = (np.cumsum(in_both) - 1)[columns[mask]]
    width = int(in_both.sum())
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width, _MATRIX_CHUNK_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_CHUNK_COLUMNS)
        chunk = np.zeros(
            (len(left) + len(right), min(_MATRIX_CHUNK_COLUMNS, width - start)),
            np.float32,
        )
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (chunk[: len(left)] @ chunk[len(left) :].T).astype(np.int64)
    return intersections


def _meets_jaccard_threshold(
    left: pa.Table, right: pa.Table, percent: int
) -> np.ndarray:
    intersections = _intersection_sizes(left, right)
    unions = (
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - intersections
    )
    return 100 * intersections >= percent * unions


class _Candidates:
    """Generates candidate comparisons from the ``signatures`` of shingle sets.

    A document's anchor is the smallest id it shares a signature with, and each anchor's documents are split into tiles.
    Near duplicates usually share an anchor, so a signature maps to few anchors however many documents have it.
    """

    def __init__(self, shingle_sets: DataFrame, tile_documents: int):
        self._tile_documents = tile_documents
        self._postings = written(
            shingle_sets.select("id", "size", explode("signatures").alias("signature"))
        )
        signature_stats = self._postings.groupBy("signature").agg(
            F.min("id").alias("anchor"), count("*").alias("count")
        )
        self._anchors = written(signature_stats.filter(col("count") > 1))
        self._with_postings = salted_lookup(
            self._postings, "signature", sizes=self._anchors
        )

    def anchored(self) -> DataFrame:
        """Return the ``id``, ``size`` and ``anchor`` of each document that shares a signature, with a null ``root``."""
        shared_postings = self._with_postings(self._anchors.drop("count"))
        anchored = written(
            shared_postings.groupBy("id", "size").agg(F.min("anchor").alias("anchor"))
        )
        return anchored.withColumn("root", lit(None).cast("bigint"))

    def placed(self, anchored: DataFrame) -> DataFrame:
        """Assign each document to a block by anchor and root (``home``), and to a tile within that block (``part``)."""
        num_tiles = ceil(
            greatest(count("*") / self._tile_documents, F.sum("size") / TILE_SHINGLES)
        ).alias("tiles")
        block_key = struct("anchor", "root")
        large_blocks = (
            anchored.groupBy(block_key).agg(num_tiles).filter(col("tiles") > 1)
        )
        with_tile_counts = with_lookup(
            anchored, "tiles", block_key, large_blocks, spread=col("id")
        ).fillna({"tiles": 1})
        return with_tile_counts.withColumns(
            {
                "home": struct("anchor", "root", "tiles"),
                "part": pmod(F.hash("id"), "tiles"),
            }
        )

    def visits(self, assignments: DataFrame, opening_only: bool = False) -> DataFrame:
        """Pair each document's ``tile`` with every candidate ``partner`` tile, skipping those with the same ``root``.

        With ``opening_only``, two tiles are compared only if one is among the first ``OPENING_TILES`` of its block.
        """
        doc_tiles = assignments.select("id", "home", "part")
        signature_blocks = (
            self._postings.join(doc_tiles, "id")
            .select("signature", col("home").alias("host"))
            .distinct()
        )
        candidate_blocks = (
            self._with_postings(signature_blocks)
            .select("id", "host")
            .distinct()
            .join(doc_tiles, "id")
        )
        tile_limit = when(
            lit(opening_only) & (col("part") >= OPENING_TILES), OPENING_TILES
        )
        return (
            candidate_blocks.filter(
                coalesce(col("home.root") != col("host.root"), lit(True))
            )
            .withColumn(
                "host_part",
                explode(sequence(lit(0), least("host.tiles", tile_limit) - 1)),
            )
            .select(
                "id",
                xxhash64("home", "part").alias("tile"),
                xxhash64("host", "host_part").alias("partner"),
            )
        )


def jaccard_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return one row per document: its id, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

    Text is split on ASCII whitespace and A to Z are lowercased. ``n_links`` is the number of other similar
    documents, and ``component_id`` is the smallest id in the connected component of those links. There are no false
    negatives; shingles are compared by 64-bit hashes.

    In a large cluster of near duplicates, links within the core are counted without pairwise comparison (see
    ``crowd_cores``), and only the other members are compared against every tile. Computing only the components is
    cheaper and still exact: the cluster is compared against its first few tiles, and a second pass compares only
    documents not yet known to be connected.

    A text shorter than the shingle size yields one shingle. A null or blank text has no shingles and no links.
    Texts are never truncated. Rows with a null id are dropped, and rows that share an id are treated as one
    document with the maximum text value. Other columns are ignored. Empty input produces empty output.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    texts = documents.select(
        col(id_column).cast("bigint").alias("id"), text.alias("text")
    )
    with default_settings(documents.sparkSession, _EAGER_SHUFFLE_CLEANUP):
        index = written(index_shingles(texts.filter(col("id").isNotNull()), similarity))
    members = with_canonical_ids(index)
    canonical_docs = members.filter(
        (col("id") == col("leader")) & col("shared").isNotNull()
    )

    def compare_tiles(tile_pairs: DataFrame) -> DataFrame:
        comparison_rows = tile_pairs.join(
            canonical_docs.select("id", "copies", "size", "shared"), "id"
        )
        return hold_meetings(
            comparison_rows,
            partial(_meets_jaccard_threshold, percent=similarity.percent),
        )

    candidates = _Candidates(canonical_docs, tile_documents)
    assignments = candidates.placed(candidates.anchored())
    large_clusters = assignments.filter(col("tiles") > OPENING_TILES)
    if large_clusters.isEmpty():
        link_results = compare_tiles(candidates.visits(assignments))
    else:
        if count_links:
            known_links = find_cluster_cores(
                large_clusters.join(
                    canonical_docs.select("id", "copies", "shared"), "id"
                ),
                similarity.percent,
            )
            pending, roots = assignments, known_links
        else:
            known_links = compare_tiles(
                candidates.visits(assignments, opening_only=True)
            )
            pending = large_clusters.filter(col("part") >= OPENING_TILES)
            roots = merge_link_results(known_links)
        with_roots = written(
            pending.select("id", "size", "anchor").join(
                roots.drop("links"), "id", "left"
            )
        )
        link_results = known_links.union(
            compare_tiles(candidates.visits(candidates.placed(with_roots)))
        )
    output_columns = [
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
    ]
    return link_groups(members, link_results).select(
        [*output_columns, "n_links"] if count_links else output_columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_groups`` component, with all its columns.

    Null and blank texts match nothing and are kept, as are rows with a null id. Rows that share an id are
    deduplicated to one row with the maximum text value.
    """
    doc_id = col(id_column).cast("bigint")
    row_count_column = unique_name("rows_kept")
    groups = jaccard_groups(
        documents, similarity, id_column, text_column, count_links=False
    )
    near_duplicates = groups.filter(col(id_column) != col("component_id")).select(
        id_column, lit(0)
    )
    duplicate_ids = written(
        documents.groupBy(doc_id.alias("id"))
        .count()
        .filter("id IS NOT NULL AND count > 1")
    )
    flagged_ids = duplicate_ids.union(near_duplicates).groupBy("id").agg(F.min("count"))
    annotated = with_lookup(documents, row_count_column, doc_id, flagged_ids)
    deduplicated = annotated.filter(col(row_count_column).isNull())
    if not duplicate_ids.isEmpty():
        best_row = max_by(
            struct("*"), struct(sanitize_text(text_column), to_json(struct("*")))
        ).alias("row")
        deduplicated = deduplicated.union(
            annotated.filter(col(row_count_column) > 1)
            .groupBy(doc_id)
            .agg(best_row)
            .select("row.*")
        )
    return deduplicated.drop(row_count_column)
