"""Test embedding deduplication against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np

from matchlake.llm import queries
from matchlake.llm.cell_index import CellIndex, with_cells
from matchlake.llm.embedding_dedup import embedding_groups
from tests.llm.support import groups_by_brute_force, table, with_conflicting_columns
from tests.support import assert_same_rows, read_records, rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    groups = groups_by_brute_force(
        dict(enumerate(l2_normalize(vectors))), lambda left, right: left @ right >= 0.95
    )
    return [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (root, n_links) in groups.items()
    ]


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.normal(size=(6000, 64)))
    above = vectors_at_cosine(centres[:4000], 0.95 + 1e-9, rng)
    below = vectors_at_cosine(centres[4000:], 0.95 - 1e-9, rng)
    vectors_df = table(
        spark, "embeddings", enumerate(np.concatenate([centres, above, below]).tolist())
    )
    dropped = rows(
        embedding_groups(vectors_df).filter("NOT kept"),
        "vec_id",
        "component_id",
        "n_links",
    )
    assert set(dropped) <= {(6000 + pair, pair, 1) for pair in range(4000)}
    assert len(dropped) >= 0.98 * 4000


def test_tiling_a_hot_cell_counts_each_link_once(spark, as_if_large):
    rng = np.random.default_rng(1)
    cluster = vectors_at_cosine(
        np.repeat(l2_normalize(rng.normal(size=(1, 16))), 60, axis=0), 0.97, rng
    )
    vectors = rng.permutation(
        np.concatenate(
            [cluster, cluster[:5], [cluster[0]] * 20, rng.normal(size=(40, 16))]
        )
    )
    # Probing three of five cells guarantees that any two vectors share a cell, so no link can be missed.
    index = CellIndex(max_cells=5, probes=3, tile_vectors=16)
    groups_df = embedding_groups(
        table(spark, "embeddings", enumerate(vectors.tolist())), index=index
    )
    assert_same_rows(rows(groups_df), brute_force_dedup(vectors))


def test_high_link_recall_in_near_duplicate_clusters(spark):
    rng = np.random.default_rng(2)
    # All pairs are linked in the first cluster, about half in the second, and only a few in the third.
    clusters = [
        vectors_at_cosine(
            np.repeat(l2_normalize(rng.normal(size=(1, 64))), size, axis=0), cosine, rng
        )
        for size, cosine in [(1500, 0.995), (1000, 0.975), (500, 0.968)]
    ]
    vectors = np.concatenate([*clusters, l2_normalize(rng.normal(size=(1500, 64)))])
    groups_df = embedding_groups(
        table(spark, "embeddings", enumerate(vectors.tolist()))
    )
    actual = np.array(
        [n_links for _, n_links in sorted(rows(groups_df, "vec_id", "n_links"))]
    )
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert (actual <= expected).all()
    for cluster in (slice(0, 1500), slice(1500, 2500), slice(2500, 3000)):
        assert actual[cluster].sum() >= 0.99 * expected[cluster].sum() > 0


def test_indexes_full_vectors_per_dimensionality_and_splits_oversized_cells(spark):
    rng = np.random.default_rng(3)
    short_vectors, tails = (
        l2_normalize(rng.normal(size=(count, 32))) for count in (3000, 500)
    )
    # Nearly all of each long vector's norm lies in dimensions that the short vectors lack.
    long_pairs = [
        np.hstack([rng.normal(0, 1e-3, tail.shape), tail])
        for tail in (tails, vectors_at_cosine(tails, 0.96, rng))
    ]
    originals = [*short_vectors.tolist(), *long_pairs[0].tolist()]
    near_duplicates = [
        *vectors_at_cosine(short_vectors, 0.96, rng).tolist(),
        *long_pairs[1].tolist(),
    ]
    vectors_df = table(
        spark, "embeddings", enumerate(originals + near_duplicates)
    ).toDF("id", "vector")
    index = CellIndex(levels=2, max_cells=24, tile_vectors=128, max_tiles=4)
    cells_by_id = {
        vec_id: set(cells)
        for vec_id, cells in rows(with_cells(vectors_df, 0.95, index), "id", "cells")
    }
    shares_cell = [
        bool(cells_by_id[pair] & cells_by_id[3500 + pair]) for pair in range(3500)
    ]
    assert np.mean(shares_cell[:3000]) >= 0.98 and np.mean(shares_cell[3000:]) >= 0.98
    cell_sizes = Counter(cell for cells in cells_by_id.values() for cell in cells)
    assert (
        len(cell_sizes) > 20 * index.max_cells
        and max(cell_sizes.values()) <= index.max_tiles * index.tile_vectors
    )


def test_exact_mode_matches_brute_force_with_high_dimensions_and_cosine_at_threshold(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    short_vectors = l2_normalize(rng.normal(size=(1500, 8)))
    long_vectors = l2_normalize(rng.normal(size=(1, 200_000)))
    pairs = [
        *long_vectors.tolist(),
        *vectors_at_cosine(long_vectors, 0.951, rng).tolist(),
        [1, 0, 0, 0, 0],
        [19, 6, 1, 1, 1],
    ]
    table(
        spark, "embeddings", enumerate([*short_vectors.tolist(), *pairs])
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(
        rows(queries.embedding_duplicates(spark, str(tmp_path), exact=True))
    )
    assert actual[:1500] == brute_force_dedup(short_vectors)
    assert actual[1500:] == [
        (root + offset, 1, root, not offset)
        for root in (1500, 1502)
        for offset in (0, 1)
    ]


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    records_2d = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0]),
        (22, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    records_3d = [(30, [0.0, 0.0, 1.0]), (31, [0.0, 0.0, 2.0]), (32, [1.0, 0.0, 0.0])]
    vectors_df = with_conflicting_columns(
        table(
            spark, "embeddings", [*enumerate(invalid_vectors), *records_2d, *records_3d]
        ),
        "vector",
        "kept",
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 32]
    ]
    linked = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_same_rows(rows(embedding_groups(vectors_df)), singletons + linked)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, "embeddings", [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    records = sorted(
        read_records(sample_dir, "embeddings"), key=lambda record: record["vec_id"]
    )
    expected = brute_force_dedup(np.array([record["embedding"] for record in records]))
    assert_same_rows(rows(queries.embedding_duplicates(spark, sample_dir)), expected)
