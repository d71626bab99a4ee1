"""Test that the Jaccard join finds exactly the same links as a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import queries
from matchlake.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from matchlake.llm.link_groups import hold_meetings
from matchlake.llm.shingle_index import (
    SimilarityConfig,
    index_shingles,
    compute_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    groups_by_brute_force,
    random_sentence,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_records, rows


def brute_force_jaccard_groups(
    texts: dict[int, str | None], config: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - config.width + 1, bool(words)))
        return {" ".join(words[start : start + config.width]) for start in starts}

    def is_linked(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        )

    shingle_sets = {
        doc_id: build_shingles(split_words(ascii_lower(text)))
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), *group)
        for doc_id, group in groups_by_brute_force(shingle_sets, is_linked).items()
    ]


def make_near_duplicates(seed: int) -> list[str | None]:
    """Generate near-duplicate clusters by editing earlier texts, so that links form both chains and cliques."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS) * 2
    for length, n_variants in [
        (3, 6),
        (7, 15),
        (14, 25),
        (36, 40),
        (68, 40),
        (140, 50),
    ]:
        cluster = [random_sentence(length, length).split()]
        for _ in range(n_variants):
            words = list(rng.choice(cluster))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randint(0, 1)] = rng.choices(
                ["x", "Y", "y"], k=rng.randint(0, 2)
            )
            cluster.append(words)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


def test_matches_brute_force_on_duplicate_edge_case_and_long_texts(spark):
    long_text = random_sentence(9, 50_000)
    texts = [
        *make_near_duplicates(1),
        long_text,
        f"{long_text} {random_sentence(10, 5_000)}",
        f"{long_text} {random_sentence(11, 20_000)}",
    ]
    assert_same_rows(
        rows(jaccard_groups(documents(spark, texts))),
        brute_force_jaccard_groups(dict(enumerate(texts))),
    )


def test_shingle_combinations_small_tiles_and_hot_keys_do_not_change_result(
    spark, as_if_large
):
    texts = make_near_duplicates(2)
    config = SimilarityConfig(width=3, percent=70, class_limits=(2, 8, 20))
    groups_df = jaccard_groups(documents(spark, texts), config, tile_documents=6)
    assert_same_rows(
        rows(groups_df), brute_force_jaccard_groups(dict(enumerate(texts)), config)
    )


def test_partition_count_is_capped_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("matchlake.llm.shingle_index.BLOCK_BYTES", 2**10)
    monkeypatch.setattr("matchlake.llm.shingle_index.MAX_TASKS", 9)
    texts = make_near_duplicates(4)
    corpus_df = documents(spark, texts)
    index_df = index_shingles(
        corpus_df.selectExpr("doc_id AS id", "text"), SimilarityConfig()
    )
    assert set(rows(index_df.selectExpr("spark_partition_id()"))) == {
        (partition_id,) for partition_id in range(9)
    }
    assert_same_rows(
        rows(jaccard_groups(corpus_df)),
        brute_force_jaccard_groups(dict(enumerate(texts))),
    )


def test_components_stay_exact_when_connected_documents_are_not_compared(
    spark, monkeypatch
):
    cluster = [f"{random_sentence(0, 100)} copy{i}" for i in range(400)]
    texts = cluster + make_near_duplicates(3)
    candidate_counts = []

    def spy_on_comparisons(candidates_df, compare):
        candidate_counts.append(candidates_df.filter(f"id < {len(cluster)}").count())
        return hold_meetings(candidates_df, compare)

    monkeypatch.setattr("matchlake.llm.jaccard_join.hold_meetings", spy_on_comparisons)
    monkeypatch.setattr("matchlake.llm.jaccard_join.OPENING_TILES", 1)
    groups_df = jaccard_groups(
        documents(spark, texts), count_links=False, tile_documents=5
    )
    assert_same_rows(
        rows(groups_df),
        [row[:3] for row in brute_force_jaccard_groups(dict(enumerate(texts)))],
    )
    assert len(candidate_counts) == 2 and sum(candidate_counts) < 4 * len(cluster)


def test_link_counts_are_exact_without_comparing_pairs_in_cluster_core(
    spark, monkeypatch
):
    def make_variant(seed: int, n_edits: int) -> str:
        words = random_sentence(0, 110).split()
        for position in random.Random(seed).sample(range(len(words)), n_edits):
            words[position] = f"copy{seed % 150}"
        return " ".join(words)

    # Single-edit variants fall just inside the cluster core, and a pair of them is just above the similarity threshold.
    texts = [make_variant(seed, 1) for seed in range(600)]
    candidate_counts = []
    texts += [
        *texts[:20],
        *(make_variant(seed, 2 + seed % 2) for seed in range(600, 610)),
    ]

    def spy_on_comparisons(candidates_df, compare):
        candidate_counts.append(candidates_df.count())
        return hold_meetings(candidates_df, compare)

    monkeypatch.setattr("matchlake.llm.jaccard_join.hold_meetings", spy_on_comparisons)
    groups_df = jaccard_groups(documents(spark, texts), tile_documents=20)
    assert_same_rows(
        rows(groups_df), brute_force_jaccard_groups(dict(enumerate(texts)))
    )
    assert sum(candidate_counts) < 2 * len(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.integers(30, 100),
    st.floats(0, 1),
    st.booleans(),
    st.integers(0, 2**32),
)
def test_sets_at_similarity_threshold_share_a_signature(
    overlap, percent, split_ratio, differences_first, seed
):
    rng = np.random.default_rng(seed)
    config = SimilarityConfig(percent=percent, class_limits=(3, 6))
    union_size = overlap * 100 // percent
    shingles, frequencies = rng.integers(
        2**64, size=union_size, dtype=np.uint64
    ), rng.integers(2, 12, union_size)
    if differences_first:
        frequencies = np.sort(frequencies)[::-1]
    split_index = overlap + int(split_ratio * (union_size - overlap))
    left_signatures, right_signatures = (
        set(
            compute_signatures(
                shingles[indices], frequencies[indices], len(indices), config
            ).tolist()
        )
        for indices in (np.arange(split_index), np.r_[:overlap, split_index:union_size])
    )
    assert left_signatures & right_signatures


def test_signature_count_is_linear_for_long_text_with_frequent_shingles():
    shingles = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    signatures = compute_signatures(
        shingles, np.full(len(shingles), 10**6), len(shingles), SimilarityConfig()
    )
    assert (
        len(signatures) < 3 * len(shingles) and not np.isin(signatures, shingles).any()
    )


def test_keeps_one_document_per_group_with_edge_case_rows(spark):
    eight_words = "a b c d e f g h"
    seven_words = "s t u v w x y"
    at_threshold = [(5, f"{eight_words} i"), (-(2**63), eight_words.upper())]
    below_threshold = [(6, f"{seven_words} z"), (7, seven_words)]
    edge_cases = [
        (None, eight_words),
        (8, None),
        (9, ""),
        (10, "twice"),
        (10, "twice"),
        (11, "twice"),
        (12, "one"),
        (12, "two"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            table(spark, "documents", at_threshold + below_threshold + edge_cases),
            "component_id",
        )
    )
    expected = [at_threshold[1], *below_threshold, *edge_cases[:4], (12, "two")]
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text", "component_id"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {
        record["doc_id"]: record["text"]
        for record in read_records(sample_dir, "documents")
    }
    assert_same_rows(
        rows(queries.near_duplicate_groups(spark, sample_dir)),
        brute_force_jaccard_groups(texts),
    )
