"""Tests the quality classifier on held-out labels and its optimized scoring against a reference implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import queries
from matchlake.llm.quality_classifier import (
    SubwordFeatures,
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from matchlake.llm.recipe import is_held_out, train_quality_classifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import read_records, rows

# Synthetic test data: every other text is corrupted with symbols.
TEXTS = [
    random_sentence(seed, 40).replace(" ", " " if seed % 2 else "$$$ ")
    for seed in range(60)
]
LABELS = [(doc_id, doc_id % 2) for doc_id in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_documents = [(60, None), (61, ""), (None, "nobody"), (0, TEXTS[0])]
    edge_case_labels = [(60, 0), (61, None), (None, 1), (0, 1), (1, 7), (99, 1)]
    corpus = with_conflicting_columns(
        table(spark, "documents", [*enumerate(TEXTS), *edge_case_documents]),
        "label",
        "quality",
    )
    return fit_quality_model(
        corpus,
        with_conflicting_columns(
            table(spark, "labels", LABELS + edge_case_labels), "text"
        ),
    )


def test_predicts_held_out_sample_labels(spark, sample_dir):
    predicted = dict(
        rows(
            queries.quality_scores(spark, sample_dir).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    labels = [
        label
        for label in read_records(sample_dir, "labels")
        if label["doc_id"] in predicted
    ]
    for quality in (0, 1):
        correct = [
            predicted[label["doc_id"]] == quality
            for label in labels
            if label["quality"] == quality
        ]
        assert np.mean(correct) > 0.95


def test_score_matches_softmax_classifier_on_mean_embedding(spark, model):
    def reference_score(text: str | None) -> float:
        buckets, frequencies = model.features.bag(pa.array([text or ""]))
        exp_logits = np.exp(
            model.output @ (frequencies @ model.vectors[buckets]) + model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    texts = [*EDGE_CASE_TEXTS, *TEXTS[:4]]
    scores = [
        score
        for (score,) in rows(
            score_quality(documents(spark, texts).coalesce(1), model), "score"
        )
    ]
    assert scores == pytest.approx(list(map(reference_score, texts)), abs=1e-5)
    assert [
        score
        for (score,) in rows(score_quality(documents(spark, texts), model), "score")
    ] == scores


def test_features_are_unigrams_bigrams_and_character_ngrams():
    words = "the thé the the cat catalog the cat".split()
    bigrams = [
        ("pair", *pair) if pair[0] != pair[1] else "ditto"
        for pair in zip(words, words[1:])
    ]
    padded_words = [f"<{word}>" for word in words]
    char_ngrams = [
        word[start : start + n]
        for word in padded_words
        for n in (3, 4, 5)
        for start in range(len(word) - n + 1)
    ]
    counts = Counter([*(("word", word) for word in words), *bigrams, *char_ngrams])
    _, frequencies = SubwordFeatures(buckets=2**31 - 1).bag(pa.array([" ".join(words)]))
    assert sorted(frequencies) == pytest.approx(
        sorted(count / counts.total() for count in counts.values())
    )


def test_end_of_very_long_text_affects_prediction(spark, model):
    prefix = random_sentence(100, 20_000)
    suffix = random_sentence(101, 400_000)
    texts = [f"{prefix} {suffix}", f"{prefix} {suffix.replace(' ', '$$$ ')}"]
    assert rows(score_quality(documents(spark, texts), model), "predicted") == [
        (1,),
        (0,),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, model):
    duplicates = with_conflicting_columns(
        table(spark, "documents", [(None, TEXTS[1])] * 2), "score", "predicted"
    )
    assert (
        rows(score_quality(duplicates, model), "doc_id", "id", "predicted")
        == [(None, "extra", 1)] * 2
    )
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("texts", "training"),
    [([], TrainingConfig()), (TEXTS, TrainingConfig(max_bytes=10))],
)
def test_untrained_model_scores_half_and_predicts_high_quality(spark, texts, training):
    untrained = fit_quality_model(
        documents(spark, texts), table(spark, "labels", LABELS), training
    )
    assert rows(
        score_quality(documents(spark, ["a b"]), untrained), "score", "predicted"
    ) == [(0.5, 1)]


def test_oversized_texts_do_not_consume_training_sample_budget(spark):
    texts = [*TEXTS, *[random_sentence(100, 60_000)] * 20]
    config = TrainingConfig(max_bytes=2**19)
    labels = table(
        spark, "labels", [(doc_id, doc_id % 2) for doc_id in range(len(texts))]
    )
    actual, expected = (
        fit_quality_model(documents(spark, corpus), labels, config)
        for corpus in (texts, TEXTS)
    )
    assert actual.vectors.any() and np.array_equal(actual.vectors, expected.vectors)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = table(spark, "labels", LABELS)
    for name, split_labels in {
        "all": labels,
        "training": labels.filter(~is_held_out()),
    }.items():
        documents(spark, TEXTS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        split_labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    actual, expected = (
        train_quality_classifier(spark, f"{tmp_path}/{name}")
        for name in ("all", "training")
    )
    assert actual.vectors.any() and np.array_equal(actual.vectors, expected.vectors)


def test_training_follows_numerical_cross_entropy_gradient(spark):
    corpus = documents(spark, TEXTS[:1])
    labels = table(spark, "labels", [(0, 1)])

    def fit_params(learning_rate: float) -> np.ndarray:
        """Return the text's mean embedding, the output weights and the bias after three training steps."""
        model = fit_quality_model(
            corpus,
            labels,
            TrainingConfig(dimensions=4, epochs=3, learning_rate=learning_rate),
        )
        buckets, frequencies = model.features.bag(pa.array(TEXTS[:1]))
        return np.concatenate(
            [frequencies @ model.vectors[buckets], model.output.ravel(), model.bias],
            dtype=float,
        )

    def compute_loss(params: np.ndarray) -> float:
        exp_logits = np.exp(params[4:12].reshape(2, 4) @ params[:4] + params[12:])
        return -np.log(exp_logits[1] / exp_logits.sum())

    params = fit_params(0.0)
    for learning_rate in (0.9, 0.6, 0.3):
        gradient = (
            np.array(
                [
                    compute_loss(params + delta) - compute_loss(params - delta)
                    for delta in 1e-6 * np.eye(14)
                ]
            )
            / 2e-6
        )
        gradient[4:12] /= 1 + params[:4] @ params[:4]
        params = params - learning_rate * gradient
    assert fit_params(0.9) == pytest.approx(params, abs=1e-5)
