"""Tests the toxicity network against a word-by-word reference, numerical gradients and held-out labels.

The insults in this module are made up for the tests.
"""

import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm import queries, toxicity_training
from matchlake.llm.recurrent import BiGRUWeights, init_network
from matchlake.llm.toxicity import (
    ToxicityScorer,
    Spellings,
    ToxicityModel,
    WindowConfig,
    tokenize_texts,
    score_toxicity,
)
from matchlake.llm.toxicity_training import (
    TrainingConfig,
    fit_toxicity_model,
    compute_gradients,
    train,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, read_records, rows

FAST_TRAINING = TrainingConfig(epochs=2, steps_per_epoch=60, batch_windows=32)
INSULTS = ["snorkwit", "Blargface", "wuzzhead"]


def make_toxic_text(seed: int, insult: str, length: int = 80) -> str:
    words = random_sentence(seed, length).split()
    words.insert(random.Random(seed).randrange(length), insult)
    return " ".join(words)


def score_texts(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    return ToxicityScorer(model).judge(pa.array(texts)).field("score").to_numpy()


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    texts = [
        (
            make_toxic_text(seed, INSULTS[seed % 3])
            if seed % 2
            else random_sentence(seed, 80)
        )
        for seed in range(200)
    ]
    return train(pa.array(texts), np.arange(200) % 2, FAST_TRAINING)


def random_model(texts: list[str]) -> ToxicityModel:
    """Build a random double-precision model with an embedding for every second feature of the texts."""
    rng = np.random.default_rng(0)
    vocabulary = np.unique(Spellings.of(tokenize_texts(pa.array(texts))).features)[::2]
    network = BiGRUWeights(
        *(rng.normal(0, 0.7, weights.shape) for weights in init_network(4, 3, 0, rng))
    )
    return ToxicityModel(
        WindowConfig(6, 4),
        vocabulary,
        rng.normal(0, 0.4, (2, len(vocabulary))),
        network,
    )


def reference_word_embedding(model: ToxicityModel, word: str) -> np.ndarray:
    word_feature, *char_ngrams = Spellings.of(tokenize_texts(pa.array([word]))).features
    assert len(char_ngrams) == sum(
        max(len(f"<{word}>") - size + 1, 0) for size in (3, 4, 5)
    )
    embeddings = dict(zip(model.vocabulary, model.vectors.T))
    zero = np.zeros(len(model.vectors))
    return np.tanh(
        [
            *embeddings.get(word_feature, zero),
            *sum(embeddings.get(ngram, zero) for ngram in char_ngrams),
        ]
    )


def reference_window_probability(model: ToxicityModel, words: list[str]) -> float:
    """Compute one window's toxicity probability directly from the published GRU and attention equations."""
    net = model.network
    inputs = [reference_word_embedding(model, word) for word in words]

    def run_gru(direction: int, sequence: list[np.ndarray]) -> list[np.ndarray]:
        gate_params = (
            np.split(weights[direction], 3)
            for weights in (net.input, net.recurrent, net.gate_bias[:, :, 0])
        )
        (w_r, w_z, w_n), (u_r, u_z, u_n), (b_r, b_z, b_n) = gate_params
        hidden_states = [np.zeros(len(u_r))]
        for x in sequence:
            h = hidden_states[-1]
            r = 1 / (1 + np.exp(-w_r @ x - u_r @ h - b_r))
            z = 1 / (1 + np.exp(-w_z @ x - u_z @ h - b_z))
            hidden_states.append(
                (1 - z) * h + z * np.tanh(w_n @ x + r * (u_n @ h) + b_n)
            )
        return hidden_states[1:]

    bigru_states = [
        np.concatenate(pair)
        for pair in zip(run_gru(0, inputs), run_gru(1, inputs[::-1])[::-1])
    ]
    attention = [
        np.exp(net.query @ np.tanh(net.attention @ state)) for state in bigru_states
    ]
    return 1 / (
        1
        + np.exp(
            -net.output @ np.average(bigru_states, axis=0, weights=attention)
            - net.output_bias[0]
        )
    )


def reference_prediction(model: ToxicityModel, text: str) -> tuple:
    words = re.findall(r'[^\x20\x09-\x0D.,;:?"()\[\]{}<>|/]+', text.lower())
    window_size = model.windowing.words
    last_start = max(len(words) - window_size, 0)
    starts = (
        {*range(0, last_start, model.windowing.stride), last_start} if words else set()
    )
    probs = [
        reference_window_probability(model, words[start : start + window_size])
        for start in starts
    ]
    return (
        pytest.approx(max(probs, default=0)),
        len(probs),
        sum(prob >= 0.5 for prob in probs),
    )


def test_scores_match_reference_network_over_all_windows(spark):
    texts = [
        "",
        "(...)",
        "Zoë, ZOË! 😀",
        *(random_sentence(length, length) for length in range(1, 24)),
    ]
    model = random_model(texts)
    expected = [reference_prediction(model, text) for text in texts]
    assert (
        rows(
            score_toxicity(documents(spark, texts), model),
            "score",
            "n_windows",
            "n_toxic_windows",
        )
        == expected
    )
    small_cache_scorer = ToxicityScorer(model, remembered=7)
    assert [
        tuple(small_cache_scorer.judge(pa.array([text]))[0].as_py().values())
        for text in texts
    ] == expected


def test_backpropagation_matches_numerical_gradients():
    texts = ["ba do ba fegi ku", "do la", "ku"]
    labels = np.array([1, 0, 1])
    label_noise = 0.1
    model = random_model(texts)
    words = tokenize_texts(pa.array(texts))
    spellings = Spellings.of(words).within(model.vocabulary)
    codes, mask = model.windowing.cover(words.counts).words(spellings.codes)
    network_grads, occurrence_grads = compute_gradients(
        model, spellings._replace(codes=codes), mask, labels, label_noise
    )
    embedding_grads = np.stack(
        [
            np.bincount(spellings.features, grads, len(model.vocabulary))
            for grads in occurrence_grads
        ]
    )

    def compute_loss() -> float:
        toxic_label_probs = label_noise + (1 - label_noise) * np.array(
            [reference_window_probability(model, text.split()) for text in texts]
        )
        return -np.log(
            np.where(labels, toxic_label_probs, 1 - toxic_label_probs)
        ).mean()

    for weights, gradient in zip(
        [*model.network, model.vectors], [*network_grads, embedding_grads]
    ):
        assert np.abs(gradient).max() > 1e-5
        for index in np.ndindex(weights.shape):
            original, losses = weights[index], []
            for weights[index] in (original + 1e-6, original - 1e-6):
                losses.append(compute_loss())
            weights[index] = original
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_detects_single_insult_anywhere_in_very_long_text(model):
    filler = random_sentence(1000, 30_000)
    scores = score_texts(
        model,
        [
            f"snorkwit {filler} {filler}",
            f"{filler} (Wuzzhead) {filler}",
            f"{filler} {filler} blargface",
            filler,
        ],
    )
    assert list(scores >= 0.5) == [True, True, True, False]


def test_detects_unseen_spellings_from_character_ngrams(model):
    obfuscated = ["snorkwits", "blargfac3", "you-wuzzhead!"]
    assert (
        score_texts(
            model,
            [
                make_toxic_text(seed, word)
                for seed, word in enumerate(obfuscated, start=900)
            ],
        )
        >= 0.5
    ).all()


def test_learns_to_distinguish_phrases_by_word_order():
    phrases = ["you fight vermin", "fight you vermin"]
    texts = [make_toxic_text(seed, phrases[seed % 2], 6) for seed in range(700)]
    labels = np.arange(700) % 2
    model = train(pa.array(texts[:600]), labels[:600])
    assert ((score_texts(model, texts[600:]) >= 0.5) == labels[600:]).mean() >= 0.95


def test_handles_edge_cases_duplicate_rows_conflicting_columns_and_empty_input(
    spark, model
):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "y" * 300_000]),
        *[(None, make_toxic_text(500, "snorkwit"))] * 2,
    ]
    scored = score_toxicity(
        with_conflicting_columns(
            table(spark, "documents", records), "score", "predicted"
        ),
        model,
    )
    *edge_case_rows, toxic_row, duplicate_row = rows(
        scored, "score", "predicted", "value"
    )
    assert edge_case_rows[:4] == [(0.0, 0, "extra")] * 4 and all(
        0 <= score < 0.5 for score, _, _ in edge_case_rows
    )
    assert toxic_row == (pytest.approx(duplicate_row[0]), 1, "extra")
    assert "Exchange" not in physical_plan(scored)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [[], [(0, None, 1), (1, None, 7), (2, None, None), (None, None, 0), (3, None, 0)]],
)
def test_flags_nothing_without_training_examples_of_both_classes(spark, labels):
    corpus = documents(spark, ["you snorkwit", "hello", "there", None])
    untrained = fit_toxicity_model(
        corpus, table(spark, "labels", labels), FAST_TRAINING
    )
    assert rows(score_toxicity(corpus, untrained), "predicted") == [(0,)] * 4


def test_training_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    texts = spark.range(300).selectExpr(
        "id", "repeat('x', if(id = 0, 5000, if(id < 30, 100, 10))) AS text"
    )
    labels = (
        spark.range(300)
        .selectExpr("id", "int(id < 30) AS label")
        .union(spark.range(30).selectExpr("id", "0"))
    )
    config = replace(
        FAST_TRAINING, max_rows=40, max_bytes=2000, max_document_bytes=1000
    )
    sample, repartitioned_sample = (
        rows(toxicity_training._training_sample(texts.repartition(n), labels, config))
        for n in (1, 5)
    )
    assert sorted(sample) == sorted(repartitioned_sample)
    assert (
        sorted((label, len(text)) for _, text, label in sample)
        == [(0, 10)] * 40 + [(1, 100)] * 20
    )


def test_windows_must_overlap():
    with pytest.raises(ValueError):
        WindowConfig(words=8, stride=8)


def test_predicts_held_out_sample_labels(spark, large_sample_dir):
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, large_sample_dir).collect()
    }
    assert len(scored) == len(read_records(large_sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = [
        label
        for label in read_records(large_sample_dir, "labels")
        if scored[label["doc_id"]].held_out
    ]
    for toxic, min_recall in [(0, 0.98), (1, 0.88)]:
        correct = [
            scored[label["doc_id"]].predicted == toxic
            for label in labels
            if label["toxic"] == toxic
        ]
        assert np.mean(correct) >= min_recall
