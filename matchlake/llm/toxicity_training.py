"""Training of the toxicity network from document-level labels.

A toxic text has at least one toxic window and a clean text has none. Following Andrews et al., "Support vector
machines for multiple-instance learning" (2002), training alternates between selecting each text's highest-scoring
window and fitting it to the text's label by backpropagation through time. To guide the first selection, one embedding
dimension is initialized from each feature's log-count ratio (Wang and Manning, "Baselines and bigrams", 2012).
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, xxhash64

from matchlake.llm.arrays import (
    HashedWords,
    sizes_to_offsets,
    rolling_hashes,
    run_starts,
)
from matchlake.llm.columns import sanitize_text
from matchlake.llm.recurrent import Adam, BiGRUWeights, forward, init_network, sigmoid
from matchlake.llm.toxicity import (
    Spellings,
    ToxicityModel,
    WindowConfig,
    Windows,
    tokenize_texts,
)

_SHINGLE_WORDS = 5
_FEATURES_PER_WORD = 20
_INITIAL_LOG_ODDS = -1.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Training uses a seeded sample of whole texts, capped at ``max_rows`` and ``max_bytes`` per label. Documents over
    ``max_document_bytes`` are excluded, because a few of them would exhaust that budget. A feature gets an embedding
    if it occurs in at least ``min_documents`` sampled documents. ``label_noise`` is the fraction of toxic labels that
    the text is not expected to explain, which keeps the network from fitting them to clean windows. Gaussian
    ``input_noise`` reduces overfitting.
    """

    max_rows: int = 3000
    max_bytes: int = 8 * 2**20
    max_document_bytes: int = 2**18
    min_documents: int = 4
    windowing: WindowConfig = WindowConfig()
    dimensions: int = 4
    hidden: int = 8
    epochs: int = 4
    steps_per_epoch: int = 150
    batch_windows: int = 64
    network_rate: float = 0.01
    vector_rate: float = 0.02
    input_noise: float = 0.1
    label_noise: float = 0.05
    seed: int = 0


class _Sample:
    """``Spellings`` with features sorted by slot, for fast lookup by word code."""

    def __init__(self, spellings: Spellings):
        order = np.argsort(spellings.slots, kind="stable")
        self.all = spellings._replace(
            slots=spellings.slots[order], features=spellings.features[order]
        )
        self._offsets = self.all.slots.searchsorted(2 * np.arange(spellings.size + 1))

    def only(self, codes: np.ndarray) -> Spellings:
        """Return the subset for the given word codes, re-encoded from 0."""
        unique_codes, new_codes = np.unique(codes, return_inverse=True)
        sizes = self._offsets[unique_codes + 1] - self._offsets[unique_codes]
        word_codes = np.repeat(np.arange(len(unique_codes)), sizes)
        indices = (
            np.arange(len(word_codes))
            + (self._offsets[unique_codes] - sizes_to_offsets(sizes)[:-1])[word_codes]
        )
        return Spellings(
            new_codes,
            len(unique_codes),
            2 * word_codes + self.all.slots[indices] % 2,
            self.all.features[indices],
        )


def _drop_near_duplicates(words: HashedWords, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the texts to keep, excluding near-duplicates and texts with no words.

    A near-duplicate shares its label and its minimum or maximum shingle hash with an earlier text. Without
    deduplication, every rare word in a heavily duplicated text would look predictive of its label.
    """
    seen = set()
    keep_mask = np.zeros(len(labels), bool)
    for text_index, (start, stop) in enumerate(
        pairwise(sizes_to_offsets(words.counts))
    ):
        if stop > start:
            shingles = rolling_hashes(
                words.hashes[start:stop], min(_SHINGLE_WORDS, stop - start)
            )
            sketch = {
                (labels[text_index], shingles.min()),
                (labels[text_index], shingles.max()),
            }
            keep_mask[text_index] = seen.isdisjoint(sketch)
            seen |= sketch
    return keep_mask


def _significant_log_count_ratios(
    doc_freqs: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    """Return each feature's log-count ratio, or 0 if it is not significant after multiple-testing correction.

    ``doc_freqs`` counts the clean and toxic texts that contain each feature, out of ``class_totals``.
    """
    observed = np.stack([doc_freqs, class_totals - doc_freqs])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_totals / max(class_totals.sum(), 1)
    )
    log_likelihood_ratio = (
        observed
        * np.log(
            np.divide(
                observed, expected, out=np.ones(observed.shape), where=observed > 0
            )
        )
    ).sum(axis=(0, 1))
    log_p_clean, log_p_toxic = np.log((doc_freqs + 1) / (class_totals + 2))
    return np.where(
        log_likelihood_ratio > np.log1p(doc_freqs.shape[1]),
        log_p_toxic - log_p_clean,
        0,
    )


def _initialize_model(
    words: HashedWords, spellings: Spellings, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    encoded = pc.dictionary_encode(pa.array(spellings.features))
    sample = _Sample(spellings._replace(features=encoded.indices.to_numpy()))
    doc_freqs = np.zeros((2, len(encoded.dictionary)), np.int32)
    for label, (start, stop) in zip(labels, pairwise(sizes_to_offsets(words.counts))):
        doc_freqs[label][sample.only(spellings.codes[start:stop]).features] += 1
    vocab_indices = np.flatnonzero(doc_freqs.sum(axis=0) >= config.min_documents)
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (config.dimensions, len(vocab_indices))).astype(
        np.float32
    )
    embeddings[0] = (
        _significant_log_count_ratios(
            doc_freqs[:, vocab_indices], np.bincount(labels, minlength=2)[:, None]
        )
        / _FEATURES_PER_WORD
    )
    network = init_network(2 * config.dimensions, config.hidden, _INITIAL_LOG_ODDS, rng)
    return ToxicityModel(
        config.windowing,
        encoded.dictionary.to_numpy()[vocab_indices],
        embeddings,
        network,
    )


def _most_toxic_window_per_text(windows: Windows, scores: np.ndarray) -> Windows:
    order = np.lexsort((-scores, windows.texts))
    return windows.take(order[run_starts(windows.texts)])


def compute_gradients(
    model: ToxicityModel,
    spellings: Spellings,
    mask: np.ndarray,
    labels: np.ndarray,
    label_noise: float,
    input_noise: np.ndarray | float = 0.0,
) -> tuple[BiGRUWeights, np.ndarray]:
    """Return a batch's mean cross-entropy gradients for the network weights and each feature occurrence's embedding."""
    inputs = spellings.inputs(model.vectors)
    logits, backward = forward(
        model.network, (inputs[spellings.codes] + input_noise).swapaxes(1, 2), mask
    )
    probs = sigmoid(logits)
    posterior = probs / np.maximum(probs + label_noise * (1 - probs), 1e-30)
    network_grads, step_grads = backward(
        (probs - (labels == 1) * posterior) / len(labels)
    )
    input_grads = np.zeros_like(inputs)
    np.add.at(input_grads, spellings.codes, step_grads.swapaxes(1, 2))
    slot_grads = (input_grads * (1 - inputs**2)).reshape(2 * spellings.size, -1)
    return network_grads, slot_grads[spellings.slots].T


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to in-memory texts, using class-balanced batch sampling."""
    keep_mask = _drop_near_duplicates(tokenize_texts(texts), labels)
    words = tokenize_texts(texts.filter(keep_mask))
    labels = labels[keep_mask]
    spellings = Spellings.of(words)
    windows = config.windowing.cover(words.counts)
    model = _initialize_model(words, spellings, labels, config)
    if len(set(labels)) < 2:
        return model
    sample = _Sample(spellings.within(model.vocabulary))
    optimizer = Adam(model.network)
    rng = np.random.default_rng(config.seed)
    sampling_probs = 0.5 / np.bincount(labels)[labels]
    word_scores = sample.all.inputs(model.vectors[:1]).sum(axis=1)
    window_scores = word_scores[windows.words(spellings.codes)[0]].max(axis=0)
    lr_schedule = np.linspace(
        1, 0, config.epochs * config.steps_per_epoch, False, dtype=np.float32
    )
    for epoch, lr_scales in enumerate(lr_schedule.reshape(config.epochs, -1)):
        if epoch:
            window_scores = model.log_odds(
                sample.all.inputs(model.vectors), spellings.codes, windows
            )
        examples = _most_toxic_window_per_text(windows, window_scores)
        for lr_scale, indices in zip(
            lr_scales,
            rng.choice(
                len(labels), (len(lr_scales), config.batch_windows), p=sampling_probs
            ),
        ):
            codes, mask = examples.take(indices).words(spellings.codes)
            batch = sample.only(codes)
            noise = config.input_noise * rng.standard_normal(
                (*codes.shape, 2 * config.dimensions), np.float32
            )
            network_grads, embedding_grads = compute_gradients(
                model, batch, mask, labels[indices], config.label_noise, noise
            )
            optimizer.step(network_grads, lr_scale * config.network_rate)
            for component, gradient in zip(model.vectors, embedding_grads):
                np.subtract.at(
                    component, batch.features, lr_scale * config.vector_rate * gradient
                )
    return model


def _training_sample(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Select the training sample using only ids and sizes, so that only sampled texts are shuffled."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sizes = texts.groupBy("id").agg(
        F.sum(octet_length("text")).alias("bytes"), count("*").alias("rows")
    )
    eligible = sizes.filter(
        (col("bytes") <= config.max_document_bytes) & (col("rows") <= config.max_rows)
    )
    labelled = eligible.join(valid_labels, "id")
    order = [xxhash64(lit(config.seed), "id"), col("id")]
    clean, toxic = (
        labelled.filter(col("label") == label).orderBy(*order).limit(config.max_rows)
        for label in (0, 1)
    )
    running_window = Window.partitionBy("label").orderBy(*order)
    within_budget = (F.sum("bytes").over(running_window) <= config.max_bytes) & (
        F.sum("rows").over(running_window) <= config.max_rows
    )
    sampled_ids = (
        clean.union(toxic)
        .withColumn("fits", within_budget)
        .filter("fits")
        .select("id", "label")
    )
    return texts.join(broadcast(sampled_ids), "id")


def model_to_bytes(model: ToxicityModel) -> bytes:
    """Serialize a model to a NumPy archive, which contains only numeric arrays and is safe to load."""
    archive = io.BytesIO()
    windowing = [model.windowing.words, model.windowing.stride]
    np.savez(archive, windowing, model.vocabulary, model.vectors, *model.network)
    return archive.getvalue()


def model_from_bytes(archive: bytes) -> ToxicityModel:
    """Deserialize a model written by ``model_to_bytes``."""
    windowing, vocabulary, embeddings, *weights = np.load(io.BytesIO(archive)).values()
    return ToxicityModel(
        WindowConfig(*windowing.tolist()),
        vocabulary,
        embeddings,
        BiGRUWeights(*weights),
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model in a single task on a bounded sample of the documents labelled 1 (toxic) or 0 (clean).

    Other label values, null labels and null ids are ignored, and an id with both labels is treated as toxic. Texts
    that are null or have no words are skipped, and the rest are deduplicated. Unless both classes have examples, the
    model flags nothing.
    """
    texts = documents.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    int_labels = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if record_batches := list(batches):
            examples = pa.Table.from_batches(record_batches)
            model = train(
                examples["text"].combine_chunks(), examples["label"].to_numpy(), config
            )
            yield pa.record_batch({"model": [model_to_bytes(model)]})

    sample = (
        _training_sample(texts, int_labels, config)
        .repartition(1)
        .sortWithinPartitions("id", "text")
    )
    if model_row := sample.mapInArrow(fit_partition, "model binary").first():
        return model_from_bytes(model_row.model)
    return train(pa.array([], pa.string()), np.empty(0, int), config)
