"""Quality classifier based on fastText: Joulin et al., "Bag of tricks for efficient text classification" (2017).

Words, word bigrams and per-word character n-grams are hashed into an embedding table. A document is represented by
its mean embedding, and a softmax layer gives the two class probabilities. The embeddings and softmax are trained by
stochastic gradient descent on a bounded sample. Scoring reads the corpus once and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from matchlake.llm.arrays import HashedWords, rolling_hashes, split_words, text_slices
from matchlake.llm.columns import sanitize_text, with_struct_fields

_SLICE_BYTES = 2**20

# All repeated-word bigrams share one bucket, so what is learned about repetition generalises to unseen words.
_DITTO_BUCKET = 0


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashes words, word bigrams and character n-grams of the given ``sizes`` into ``buckets``."""

    buckets: int = 2**18
    sizes: tuple[int, ...] = (3, 4, 5)

    def _buckets_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).astype(np.int32)

    def within_words(
        self, words: HashedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's dictionary code, then the word code and bucket of every feature of a distinct ``<word>``."""
        encoded = pc.dictionary_encode(words.hashes)
        codes = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        tokens = [f"<{word}>" for word in words.spellings(word_indices)]
        characters = np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32)
        feature_word_codes = [np.arange(len(tokens), dtype=np.int32)]
        buckets = [self._buckets_of(hashes)]
        char_word_codes = np.repeat(
            feature_word_codes[0], np.fromiter(map(len, tokens), np.int64, len(tokens))
        )
        for size in self.sizes:
            ngrams = rolling_hashes(characters, size)
            valid_starts = np.flatnonzero(
                char_word_codes[: len(ngrams)] == char_word_codes[size - 1 :]
            )
            feature_word_codes.append(char_word_codes[valid_starts])
            buckets.append(self._buckets_of(ngrams[valid_starts]))
        return codes, np.concatenate(feature_word_codes), np.concatenate(buckets)

    def word_pairs(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the text row index and the bucket of each word bigram."""
        buckets = self._buckets_of(rolling_hashes(words.hashes, 2))
        rows = words.rows
        buckets[words.hashes[1:] == words.hashes[:-1]] = _DITTO_BUCKET
        same_row = rows[1:] == rows[:-1]
        return rows[1:][same_row], buckets[same_row]

    def bag(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of a single text and their relative frequencies."""
        words = split_words(text)
        codes, feature_word_codes, subwords = self.within_words(words)
        bigrams = self.word_pairs(words)[1]
        counts = np.concatenate(
            [np.bincount(codes)[feature_word_codes], np.ones(len(bigrams))]
        )
        buckets, inverse = np.unique(
            np.concatenate([subwords, bigrams]), return_inverse=True
        )
        return buckets, (np.bincount(inverse, counts) / max(counts.sum(), 1)).astype(
            np.float32
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a seeded sample of whole texts, capped at ``max_rows`` and a total of ``max_bytes``.

    Documents over ``max_document_bytes`` are excluded, because a few of them would exhaust the sample budget.
    """

    max_rows: int = 5000
    max_bytes: int = 16 * 2**20
    max_document_bytes: int = 2**18
    features: SubwordFeatures = SubwordFeatures()
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: one embedding per bucket, and the softmax ``output`` weights and ``bias`` per class."""

    features: SubwordFeatures
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _run_sgd(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], config: TrainingConfig
) -> list[np.ndarray]:
    """Minimise cross-entropy one document at a time, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((config.features.buckets, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    indices = np.concatenate([rng.permutation(len(bags)) for _ in range(config.epochs)])
    for index, learning_rate in zip(
        indices,
        np.linspace(config.learning_rate, 0, len(indices), False, dtype=np.float32),
    ):
        buckets, frequencies = bags[index]
        embeddings = vectors.take(buckets, axis=0)
        mean = frequencies @ embeddings
        logits = output @ mean + bias
        step = -learning_rate * np.exp(logits - np.logaddexp(*logits))
        step[labels[index]] += learning_rate
        # Normalise the update so the mean embedding moves equally far for short and long documents.
        vectors[buckets] = embeddings + np.outer(
            frequencies / (frequencies @ frequencies or 1), step @ output
        )
        output += np.outer(step, mean) / (1 + mean @ mean)
        bias += step
    return [vectors, output, bias]


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled documents using ids and sizes, so that only the sampled texts are shuffled."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sizes = texts.groupBy("id").agg(
        F.sum(octet_length("text")).alias("bytes"), count("*").alias("rows")
    )
    sort_keys = [xxhash64(lit(config.seed), "id"), col("id")]
    eligible = sizes.filter(
        (col("bytes") <= config.max_document_bytes) & (col("rows") <= config.max_rows)
    )
    sampled = (
        eligible.join(valid_labels, "id").orderBy(*sort_keys).limit(config.max_rows)
    )
    window = Window.orderBy(*sort_keys)
    within_budget = (F.sum("bytes").over(window) <= config.max_bytes) & (
        F.sum("rows").over(window) <= config.max_rows
    )
    return texts.join(
        broadcast(
            sampled.withColumn("fits", within_budget)
            .filter("fits")
            .select("id", "label")
        ),
        "id",
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a quality model on the documents that ``labels`` marks as 1 (good) or 0 (bad).

    Other labels, null labels and null ids are ignored, and an id with both labels counts as bad. Null text is treated
    as empty, and duplicate documents are used once per occurrence. With no training examples, every score is 0.5.
    """
    texts = documents.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    int_labels = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, targets = [], []
        for batch in batches:
            bags += [
                config.features.bag(batch["text"][row : row + 1])
                for row in range(len(batch))
            ]
            targets += batch["label"].to_pylist()
        serialized = [
            [weights.tobytes()] for weights in _run_sgd(bags, targets, config)
        ]
        yield pa.record_batch(serialized, names=["vectors", "output", "bias"])

    sample = (
        _sample_training_data(texts, int_labels, config)
        .repartition(1)
        .sortWithinPartitions("id", "text")
    )
    fitted = sample.mapInArrow(
        fit_partition, "vectors binary, output binary, bias binary"
    ).first()
    vectors, output, bias = (
        np.frombuffer(weights, np.float32)
        for weights in fitted or _run_sgd([], [], config)
    )
    return QualityModel(
        config.features,
        vectors.reshape(-1, config.dimensions),
        output.reshape(2, -1),
        bias,
    )


def _predict_scores(
    texts: pa.Array, features: SubwordFeatures, coefficients: np.ndarray, bias: float
) -> np.ndarray:
    words = split_words(texts)
    codes, feature_word_codes, subwords = features.within_words(words)
    bigram_rows, bigrams = features.word_pairs(words)

    def sum_per_text(
        subword_weights: np.ndarray | None, bigram_weights: np.ndarray | None
    ) -> np.ndarray:
        per_word = np.bincount(feature_word_codes, subword_weights)[codes]
        return np.bincount(words.rows, per_word, len(texts)) + np.bincount(
            bigram_rows, bigram_weights, len(texts)
        )

    log_odds = (
        sum_per_text(coefficients[subwords], coefficients[bigrams])
        / np.maximum(sum_per_text(None, None), 1)
        + bias
    )
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a document is good, and ``predicted``: 1 if it is at least 0.5, else 0.

    Texts are never truncated. A text that is null or has no words has no features and is scored from the bias alone.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through, unless a result column of the same name overwrites them.
    """
    # Mean pooling and the logits are both linear, so tasks need only one coefficient per bucket.
    coefficients = model.vectors @ (model.output[1] - model.output[0])
    features = model.features
    bias = float(model.bias[1] - model.bias[0])

    @arrow_udf("double")
    def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                pa.array(_predict_scores(chunk, features, coefficients, bias))
                for chunk in text_slices(texts, _SLICE_BYTES)
            )

    scored = with_struct_fields(
        documents, struct(quality_score(sanitize_text(text_column)).alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
