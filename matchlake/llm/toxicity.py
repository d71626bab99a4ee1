"""Toxicity scoring with a recurrent network over overlapping word windows.

Each word is represented by its embedding concatenated with the sum of its character n-gram embeddings, so unseen or
obfuscated words still have subword features. The network in ``recurrent`` scores each window, and a text gets its
maximum window score, so surrounding clean text does not dilute it. Scoring scans the corpus once, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from matchlake.llm.arrays import (
    HashedWords,
    sizes_to_offsets,
    pack_binary,
    split_words,
    text_slices,
    unpack_binary,
)
from matchlake.llm.columns import sanitize_text, with_struct_fields
from matchlake.llm.quality_classifier import SubwordFeatures
from matchlake.llm.recurrent import BiGRUWeights, forward, sigmoid

# Punctuation that ends a word. Excludes characters that can substitute for a letter, such as ! $ @ and *.
WORD_DELIMITERS = b'.,;:?"()[]{}<>|/'

# Words and their character n-grams are identified by 31-bit hashes.
FEATURES = SubwordFeatures(buckets=2**31 - 1, sizes=(3, 4, 5))

_SLICE_BYTES = 2**20
_WINDOW_BATCH_SIZE = 512
_DELIMITER_TO_SPACE = np.array(
    [0x20 if byte in WORD_DELIMITERS else byte for byte in range(256)], np.uint8
)


def tokenize_texts(texts: pa.Array) -> HashedWords:
    """Lowercase the texts and split them into words."""
    data, offsets = unpack_binary(pc.utf8_lower(texts), np.uint8)
    return split_words(pack_binary(_DELIMITER_TO_SPACE.take(data), offsets))


class Spellings(NamedTuple):
    """Dictionary-encoded words: a code per token (``codes``), and the ``features`` of the ``size`` distinct words.

    A feature's slot is ``2 * code`` for the word itself and ``2 * code + 1`` for a character n-gram.
    """

    codes: np.ndarray
    size: int
    slots: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, words: HashedWords) -> "Spellings":
        codes, feature_word_codes, features = FEATURES.within_words(words)
        size = codes.max(initial=-1) + 1
        slots = 2 * feature_word_codes
        slots[size:] += 1
        return cls(codes, size, slots, features)

    def within(self, vocabulary: np.ndarray) -> "Spellings":
        """Drop out-of-vocabulary features and map the rest to their vocabulary indices."""
        indices = (
            pc.index_in(pa.array(self.features), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        return self._replace(
            slots=self.slots[indices >= 0], features=indices[indices >= 0]
        )

    def inputs(self, embeddings: np.ndarray) -> np.ndarray:
        """Return one row of network inputs per distinct word. ``embeddings`` has one column per feature."""
        slots = self.slots.astype(np.intp)
        features = self.features.astype(np.intp)
        sums = [
            np.bincount(slots, component.take(features), 2 * self.size)
            for component in embeddings
        ]
        return np.tanh(np.stack(sums, axis=1).astype(embeddings.dtype)).reshape(
            self.size, 2 * len(embeddings)
        )


class Windows(NamedTuple):
    """Word windows as parallel arrays of text index, start offset into the flattened words, and length."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Windows":
        return Windows(*(column[indices] for column in self))

    def words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word code at each time step of each window, and a mask that is false for padding."""
        steps = np.arange(self.lengths.max())[:, None]
        return (
            codes[self.starts + np.minimum(steps, self.lengths - 1)],
            steps < self.lengths,
        )


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window size (``words``) and ``stride``. The last window is aligned to the end of its text."""

    words: int = 32
    stride: int = 24

    def __post_init__(self):
        if not 0 < self.stride < self.words:
            raise ValueError(
                f"Windows of {self.words} words do not overlap at a stride of {self.stride}."
            )

    def cover(self, word_counts: np.ndarray) -> Windows:
        """Build the windows for texts with these word counts. A short text has one window; an empty one has none."""
        last_starts = np.maximum(word_counts - self.words, 0)
        window_counts = np.where(word_counts > 0, -(-last_starts // self.stride) + 1, 0)
        text_indices = np.repeat(np.arange(len(word_counts)), window_counts)
        window_indices = (
            np.arange(len(text_indices)) - sizes_to_offsets(window_counts)[text_indices]
        )
        starts = sizes_to_offsets(word_counts)[text_indices] + np.minimum(
            window_indices * self.stride, last_starts[text_indices]
        )
        return Windows(
            text_indices, starts, np.minimum(word_counts, self.words)[text_indices]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A feature ``vocabulary``, its embeddings (one column of ``vectors`` per feature) and the network weights."""

    windowing: WindowConfig
    vocabulary: np.ndarray
    vectors: np.ndarray
    network: BiGRUWeights

    def log_odds(
        self, inputs: np.ndarray, codes: np.ndarray, windows: Windows
    ) -> np.ndarray:
        """Return the toxicity logit of each window. ``codes`` maps each token to a row of ``inputs``."""
        logits = np.empty(len(windows.texts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            step_codes, mask = windows.take(batch).words(codes)
            logits[batch] = forward(
                self.network, inputs.take(step_codes, axis=0).swapaxes(1, 2), mask
            )[0]
        return logits


class ToxicityScorer:
    """Scores batches of texts, caching the network inputs of up to ``remembered`` recently seen words."""

    def __init__(self, model: ToxicityModel, remembered: int = 2**19):
        self._model = model
        # The cache is indexed by hash modulo its size, so these initial sentinel hashes never match a word.
        self._hashes = np.arange(1, remembered + 1, dtype=np.uint64)
        self._inputs = np.zeros(
            (remembered, 2 * len(model.vectors)), model.vectors.dtype
        )

    def _inputs_and_codes(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        encoded = pc.dictionary_encode(words.hashes)
        codes = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        token_indices = np.empty(len(hashes), np.int64)
        token_indices[codes] = np.arange(len(codes))
        cache_indices = (hashes % np.uint64(len(self._hashes))).astype(np.int64)
        inputs = self._inputs.take(cache_indices, axis=0)
        is_miss = self._hashes[cache_indices] != hashes
        uncached_words = split_words(
            words.words_and_gaps.take(2 * token_indices[is_miss])
        )
        inputs[is_miss] = (
            Spellings.of(uncached_words)
            .within(self._model.vocabulary)
            .inputs(self._model.vectors)
        )
        self._hashes[cache_indices[is_miss]] = hashes[is_miss]
        is_inserted = is_miss & (self._hashes[cache_indices] == hashes)
        self._inputs[cache_indices[is_inserted]] = inputs[is_inserted]
        return inputs, codes

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Score the texts, returning the fields that ``score_toxicity`` adds, except ``predicted``."""
        words = tokenize_texts(texts)
        windows = self._model.windowing.cover(words.counts)
        logits = self._model.log_odds(*self._inputs_and_codes(words), windows)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.texts, logits)
        counts = (
            np.bincount(indices, minlength=len(texts))
            for indices in (windows.texts, windows.texts[logits >= 0])
        )
        return pa.StructArray.from_arrays(
            [sigmoid(max_logits), *counts], ["score", "n_windows", "n_toxic_windows"]
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add each document's toxicity probability as ``score``, and ``predicted``: 1 if it is at least 0.5, else 0.

    ``n_windows`` and ``n_toxic_windows`` distinguish a single toxic passage from a text that is toxic throughout.

    Texts are not truncated. A text that is null or has no words has no windows and scores 0. Rows are scored
    independently, so duplicates are kept and empty input returns an empty result. Other columns pass through, unless
    overwritten by a result column of the same name.
    """

    @arrow_udf("score double, n_windows long, n_toxic_windows long")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(model)
        for texts in batches:
            yield from map(scorer.judge, text_slices(texts, _SLICE_BYTES))

    scored = with_struct_fields(documents, score_batches(sanitize_text(text_column)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
