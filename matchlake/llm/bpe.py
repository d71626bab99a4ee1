"""Byte-level BPE encoding and decoding with a vocabulary in the JSON format of the ``tokenizers`` library.

Merging is vectorized rather than done word by word. Each task stores the distinct pieces of a partition slice in one
linked list and indexes every adjacent pair by its merge rank. Merges are then applied in ascending rank order, each
at all of its positions at once, and the newly adjacent pairs are added to the index.
"""

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from matchlake.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    pack_binary,
    run_starts,
    text_slices,
    unpack_binary,
)
from matchlake.llm.bpe_pieces import split_pieces
from matchlake.llm.columns import sanitize_text, with_struct_fields

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes stored as their own code point in a vocabulary file. The rest are mapped to U+0100 onwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SLICE_BYTES = 6 * 2**20
_SLICE_TOKENS = 2**18
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``tokens`` maps ids to bytes, and ``merges`` maps ranks to (left, right, merged) ids."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config.get("added_tokens", [])
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
        or any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix, suffix or dropout."
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The file is only needed on the driver. Its truncation and padding settings are ignored.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    config = json.loads(file.read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    remapped = enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(code): byte for code, byte in remapped
    }
    ids = config["model"]["vocab"]
    special_ids = {
        token["content"]: token["id"] for token in config.get("added_tokens", [])
    }
    tokens = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in ids.items()
        if token not in special_ids
    }
    tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return Vocabulary(
        pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        ),
        np.array(
            [
                ids[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            np.int32,
        ),
        np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        ).reshape(-1, 3),
        special_ids,
    )


class _PairIndex:
    """A doubly linked list of symbols, with the start positions of adjacent pairs indexed by merge rank.

    Entries are invalidated lazily: those made stale by an earlier merge are skipped when their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, piece_offsets: np.ndarray, merges: np.ndarray
    ):
        self._symbols = np.append(symbols, np.int32(_NONE))
        self._following = np.append(
            np.arange(1, len(symbols) + 1, dtype=np.int32), np.int32(_NONE)
        )
        self._preceding = np.arange(-1, len(symbols), dtype=np.int32)
        self._following[piece_offsets[1:] - 1] = self._preceding[piece_offsets[:-1]] = (
            _NONE
        )
        self._merges = merges
        keys = self._pair_keys(merges[:, 0], merges[:, 1])
        self._key_ranks = np.argsort(keys).astype(np.min_scalar_type(len(merges)))
        self._keys = np.append(keys[self._key_ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(symbols), _SLICE_TOKENS):
            self._enter(
                np.arange(
                    start, min(start + _SLICE_TOKENS, len(symbols)), dtype=np.int32
                )
            )

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _enter(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs at ``starts``. The symbol past a piece's end is ``_NONE``, which never merges."""
        keys = self._pair_keys(
            self._symbols[starts], self._symbols[self._following[starts]]
        )
        key_indices = self._keys.searchsorted(keys)
        can_merge = self._keys[key_indices] == keys
        ranks = self._key_ranks[key_indices[can_merge]]
        order = ranks.argsort(kind="stable")
        starts = starts[can_merge][order]
        ranks = ranks[order]
        rank_offsets = run_starts(ranks)
        for rank, (begin, end) in zip(
            ranks[rank_offsets].tolist(), pairwise([*rank_offsets.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(starts[begin:end])

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        starts = np.sort(starts)
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self._following[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges[rank].tolist()
        starts = np.concatenate(self._positions.pop(rank))
        starts = starts[
            (self._symbols[starts] == left)
            & (self._symbols[self._following[starts]] == right)
        ]
        if len(starts) == 0:
            return
        if left == right:
            starts = self._without_overlaps(starts)
        right_positions = self._following[starts]
        self._symbols[starts], self._symbols[right_positions] = merged, _NONE
        # Read before relinking: for adjacent merges this points to a cleared symbol, so their pair is indexed once.
        prev_positions = self._preceding[starts]
        self._following[starts] = self._following[right_positions]
        self._preceding[self._following[starts]] = starts
        self._enter(np.concatenate([prev_positions, starts]))

    def merged(self) -> np.ndarray:
        """Apply all merges and return each token id at its first byte's position, with ``_NONE`` elsewhere."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols[:-1]


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = unpack_binary(pieces, np.uint8)
    symbols = vocabulary.byte_ids[data]
    for token, token_id in vocabulary.special_ids.items():
        if (piece_index := pieces.index(token.encode()).as_py()) >= 0:
            symbols[offsets[piece_index] : offsets[piece_index + 1]] = _NONE
            symbols[offsets[piece_index]] = token_id
    symbols = _PairIndex(symbols, offsets, vocabulary.merges).merged()
    token_positions = np.flatnonzero(symbols != _NONE)
    return pa.ListArray.from_arrays(
        token_positions.searchsorted(offsets), symbols[token_positions]
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Yield batches of token id lists for ``texts``, which must be non-null. Each distinct piece is encoded once."""
    if len(texts) == 0:
        return
    pieces, counts = zip(
        *(split_pieces(chunk, vocabulary.special_ids) for chunk in text_slices(texts))
    )
    distinct = pc.dictionary_encode(pa.concat_arrays(pieces))
    encoded = _encode_pieces(distinct.dictionary, vocabulary)
    for (start, stop), pieces_per_text in zip(
        pairwise(sizes_to_offsets(list(map(len, pieces)))), counts
    ):
        ids = encoded.take(distinct.indices[start:stop])
        yield pa.ListArray.from_arrays(
            ids.offsets.take(sizes_to_offsets(pieces_per_text)), ids.values
        )


def decode_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids = pc.fill_null(id_lists.flatten(), _NONE).to_numpy()
    valid_positions = np.flatnonzero((ids >= 0) & (ids < len(vocabulary.tokens)))
    data, token_offsets = unpack_binary(
        vocabulary.tokens.take(ids[valid_positions]), np.uint8
    )
    list_offsets = sizes_to_offsets(
        pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
    )
    text_bytes = pack_binary(
        data, token_offsets[valid_positions.searchsorted(list_offsets)]
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens``, plus the ``decoded`` text if ``round_trip`` is set.

    No special tokens are inserted, but any that appear in the text map to their ids. Null text is treated as empty
    and has no tokens. Texts are never truncated, and when identical pairs overlap the leftmost is merged. Rows are
    encoded independently, so duplicates are preserved and empty input produces empty output. Other columns pass
    through unless an output column of the same name overwrites them.
    """

    @arrow_udf("token_ids array<int>" + (", decoded string" if round_trip else ""))
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            chunk for texts in batches for chunk in text_slices(texts, _SLICE_BYTES)
        )
        for ids in chain.from_iterable(
            encode_texts(chunk, vocabulary) for chunk in chunks
        ):
            fields = {"token_ids": ids} | (
                {"decoded": decode_ids(ids, vocabulary)} if round_trip else {}
            )
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    encoded = with_struct_fields(documents, bpe_encode(sanitize_text(text_column)))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids, including special tokens, into a ``decoded`` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes become
    replacement characters. Rows and other columns are handled as in ``encode``.
    """

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            chunks = bounded_slices(
                id_lists, pc.list_value_length(id_lists), _SLICE_TOKENS
            )
            yield from (decode_ids(chunk, vocabulary) for chunk in chunks)

    return df.withColumn("decoded", bpe_decode(col(ids_column)))
