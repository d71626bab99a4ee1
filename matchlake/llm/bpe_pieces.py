r"""Pre-tokenization for byte-level BPE: splits texts into pieces that merges never cross.

The pieces are the matches of the pattern below. Their boundaries depend only on the classes of a few adjacent
characters, so all boundaries in a batch are found at once with vectorized operations::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from matchlake.llm.arrays import pack_binary, unpack_binary

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SPACE, _LETTER, _NUMBER = 1, 2, 3
_NEGATED_CLASS_PATTERNS = {_SPACE: r"\S+", _LETTER: r"\P{L}+", _NUMBER: r"\P{N}+"}


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify code points using the Unicode tables of the tokenizer's regex engine, which differ from Python's."""
    alphabet = np.union1d(np.arange(128), code_points[code_points >= 128])
    characters = "".join(map(chr, alphabet))
    lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    for char_class, negated_pattern in _NEGATED_CLASS_PATTERNS.items():
        lookup[
            _code_points(
                normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                    characters
                )
            )
        ] = char_class
    return lookup[code_points]


def _find_special_token_spans(
    text: str, text_bounds: np.ndarray, special_tokens: Collection[str]
) -> list[tuple[int, int]]:
    found = sorted(
        (token for token in special_tokens if token in text), key=len, reverse=True
    )
    pattern = re.compile("|".join(map(re.escape, found)))
    return (
        [
            match.span()
            for span in pairwise(text_bounds)
            for match in pattern.finditer(text, *span)
        ]
        if found
        else []
    )


def _find_piece_boundaries(
    code_points: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Flag piece boundaries before each character and after the last. Matching never looks across a hard boundary."""
    char_classes = _classify_characters(code_points)
    is_boundary = is_hard_boundary.copy()
    is_class_change = char_classes[:-1] != char_classes[1:]
    is_boundary[1:-1] |= is_class_change
    # Split off the last character of a whitespace run. If it is a plain space, it prefixes the next piece.
    is_last_space = (
        (char_classes[:-1] == _SPACE) & is_class_change & ~is_hard_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            starts = starts[~is_hard_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
    return is_boundary


def split_pieces(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts in order, and the piece count per text. Each special token is its own piece."""
    data, text_offsets = unpack_binary(texts, np.uint8)
    concatenated = data.tobytes().decode()
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_bounds = byte_offsets.searchsorted(text_offsets)
    special_spans = _find_special_token_spans(concatenated, text_bounds, special_tokens)
    is_hard_boundary = np.zeros(len(byte_offsets), bool)
    is_hard_boundary[text_bounds] = is_hard_boundary[
        np.array(special_spans, np.int64)
    ] = True
    is_boundary = _find_piece_boundaries(_code_points(concatenated), is_hard_boundary)
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    boundaries = np.flatnonzero(is_boundary)
    return pack_binary(data, byte_offsets[boundaries]), np.diff(
        boundaries.searchsorted(text_bounds)
    )
