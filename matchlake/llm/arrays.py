"""NumPy and Arrow helpers for vectorized processing inside a Spark task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**18

# An odd 64-bit multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def bounded_slices(
    values: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of about ``target_size`` each. Values are never split."""
    starts = sizes_to_offsets(pc.fill_null(sizes, 0).to_numpy())[:-1]
    for start, stop in pairwise([*run_starts(starts // target_size), len(values)]):
        yield values[start:stop]


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``target_bytes``, so that memory usage does not depend on Spark's batch size."""
    return bounded_slices(texts, pc.binary_length(texts), target_bytes)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the segments of ``values`` between ``offsets`` into a binary array, which Spark treats as opaque bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array. This is the inverse of ``pack_binary``."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if len(packed) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, packed.offset * 8)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _mix_bits(values: np.ndarray, rounds: int = 1) -> np.ndarray:
    """Mix each value's bits in place. The mapping is bijective."""
    for _ in range(rounds):
        values *= _HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    window_count = max(len(values) - window_size + 1, 0)
    hashes = np.full(window_count, window_size, np.uint64)
    for offset in range(window_size):
        hashes ^= values[offset : offset + window_count]
        _mix_bits(hashes)
    return hashes


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span: the sum of its seven-byte chunks, each mixed with its size and index."""
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (ends - starts + 6) // 7
    first_chunk_indices = sizes_to_offsets(chunk_counts)[:-1]
    span_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    indices_in_span = np.arange(len(span_indices)) - first_chunk_indices[span_indices]
    byte_offsets = starts[span_indices] + 7 * indices_in_span
    sizes = np.minimum(ends[span_indices] - byte_offsets, 7).view(np.uint64)
    chunks = uint64_windows[byte_offsets] << (64 - 8 * sizes) | sizes
    return np.add.reduceat(
        _mix_bits(_mix_bits(chunks, 2) + indices_in_span.view(np.uint64), 2),
        first_chunk_indices,
    )


@dataclass(frozen=True)
class HashedWords:
    """The words of a batch of texts in order, with their ``hashes`` and the word ``counts`` per text."""

    words_and_gaps: pa.Array
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self, indices: np.ndarray) -> list[str]:
        return (
            self.words_and_gaps.take(2 * indices)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def split_words(texts: pa.Array) -> HashedWords:
    """Split the texts on ASCII whitespace and hash each word."""
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), " ", ""), np.uint8
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]
    segments = pack_binary(data, np.append(boundaries, len(data)))
    return HashedWords(
        segments,
        _span_hashes(data, starts, ends),
        np.diff(starts.searchsorted(offsets)),
    )
