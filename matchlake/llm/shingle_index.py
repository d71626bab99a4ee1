"""Compute word shingles, their corpus-wide frequencies, and prefix-filter signatures.

The signatures follow Wang et al., "Local similarity search for unstructured text" (2016). Shingles are sorted by
ascending frequency, and two similar sets must overlap within a prefix of that order. A rare shingle is a signature
by itself. Frequent shingles would produce false-positive candidates, so they are indexed only in combinations of
two or more, and the prefix is extended to compensate.

Counting avoids one Spark row per shingle. Documents are hash-partitioned into blocks and shingle hashes into buckets.
Each block sends each bucket one packed row of partial counts and receives totals for shingles seen at least twice.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    rolling_hashes,
    run_starts,
    split_words,
    text_slices,
    unpack_binary,
)

BLOCK_BYTES = 8 * 2**20

# Shuffle cost scales with map tasks times reduce tasks. Above this cap, a task processes several blocks sequentially.
MAX_TASKS = 2**15

_ROW_OVERHEAD_BYTES = 64
_PREFILTER_MASK = 2**22 - 1
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "bucket": pa.int32(),
        "slots": pa.binary(),
        "counts": pa.binary(),
    }
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "shared": pa.binary(),
        "signatures": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of ``width``-word shingles have a Jaccard index of ``percent`` or more.

    ``class_limits`` are ascending document frequency thresholds. Shingles up to the first are indexed individually,
    those up to the second in pairs, and so on. The thresholds affect the cost of a join, never its result.
    """

    width: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (64, 4096)

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must lie between 1 and 100."
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of ``size`` shares with any similar set."""
        return -(-size * self.percent // 100)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes. A non-empty text of under ``width`` words is one shingle."""
    for chunk in text_slices(texts):
        words = split_words(pc.ascii_lower(chunk))
        counts = words.counts
        starts = sizes_to_offsets(words.counts + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[np.arange(len(words.hashes)) + words.rows * (width - 1)] = words.hashes
        hashes = rolling_hashes(padded, width)
        for start, count in zip(
            starts.tolist(), np.maximum(counts - width + 1, counts > 0).tolist()
        ):
            sorted_hashes = np.sort(hashes[start : start + count])
            yield sorted_hashes[run_starts(sorted_hashes)]


def _extended_prefix(
    sorted_shingles: list[tuple[int, int]],
    required_misses: int,
    num_partitions: int,
    limits: tuple[int, ...],
) -> Iterator[int]:
    """Yield signatures from (shingle, frequency) pairs until a set must lack ``required_misses`` shingles to match none.

    Shingles are combined only within the same frequency class and one of its ``num_partitions`` hash partitions,
    which keeps the signature count linear in the text length.
    """
    groups: dict[tuple[int, int], list[int]] = {}
    for shingle, frequency in sorted_shingles:
        frequency_class = bisect_left(limits, frequency)
        group = groups.setdefault((frequency_class, shingle % num_partitions), [])
        yield from (
            (shingle + sum(others)) % 2**64
            for others in combinations(group, frequency_class)
        )
        required_misses -= len(group) >= frequency_class
        if required_misses == 0:
            return
        group.append(shingle)


def compute_signatures(
    shared: np.ndarray, frequencies: np.ndarray, size: int, config: SimilarityConfig
) -> np.ndarray:
    """Return signatures for a set of ``size`` with these ``shared`` shingles. Every similar set has at least one of them.

    The set's other shingles are unique in the corpus, so they sort first and take up part of the prefix.
    """
    min_overlap = config.least_overlap(size)
    limits = config.class_limits
    required_misses = len(shared) - min_overlap + 1
    order = np.lexsort((shared, frequencies))
    if not limits or frequencies[order[required_misses - 1]] <= limits[0]:
        return shared[order[:required_misses]]
    sorted_shingles = list(zip(shared[order].tolist(), frequencies[order].tolist()))
    extension_per_partition = sum(range(len(limits) + 1))
    signatures: set[int] = set()
    # Two sets must use the same partition count, so both round the smaller set's size down to a power of two.
    for power in range(min_overlap.bit_length() - 1, size.bit_length()):
        num_partitions = config.least_overlap(2**power) // (2 * extension_per_partition)
        signatures.update(
            _extended_prefix(sorted_shingles, required_misses, num_partitions, limits)
            if num_partitions
            else shared[order[:required_misses]].tolist()
        )
    return np.fromiter(signatures, np.uint64, len(signatures))


def _iter_block_documents(
    block: pa.Table, width: int
) -> Iterator[tuple[int, bytes | None, np.ndarray, bool]]:
    """Yield each id in ascending order with its fingerprint, shingle set, and whether the set is new to the block."""
    order = pc.sort_indices(
        block, [("id", "ascending"), ("text", "descending")]
    ).to_numpy()
    block = block.take(order[run_starts(block["id"].to_numpy()[order])])
    sets = chain.from_iterable(
        shingle_sets(texts, width) for texts in block["text"].chunks
    )
    seen = {None}
    for doc_id, shingles in zip(block["id"].to_pylist(), sets):
        fingerprint = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        yield doc_id, fingerprint, shingles, fingerprint not in seen
        seen.add(fingerprint)


def _counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map shingles to keys of a bucket (high bits) and a 32-bit slot. Collisions can only overestimate frequencies."""
    return shingles % np.uint64(num_buckets << 32)


def _pack_counts(
    block_ids, bucket_ids, slots: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    counts = np.minimum(counts, np.iinfo(np.uint32).max)
    packed_columns = [
        pack_binary(values.astype(np.uint32), offsets) for values in (slots, counts)
    ]
    return (
        pa.table(
            [block_ids, bucket_ids, *packed_columns], names=_PARTIAL_COUNTS_SCHEMA.names
        )
        .cast(_PARTIAL_COUNTS_SCHEMA)
        .filter(np.diff(offsets) > 0)
    )


def _count_block(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    document_keys = (
        _counter_keys(shingles, num_buckets)
        for _, _, shingles, is_first in _iter_block_documents(block, width)
        if is_first
    )
    keys = np.concatenate([np.empty(0, np.uint64), *document_keys])
    keys.sort()
    starts = run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys))
    bucket_ids = keys >> np.uint64(32)
    bucket_starts = run_starts(bucket_ids)
    block_ids = np.full(len(bucket_starts), block["block"][0].as_py())
    return _pack_counts(
        block_ids,
        bucket_ids[bucket_starts],
        keys,
        counts,
        np.append(bucket_starts, len(keys)),
    )


def _sum_bucket_counts(packets: pa.Table) -> pa.Table:
    slots, offsets = unpack_binary(packets["slots"], np.uint32)
    counts = unpack_binary(packets["counts"], np.uint32)[0]
    sorted_slots = np.sort(slots)
    repeated_slots = np.union1d(
        sorted_slots[1:][sorted_slots[1:] == sorted_slots[:-1]], slots[counts > 1]
    )
    counter_indices = pc.index_in(slots, value_set=pa.array(repeated_slots))
    shared_indices = np.flatnonzero(counter_indices.is_valid())
    counter_indices = counter_indices.drop_null().to_numpy()
    totals = np.bincount(counter_indices, counts[shared_indices])[counter_indices]
    return _pack_counts(
        packets["block"],
        packets["bucket"],
        slots[shared_indices],
        totals,
        shared_indices.searchsorted(offsets),
    )


def _index_block(
    block: pa.Table, packets: pa.Table, config: SimilarityConfig, num_buckets: int
) -> pa.Table:
    packets = packets.sort_by("bucket")
    slots, offsets = unpack_binary(packets["slots"], np.uint32)
    totals = unpack_binary(packets["counts"], np.uint32)[0]
    bucket_bits = np.repeat(
        packets["bucket"].to_numpy().astype(np.uint64) << np.uint64(32),
        np.diff(offsets),
    )
    repeated_keys = np.append(bucket_bits | slots, ~np.uint64(0))
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[slots & _PREFILTER_MASK] = True

    def build_prefix_fields(shingles: np.ndarray) -> dict:
        """Return no fields if too few shingles are shared. The prefilter rejects most such sets without a search."""
        keys = _counter_keys(shingles, num_buckets)
        min_overlap = config.least_overlap(len(shingles))
        if np.count_nonzero(prefilter[keys & np.uint64(_PREFILTER_MASK)]) < min_overlap:
            return {}
        positions = repeated_keys.searchsorted(keys)
        shared_indices = np.flatnonzero(repeated_keys[positions] == keys)
        if len(shared_indices) < min_overlap:
            return {}
        signatures = compute_signatures(
            shingles[shared_indices],
            totals[positions[shared_indices]],
            len(shingles),
            config,
        )
        return {
            "shared": shingles[shared_indices].tobytes(),
            "signatures": signatures.view(np.int64),
        }

    entries = [
        {"id": doc_id, "size": len(shingles), "fingerprint": fingerprint}
        | (build_prefix_fields(shingles) if is_first else {})
        for doc_id, fingerprint, shingles, is_first in _iter_block_documents(
            block, config.width
        )
    ]
    return pa.Table.from_pylist(entries, _INDEX_ENTRY_SCHEMA)


def index_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each id's shingle set ``size`` and ``fingerprint`` (null if empty), given non-null ``id`` and ``text``.

    Sets that overlap the rest of the corpus enough to be match candidates also get their packed ``shared`` shingles
    and their ``signatures``. Among identical sets, at least the one with the smallest id gets these fields.
    """
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = max(ceil(total_bytes / BLOCK_BYTES), shuffle_partitions)
    num_tasks = max(min(num_blocks, MAX_TASKS), shuffle_partitions)

    def repartition_and_group(df: DataFrame, key_column: str):
        return df.repartitionById(num_tasks, col(key_column)).groupBy(key_column)

    counts_schema = from_arrow_schema(_PARTIAL_COUNTS_SCHEMA)
    blocks = repartition_and_group(
        texts.withColumn("block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")),
        "block",
    )
    partial_counts = blocks.applyInArrow(
        lambda block: _count_block(block, config.width, num_blocks), counts_schema
    )
    totals = repartition_and_group(partial_counts, "bucket").applyInArrow(
        _sum_bucket_counts, counts_schema
    )
    return blocks.cogroup(repartition_and_group(totals, "block")).applyInArrow(
        lambda block, packets: _index_block(block, packets, config, num_blocks),
        from_arrow_schema(_INDEX_ENTRY_SCHEMA),
    )
