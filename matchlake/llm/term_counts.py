"""Exact term counts per language and source, from the sparse document vectors of Spark ML's ``CountVectorizer``.

One vectorizer is fitted per language, keeping every term that meets the minimum document frequency. Vocabularies are
broadcast, so a very large one is sharded by term hash, with one vectorizer per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    split,
    unwrap_udt,
    xxhash64,
)

from matchlake.llm.arrays import pack_binary, text_slices, unpack_binary
from matchlake.llm.columns import sanitize_text
from matchlake.runtime import run_in_parallel, new_scratch_dir

TERM_COUNTS_SCHEMA = "lang string, source string, term string, count bigint"

MAX_INT = 2**31 - 1
MAX_DENSE_CELLS = 2**22

_LANGUAGE_PARTITIONS = 1024
_MAX_CONCURRENT_VECTORIZERS = 4

# Lowercase ASCII letters and map all other ASCII bytes to a space. Non-ASCII bytes are unchanged.
_SPACE = ord(" ")
_TERM_BYTE_MAP = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalpha() else _SPACE for byte in range(128)],
    np.uint8,
)
_TERM_BYTE_MAP = np.append(_TERM_BYTE_MAP, np.arange(128, 256, dtype=np.uint8))


@dataclass(frozen=True)
class VocabularyConfig:
    """Minimum document frequency per language (``min_documents``) and approximate shard size (``shard_terms``)."""

    min_documents: int = 30
    shard_terms: int = 1_000_000


def _space_delimited_terms(texts: pa.Array) -> pa.Array:
    """Normalize each text to its terms, each followed by a single space."""
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), " ", ""), np.uint8
    )
    normalized = _TERM_BYTE_MAP.take(data)
    is_space = normalized == _SPACE
    extra_spaces = np.flatnonzero(is_space & np.append(True, is_space[:-1]))
    return pack_binary(
        np.delete(normalized, extra_spaces),
        offsets - extra_spaces.searchsorted(offsets),
    ).cast(pa.string())


def _terms(texts: DataFrame, shard: int = 0, num_shards: int = 1) -> DataFrame:
    """Split texts into one shard's terms. The trailing space yields an empty term, cheaper to drop after aggregation."""
    terms = split("text", " ")
    shard_terms = (
        terms
        if num_shards == 1
        else F.filter(
            terms, lambda term: pmod(xxhash64(term), lit(num_shards)) == shard
        )
    )
    return texts.select("source", shard_terms.alias("terms"))


def _frequent_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    doc_freqs = (
        documents.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    return doc_freqs.filter(col("count") >= min_documents).select("term")


def _estimate_shard_count(
    texts: DataFrame, lang_stats: Row, vocabulary: VocabularyConfig
) -> int:
    """Estimate the shard count from a sample, unless the language is too small to need more than one shard.

    The sample is sized so that each vocabulary term is expected in two of its documents, a threshold that over half
    of the terms then reach. The estimate does not affect the term counts.
    """
    if lang_stats.bytes // (2 * vocabulary.min_documents) <= vocabulary.shard_terms:
        return 1
    sample_min_documents = min(2, vocabulary.min_documents)
    sample = texts.sample(sample_min_documents / vocabulary.min_documents, seed=0)
    return max(
        1,
        ceil(
            2
            * _frequent_terms(_terms(sample), sample_min_documents).count()
            / vocabulary.shard_terms
        ),
    )


def _fit_vectorizer(
    documents: DataFrame, lang_stats: Row, vocabulary: VocabularyConfig
) -> CountVectorizerModel | None:
    """Fit a ``CountVectorizer``, or build its vocabulary directly if its 32-bit document counts could overflow."""
    column_params = {"inputCol": "terms", "outputCol": "vector"}
    if lang_stats.documents <= MAX_INT:
        return CountVectorizer(
            minDF=vocabulary.min_documents, vocabSize=MAX_INT, **column_params
        ).fit(documents)
    terms = (
        _frequent_terms(documents, vocabulary.min_documents)
        .toArrow()["term"]
        .to_pylist()
    )
    return (
        CountVectorizerModel.from_vocabulary(terms, **column_params) if terms else None
    )


def _sum_vectors_by_source(
    vectors: DataFrame, terms: list[str], sources: int
) -> DataFrame:
    """Sum the document vectors by source, returning a ``count`` for each ``term``.

    ``Summarizer`` holds one dense vector per source in each task. If those could grow too large, the sparse entries
    are aggregated instead. Both paths use doubles, which are exact up to 2^53.
    """
    if sources * len(terms) <= MAX_DENSE_CELLS:
        # For counts, the L1 norm equals the sum. ``Summarizer.sum`` is derived from a running mean, so it is not exact.
        sums = vectors.groupBy("source").agg(
            Summarizer.normL1(col("vector")).alias("vector")
        )
        index_counts = sums.select(
            "source", posexplode(vector_to_array("vector")).alias("index", "count")
        )
    else:
        sparse = vectors.select("source", unwrap_udt("vector").alias("vector"))
        exploded = sparse.select(
            "source",
            inline(arrays_zip("vector.indices", "vector.values")).alias(
                "index", "uses"
            ),
        )
        index_counts = exploded.groupBy("source", "index").agg(
            F.sum("uses").alias("count")
        )
    term_lookup = vectors.sparkSession.createDataFrame(
        pa.table({"index": np.arange(len(terms)), "term": terms})
    )
    counts = index_counts.filter(col("count") > 0).join(broadcast(term_lookup), "index")
    return counts.filter(col("term") != "").select(
        "source", "term", col("count").cast("bigint")
    )


def term_counts(
    documents: DataFrame,
    vocabulary: VocabularyConfig = VocabularyConfig(),
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Return the non-zero ``count`` of each vocabulary ``term`` per ``lang`` and ``source``.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Texts are first staged in
    partitions by language hash, so that each vectorizer reads only its own language. No text is shuffled.

    A null text, language or source is treated as empty. Texts are not truncated. Every row counts as a document,
    including duplicates. Other columns are ignored, and empty input returns an empty result.
    """

    @arrow_udf("string")
    def normalize_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(_space_delimited_terms, text_slices(texts))

    spark = documents.sparkSession
    scratch_dir = new_scratch_dir(documents.sparkSession, "terms")
    normalized = documents.select(
        sanitize_text(lang_column).alias("lang"),
        sanitize_text(source_column).alias("source"),
        normalize_texts(sanitize_text(text_column)).alias("text"),
    ).withColumns(
        {
            "bytes": octet_length("text"),
            "shelf": pmod(xxhash64("lang"), lit(_LANGUAGE_PARTITIONS)),
        }
    )
    normalized.write.parquet(f"{scratch_dir}/texts", partitionBy="shelf")
    staged = spark.read.schema(normalized.schema).parquet(f"{scratch_dir}/texts")
    stats_by_lang = staged.groupBy("shelf", "lang").agg(
        count("*").alias("documents"),
        F.sum("bytes").alias("bytes"),
        count_distinct("source").alias("sources"),
    )

    def write_language_counts(indexed_stats: tuple[int, Row]) -> list[str]:
        lang_index, lang_stats = indexed_stats
        texts = staged.filter(
            (col("shelf") == lang_stats.shelf) & (col("lang") == lang_stats.lang)
        )
        num_shards = _estimate_shard_count(texts, lang_stats, vocabulary)
        paths = []
        for shard in range(num_shards):
            shard_documents = _terms(texts, shard, num_shards)
            vectorizer = _fit_vectorizer(shard_documents, lang_stats, vocabulary)
            if vectorizer and (terms := vectorizer.vocabulary):
                paths.append(f"{scratch_dir}/counts-{lang_index}-{shard}")
                counts = _sum_vectors_by_source(
                    vectorizer.transform(shard_documents), terms, lang_stats.sources
                )
                counts.withColumn("lang", lit(lang_stats.lang)).write.parquet(paths[-1])
        return paths

    languages = stats_by_lang.filter(
        col("documents") >= vocabulary.min_documents
    ).collect()
    paths_by_lang = run_in_parallel(
        spark,
        write_language_counts,
        enumerate(languages),
        at_once=_MAX_CONCURRENT_VECTORIZERS,
    )
    return spark.read.schema(TERM_COUNTS_SCHEMA).parquet(
        *(path for paths in paths_by_lang for path in paths)
    )
