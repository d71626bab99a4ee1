"""Five-stage pipeline from raw documents to training tokens: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes a session, the previous stage's output and the data directory. Its result is materialized as
Parquet, so losing an executor only recomputes part of one stage. Every stage ignores and drops columns outside
``DOCUMENT_COLUMNS``, processes texts of any length without truncation, and returns no rows for empty input.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from matchlake.llm import bpe
from matchlake.llm.columns import WORD_PATTERN
from matchlake.llm.jaccard_join import drop_near_duplicates
from matchlake.llm.line_dedup import remove_boilerplate
from matchlake.llm.quality_classifier import score_quality
from matchlake.llm.recipe import (
    MIXTURE,
    mix_by_words,
    train_quality_classifier,
    read_table,
)
from matchlake.runtime import build_session, written

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A single epoch keeps mixing from reintroducing duplicates, so target weights can only be met by downsampling.
SINGLE_EPOCH_MIXTURE = replace(MIXTURE, share=0.8, max_epochs=1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a quality classifier trained on the data directory's labels.

    Only the text is scored, with null treated as empty. Duplicate rows are kept or dropped together.
    """
    scored = score_quality(
        docs.select(DOCUMENT_COLUMNS), train_quality_classifier(spark, sf_dir)
    )
    return scored.filter(col("predicted") == 1).select(DOCUMENT_COLUMNS)


def remove_site_boilerplate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents from the same source and recompute ``n_chars``.

    A document that would lose all its words is left intact: it is a duplicate, which the next stage handles.
    All rows are kept, including duplicates. Null text stays null, and null sources are treated as one site.
    """
    cleaned = remove_boilerplate(
        docs.select(*DOCUMENT_COLUMNS, col("text").alias("whole")), host=col("source")
    )
    text = when(col("text").rlike(WORD_PATTERN), col("text")).otherwise(col("whole"))
    return cleaned.withColumns(
        {"text": text, "n_chars": length(text).cast("bigint")}
    ).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Rows with the same id are deduplicated. Rows with a null id or no words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, matching domain, language and source weights as closely as possible.

    Documents with no words are dropped. A null language or source forms its own stratum. Within a stratum, rows
    with the same id, including null, are kept or dropped together.
    """
    return mix_by_words(docs.select(DOCUMENT_COLUMNS), SINGLE_EPOCH_MIXTURE).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``; ``round_trips`` flags whether they decode to the original text.

    All rows are kept, including duplicates. Null text is treated as empty and produces no tokens.
    """
    encoded = bpe.encode(
        docs.select(DOCUMENT_COLUMNS), bpe.load_vocabulary(), round_trip=True
    )
    round_trips = (col("decoded") == coalesce("text", lit(""))).alias("round_trips")
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", round_trips
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_site_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
