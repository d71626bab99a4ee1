"""Queries that run each corpus operator with its production settings, given a Spark session and a data directory.

The directory contains the Parquet datasets ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from matchlake.llm import bpe, warc
from matchlake.llm.cell_index import CellIndex
from matchlake.llm.embedding_dedup import embedding_groups
from matchlake.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    evaluate_text_filters,
)
from matchlake.llm.jaccard_join import jaccard_groups
from matchlake.llm.license_scan import find_licenses
from matchlake.llm.license_templates import BASE_PHRASES, TEMPLATES
from matchlake.llm.line_dedup import remove_boilerplate
from matchlake.llm.quality_classifier import score_quality
from matchlake.llm.quality_rules import RULES, apply_quality_rules
from matchlake.llm.recipe import (
    MIXTURE,
    URL_RULES,
    is_held_out,
    mix_by_words,
    train_quality_classifier,
    read_table,
    train_toxicity_classifier,
)
from matchlake.llm.source_divergence import source_divergence
from matchlake.llm.toxicity import score_toxicity
from matchlake.llm.url_filter import classify_urls
from matchlake.runtime import new_scratch_dir


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the number of lines removed per rule, and whether it is kept."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rule_count_columns = [f"n_{rule}_lines" for rule in RULES]
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        *rule_count_columns,
        "lost_percent",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the deciding rule or terms."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        *map(_concat_distinct, ("strict_terms", "soft_terms")),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and return the records."""
    archive_dir = archive_dir or new_scratch_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "problem",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture: one row per sampled document and epoch, with its path in the mixture tree."""
    mixed = mix_by_words(read_table(spark, data_dir, "documents"), MIXTURE)
    return mixed.select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens", "leaf_budget"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, train_quality_classifier(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        bpe.load_vocabulary(tokenizer_file),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Return each vector's duplicate group (cosine threshold 0.95), link count, and whether it represents the group.

    An ``exact`` run skips cell partitioning. It finds every link, but takes time quadratic in the number of vectors.
    """
    index = CellIndex(levels=0) if exact else CellIndex()
    return embedding_groups(read_table(spark, data_dir, "embeddings"), index=index)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, the base phrase positions, and the highest similarity."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(base_template_ids)
    )
    return find_licenses(read_table(spark, data_dir, "documents"), TEMPLATES).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _concat_distinct("base_labels", base_matches["label"]),
        _concat_distinct("labels", matches["label"]),
        coalesce(array_max(matches["similarity"]), lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with per-site boilerplate lines removed, using ``source`` as the site."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents"), host=col("source")
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_removed_lines", "text")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language, each source's divergence from every other source and its 50 most overrepresented terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted toxicity score and whether its label was held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_toxicity_classifier(spark, data_dir),
    )
    held_out = is_held_out("toxic").alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "n_windows", "n_toxic_windows"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five text filters removes in all 120 orderings, by language and by good and toxic label.

    A document counts as good or toxic if any of its labels marks it as such. Unlabelled documents are neither.
    """
    label_flags = [
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    ]
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_flags)
    evaluated = evaluate_text_filters(
        read_table(spark, data_dir, "documents"), keep=["lang"]
    )
    return audit_filters(
        evaluated.join(labels, "doc_id", "left"),
        filters={
            filter_code: col(failure_column)
            for filter_code, failure_column in TEXT_FILTERS.items()
        },
        part=coalesce("lang", lit("")),
        marks={"good": col("good"), "toxic": col("toxic")},
    )


def _concat_distinct(name: str, values: Column | None = None) -> Column:
    """Join the sorted, distinct ``values`` (by default the column ``name``) into a comma-separated string."""
    return array_join(
        sort_array(array_distinct(name if values is None else values)), ","
    ).alias(name)
