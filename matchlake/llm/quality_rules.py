"""Rule-based cleaning: remove non-prose lines, then reject documents that had too much text removed.

All rules are built-in row-level expressions, so the operator needs no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    right,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from matchlake.llm.columns import (
    array_sum,
    count_matches,
    let,
    split_lines,
    strip_whitespace,
    sanitize_text,
    ngram_hashes,
    with_struct_fields,
    extract_words,
)

RULES = ("navigation", "boilerplate", "punctuation")

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["')\]”’»]*(?:\s|$)|[。！？]|:$"""
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>]{2,}"
MENU_SEPARATOR_PATTERN = r"[|>›•·]"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]*"

# Link and button labels that match whole lines, and phrases found in legal, consent and placeholder notices.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "read more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "share this",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the document-level and line-level quality rules.

    A line counts as a menu (or as noise) if it has two or more separators (or punctuation runs) and at least one per
    ``chars_per_mark`` characters. A notice is at most ``max_notice_chars`` long; a longer line that mentions a
    privacy policy is treated as prose. A sentence must end in the second half of a line and within
    ``max_tail_chars`` of its end, which allows a paragraph to close with an address or a name.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50
    chars_per_mark: int = 40
    max_notice_chars: int = 200
    max_tail_chars: int = 80


def _first_failed_rule(line: Column, limits: QualityLimits) -> Column:
    """Return the first rule that a stripped line fails, or null if there is none."""

    def has_high_density(pattern: str) -> Column:
        return count_matches(line, pattern) >= greatest(
            lit(2), length(line) / limits.chars_per_mark
        )

    is_short = length(line) <= limits.max_notice_chars
    is_nav_label = is_short & line.rlike(
        rf"(?i)^{NON_ALPHANUMERIC_PATTERN}(?:{'|'.join(NAVIGATION_LABELS)}){NON_ALPHANUMERIC_PATTERN}$"
    )
    is_boilerplate = is_short & line.rlike(
        rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})\b"
    )
    tail = right(line, least(ceil(length(line) / 2), lit(limits.max_tail_chars)))
    return (
        when(line == "", None)
        .when(is_nav_label | has_high_density(MENU_SEPARATOR_PATTERN), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~tail.rlike(SENTENCE_END_PATTERN)
            | has_high_density(PUNCTUATION_RUN_PATTERN),
            "punctuation",
        )
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of ``width`` words that occur more than once in the text."""
    starts = sequence(lit(1), size(words) - width + 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, width), " ").alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, index - 1)["text"],
                get(sorted_ngrams, index + 1)["text"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, index: least(
                start - get(sorted_starts, index - 1), lit(width)
            ),
        )
        return array_sum(increments)

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = ngram_hashes(transform(words, lambda word: xxhash64(word)), width)
    all_distinct = (size(words) <= width) | (
        size(array_distinct(hashes)) == size(words) - width + 1
    )
    duplicate_starts = let(
        sort_array(transform(starts, build_ngram)), find_duplicate_starts
    )
    return when(all_distinct, 0).otherwise(let(duplicate_starts, count_covered_words))


def _compute_text_metrics(text: Column, limits: QualityLimits) -> Column:
    def build_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(
            split_lines(text), lambda line: strip_whitespace(line) != ""
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words, limits.repeat_window),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), build_metrics)


def _clean_lines(text: Column, limits: QualityLimits) -> Column:
    def evaluate_line(line: Column) -> Column:
        def build_result(stripped: Column) -> Column:
            return struct(
                line.alias("text"),
                length(stripped).alias("size"),
                _first_failed_rule(stripped, limits).alias("rule"),
            )

        return let(strip_whitespace(line), build_result)

    def build_summary(lines: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return (
                size(F.filter(lines, lambda line: line["rule"] == rule))
                .cast("bigint")
                .alias(f"n_{rule}_lines")
            )

        valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
        removed_chars = array_sum(
            F.filter(lines, lambda line: line["rule"].isNotNull())["size"]
        )
        return struct(
            *map(count_failures, RULES),
            coalesce(
                try_divide(100 * removed_chars, array_sum(lines["size"])), lit(0.0)
            ).alias("lost_percent"),
            array_join(valid_lines["text"], "\n").alias("clean_text"),
        )

    return let(transform(split_lines(text), evaluate_line), build_summary)


def apply_quality_rules(
    documents: DataFrame,
    limits: QualityLimits = QualityLimits(),
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and the ``kept`` flag to each document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the original text;
    ``base_failed`` flags it as too short or too repetitive. ``n_<rule>_lines`` counts the lines that each rule
    removed, and ``lost_percent`` is the percentage of characters removed. A document is kept unless ``base_failed``
    is true or ``lost_percent`` exceeds the limit.

    Null text is treated as empty: all its counts are 0 and it is rejected. Texts are never truncated.
    Rows are evaluated independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, unless a result column of the same name overwrites them.
    """
    text = sanitize_text(text_column)
    evaluated = with_struct_fields(
        with_struct_fields(documents, _compute_text_metrics(text, limits)),
        _clean_lines(text, limits),
    )
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < limits.min_words) | is_repetitive
    passes_rules = ~base_failed & (col("lost_percent") <= limits.max_lost_percent)
    return evaluated.withColumns({"base_failed": base_failed, "kept": passes_rules})
