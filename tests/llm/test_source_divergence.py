"""Tests source divergence against dense sums over the vocabulary, using arbitrary-precision integers."""

import random
import re
from collections import Counter

import pytest
from pyspark.ml.feature import CountVectorizer

from matchlake.llm import queries, sql, term_counts
from matchlake.llm.source_divergence import (
    DivergenceConfig,
    compare_sources,
    source_divergence,
)
from matchlake.llm.term_counts import TERM_COUNTS_SCHEMA, VocabularyConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_agrees_with_sql,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def count_terms(
    records: list[tuple], min_documents: int
) -> dict[tuple[str, str], Counter]:
    counts, doc_frequencies = {}, Counter()
    for _, text, lang, source in records:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        doc_frequencies.update((lang or "", term) for term in set(terms))
    return {
        (lang, source): Counter(
            {
                term: count
                for term, count in source_counts.items()
                if doc_frequencies[lang, term] >= min_documents
            }
        )
        for (lang, source), source_counts in counts.items()
    }


def brute_force_divergence(
    counts: dict[tuple[str, str], Counter], top_terms: int = 50
) -> list[tuple]:
    def compute_smoothed_probs(
        frequencies: Counter, vocabulary: Counter
    ) -> dict[str, int]:
        return {
            term: 1
            + 10**9
            * (frequencies[term] + 5)
            // (frequencies.total() + 5 * len(vocabulary))
            for term in vocabulary
        }

    records = []
    for (lang, source), source_counts in counts.items():
        counts_by_source = {
            name: other
            for (language, name), other in counts.items()
            if language == lang
        }
        lang_counts = sum(counts_by_source.values(), Counter())
        source_probs, lang_probs = compute_smoothed_probs(
            source_counts, lang_counts
        ), compute_smoothed_probs(lang_counts, lang_counts)
        other_probs = {
            name: compute_smoothed_probs(other, lang_counts)
            for name, other in counts_by_source.items()
            if name != source
        }
        l1_distances = {
            name: sum(abs(source_probs[term] - other[term]) for term in lang_counts)
            for name, other in other_probs.items()
        }
        excess_probs = {
            term: source_probs[term] - lang_probs[term]
            for term in source_counts
            if source_probs[term] > lang_probs[term]
        }
        for part, values, limit in [
            ("pair", l1_distances, None),
            ("term", excess_probs, top_terms),
        ]:
            ranking = sorted(
                values.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            records += [
                (lang, source, part, *entry, rank)
                for rank, entry in enumerate(ranking, start=1)
            ]
    return records


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(0)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "x1y",
        "it's",
        "a_b",
        "￮",
        "😀",
        "z z",
        *random_sentence(1, 40).split(),
    ]
    sources = ["news", "News", "blog", "", None, "￮", "😀"]
    records = [
        (
            doc_id,
            " ".join(rng.choices(words, k=rng.randrange(12))),
            lang,
            rng.choice(sources),
        )
        for doc_id, lang in enumerate(["en"] * 60 + ["", None] * 10)
    ]
    records += [(None, text, "en", "odd") for text in EDGE_CASE_TEXTS * 3]
    records += [(7, "￮ 😀 a", "en", source) for source in ("twin 1", "twin 2")]
    records += [
        (8, None, "en", "silent"),
        (9, random_sentence(1, 60_000) + "y" * 100_000, "en", "long"),
    ]
    records += [(10, text, "no/terms", text) for text in "pqr"] + [
        (11, "few", "rare", source) for source in "st"
    ]
    return records + [(12, "alone", "one source", "only")] * 3


def test_edge_cases_match_brute_force_with_one_vectorizer_per_language(
    spark, monkeypatch
):
    original_fit, fit_calls = CountVectorizer.fit, []

    def spy_fit(vectorizer: CountVectorizer, documents):
        fit_calls.append((vectorizer.getMinDF(), vectorizer.getVocabSize()))
        return original_fit(vectorizer, documents)

    monkeypatch.setattr(CountVectorizer, "fit", spy_fit)
    corpus = with_conflicting_columns(
        table(spark, "documents", make_edge_case_corpus()),
        "terms",
        "vector",
        "term",
        "shelf",
        "item",
        "rank",
    )
    result = source_divergence(
        corpus, VocabularyConfig(min_documents=3), DivergenceConfig(top_terms=4)
    )
    assert_same_rows(
        rows(result),
        brute_force_divergence(count_terms(make_edge_case_corpus(), 3), top_terms=4),
    )
    assert fit_calls == [(3, 2**31 - 1)] * 4
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]


@pytest.mark.parametrize("exceeded", ["MAX_INT", "MAX_DENSE_CELLS"])
def test_sharding_and_exceeded_size_limits_do_not_change_counts(
    spark, monkeypatch, exceeded
):
    monkeypatch.setattr(term_counts, exceeded, 10)
    records = [record for record in make_edge_case_corpus() if record[2] == "en"]
    counts = term_counts.term_counts(
        table(spark, "documents", records),
        VocabularyConfig(min_documents=3, shard_terms=40),
    )
    assert len({file.split("/")[-2] for file in counts.inputFiles()}) > 1
    expected = [
        (*group, *entry)
        for group, source_counts in count_terms(records, 3).items()
        for entry in source_counts.items()
    ]
    assert_same_rows(rows(counts), expected)


def test_term_counts_over_many_documents_are_exact(spark):
    records = [
        (seed, random_sentence(seed, 40), "en", f"s{seed % 7}") for seed in range(700)
    ]
    expected = [
        (*group, *entry)
        for group, source_counts in count_terms(records, 30).items()
        for entry in source_counts.items()
    ]
    assert_same_rows(
        rows(term_counts.term_counts(table(spark, "documents", records))), expected
    )


def test_divergence_is_exact_with_tiling_skew_and_counts_beyond_double_precision(
    spark, as_if_large
):
    rng = random.Random(2)
    counts = {
        ("en", f"s{source}"): Counter(
            {term: rng.randrange(1, 2**54) for term in rng.sample("abcdefgh", source)}
        )
        for source in range(8)
    }
    records = [
        (*group, *entry)
        for group, source_counts in counts.items()
        for entry in source_counts.items()
    ]
    sources = spark.createDataFrame(list(counts), "lang string, source string")
    result = compare_sources(
        sources,
        spark.createDataFrame(records, TERM_COUNTS_SCHEMA),
        DivergenceConfig(tile_sources=3),
    )
    assert_same_rows(rows(result), brute_force_divergence(counts))


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(table(spark, "documents", [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(
        queries.source_differences(spark, sample_dir), sql.SOURCE_DIVERGENCE, sample_dir
    )
