"""Test license scanning against a reference phrase search and on synthetically edited notices."""

import random
import re

import pytest

from matchlake.llm import queries
from matchlake.llm.license_scan import find_licenses
from matchlake.llm.license_templates import NOTICES, TEMPLATES, Template
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_sentence,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, read_records, rows, settings

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def reference_phrase_search(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in zip(map(str.split, PHRASES), PHRASES.values())
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_base_phrases_match_reference_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC BY-NC",
        "cc by",
        "nc",
        "Under_the",
        "MIT\nlicense",
        "the mit",
        "apache.license",
        "version 2",
    ]
    fragments += ["é", "20"]
    random_texts = [" ".join(rng.choices(fragments, k=length)) for length in range(120)]
    lookalikes = ["under the MİT license", "cc by ncé", "cc by nc"]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *lookalikes,
        "cc by nc " * 3_000,
        f"{random_sentence(0, 150_000)} CC BY-NC",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.license_report(spark, str(tmp_path))
    assert_same_rows(
        rows(report_df, *BASE_COLUMNS),
        [reference_phrase_search(*document) for document in enumerate(texts)],
    )


def test_voting_across_adjacent_diagonals_detects_edited_notice(spark):
    words = [f"w{i}" for i in range(20)]
    edited = [
        *words[:4],
        "new",
        "new",
        *words[4:9],
        "other",
        *words[10:14],
        *words[15:],
    ]
    cases = {
        " ".join(["intro", *edited, "outro"]): [(1, 21, 0.8)],
        " ".join(words + words): [(0, 20, 1.0), (20, 20, 1.0)],
        " ".join(words[2:]): [(0, 18, 0.9)],
        " ".join(words[:16]): [(0, 16, 0.8)],
        " ".join(words[:15]): [],
        " ".join(words[10:] + words[:10]): [],
    }
    result_df = find_licenses(
        documents(spark, cases), [Template("own", " ".join(words), edit_percent=20)]
    )
    spans = [
        [(match.first_word, match.n_words, match.similarity) for match in row.matches]
        for row in result_df.collect()
    ]
    assert spans == list(cases.values())


def min_span_edit_distance(words: list[str], template: list[str]) -> int:
    """Return the minimum word-level edit distance between the template and any span of the words."""
    costs = [0] * (len(words) + 1)
    for position, template_word in enumerate(template, start=1):
        prev_costs, costs = costs, [position]
        for end, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[end] + (word != template_word),
                    prev_costs[end + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def test_matches_reference_edit_distance_on_randomly_edited_notices(spark, monkeypatch):
    monkeypatch.setattr("matchlake.llm.license_scan._PASSAGE_WORDS", 37)
    rng, texts, expected = random.Random(2), [], []
    tokenized_notices = [
        re.findall(r"[a-z0-9]+", notice.text.lower()) for notice in NOTICES
    ]
    for doc_id in range(400):
        words = list(rng.choice(tokenized_notices))
        for _ in range(rng.randrange(len(words) // 4 + 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = rng.choice(
                [[], ["other"], [rng.choice(words)]]
            )
        words = [
            *["before"] * rng.choice([0, 1, 70, 130]),
            *words,
            *["after"] * rng.choice([0, 1, 50]),
        ]
        texts.append(" ".join(words))
        for template_index, (notice, notice_words) in enumerate(
            zip(NOTICES, tokenized_notices)
        ):
            if len(set(notice_words) & set(words)) < len(set(notice_words)) / 2:
                continue
            if (distance := min_span_edit_distance(words, notice_words)) <= len(
                notice_words
            ) * notice.edit_percent // 100:
                expected.append(
                    (doc_id, template_index, 1 - distance / len(notice_words))
                )
    matches_df = find_licenses(documents(spark, texts), NOTICES).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert 200 < len(expected) < len(texts)
    assert_same_rows(rows(matches_df, "doc_id", "template", "similarity"), expected)


def test_text_is_not_shuffled_when_broadcast_is_disabled(
    spark, sample_dir, as_if_large
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput (.*)",
            physical_plan(queries.license_report(spark, sample_dir)),
        )
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_every_template_is_detected_with_its_label(spark, tmp_path):
    edited = NOTICES[0].text.replace("any person", "anyone")
    license_texts = [*(template.text for template in TEMPLATES), edited, ""]
    texts = [
        f"{random_sentence(1, 30)} {license_text} {random_sentence(2, 30)}"
        for license_text in license_texts
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    *exact_rows, fuzzy_row, unmatched_row = (
        queries.license_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert all(
        template.label in row.labels.split(",") and row.score == 1
        for template, row in zip(TEMPLATES, exact_rows)
    )
    assert (
        fuzzy_row.labels,
        fuzzy_row.base_labels,
        unmatched_row.labels,
        unmatched_row.score,
    ) == ("mit", "", "", 0) and 0.9 < fuzzy_row.score < 1


def test_handles_duplicate_and_null_ids_conflicting_columns_and_empty_input(
    spark, as_if_large
):
    records = [
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "x cc by nc"),
        (1, "cc by"),
        (None, "x y cc by nc"),
    ]
    result_df = find_licenses(
        with_conflicting_columns(
            table(spark, "documents", records), "matches", "document"
        )
    )
    expected = [
        (*record, starts, "extra")
        for record, starts in zip(records, [[0], [0], [1], [], [2]])
    ]
    assert_same_rows(
        rows(result_df, "doc_id", "text", "matches.first_word", "document"), expected
    )
    assert find_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "templates",
    [[], [Template("x", "too short")], [Template("x", "a b c d e", edit_percent=20)]],
)
def test_rejects_templates_that_cannot_be_reliably_detected(spark, templates):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, []), templates)


def test_sample_matches_reference_search_without_python_udfs(spark, sample_dir):
    report_df = queries.license_report(spark, sample_dir)
    assert not re.search("Python|Arrow|RDD", physical_plan(report_df))
    expected = [
        reference_phrase_search(record["doc_id"], record["text"])
        for record in read_records(sample_dir, "documents")
    ]
    assert_same_rows(rows(report_df, *BASE_COLUMNS), expected)
