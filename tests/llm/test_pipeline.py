"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from matchlake.llm.recipe import read_table
from matchlake.runtime import written
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_groups
from tests.support import read_records, rows


def test_pipeline_runs_end_to_end_on_sample(spark, sample_dir, monkeypatch):
    outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "written",
        lambda df: outputs.append(written(df)) or outputs[-1],
    )
    tokenized = corpus_pipeline.run(spark, sample_dir).collect()
    assert [output.schema for output in outputs[:-1]] == [
        read_table(spark, sample_dir, "documents").schema
    ] * 4
    filtered, cleaned, deduplicated, mixed = (
        {row.doc_id: row for row in output.collect()} for output in outputs[:-1]
    )

    labels = read_records(sample_dir, "labels")
    assert sum(
        (label["doc_id"] in filtered) == label["quality"] for label in labels
    ) >= 0.99 * len(labels)
    assert cleaned.keys() == filtered.keys() and all(
        row.n_chars == len(row.text) for row in cleaned.values()
    )
    assert (
        0
        < sum(cleaned[doc_id].text != row.text for doc_id, row in filtered.items())
        < len(filtered) / 2
    )
    groups = brute_force_jaccard_groups(
        {doc_id: row.text for doc_id, row in cleaned.items()}
    )
    assert deduplicated == {root: cleaned[root] for _, _, root, _ in groups} and len(
        deduplicated
    ) < len(cleaned)
    available_words, selected_words = (
        sum(len(split_words(row.text)) for row in stage.values())
        for stage in (deduplicated, mixed)
    )
    assert (
        mixed.items() <= deduplicated.items()
        and selected_words / available_words == pytest.approx(0.83, abs=0.03)
    )
    assert sorted(row.doc_id for row in tokenized) == sorted(mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )


@pytest.mark.parametrize(("name", "stage"), PIPELINE_STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    high_quality_ids = {
        label["doc_id"]
        for label in read_records(sample_dir, "labels")
        if label["quality"]
    }
    texts = [
        record["text"]
        for record in read_records(sample_dir, "documents")
        if record["doc_id"] in high_quality_ids
    ]
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, texts[0], "en", "a")] * 2,
        (None, texts[1]),
        (21, " ".join(texts), "fr"),
    ]
    result = stage(
        spark,
        with_conflicting_columns(
            table(spark, "documents", records), "score", "n_tokens", "domain"
        ),
        sample_dir,
    )
    ids = [row.doc_id for row in result.collect()]
    assert (
        ids.count(20) == (1 if name == "jaccard_join" else 2)
        and ids.count(21) == 1
        and None in ids
    )
    # Documents 0 to 3 have no words: one null text, one empty string and two other wordless texts.
    n_wordless = sum(doc_id in ids for doc_id in range(4))
    assert n_wordless in {"quality_classifier": (0, 4), "source_mixing": (0,)}.get(
        name, (4,)
    )
    assert (result.columns == DOCUMENT_COLUMNS) == (name != "bpe_encoding")
    assert stage(spark, documents(spark, []), sample_dir).collect() == []


@pytest.mark.parametrize("copies", [5, 5000])
def test_keeps_one_intact_copy_of_heavily_duplicated_text(spark, sample_dir, copies):
    article = f"{random_sentence(0, 40)}\n{random_sentence(1, 40)}"
    footer = "Written by the editors."
    unique_texts = [random_sentence(seed, 40) for seed in range(2, 197)]
    texts = [*[article] * copies, *(f"{text}\n{footer}" for text in unique_texts)]
    cleaned = written(
        corpus_pipeline.remove_site_boilerplate(
            spark, documents(spark, texts), sample_dir
        )
    )
    deduplicated = rows(
        corpus_pipeline.keep_one_of_each_group(spark, cleaned, sample_dir),
        "text",
        "n_chars",
    )
    assert sorted(deduplicated) == sorted(
        (text, len(text)) for text in [article, *unique_texts]
    )
