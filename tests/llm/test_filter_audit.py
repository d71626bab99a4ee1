"""Test the filter audit against a brute-force reference that applies every filter order to each document."""

import random
import re
from collections import Counter
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql.functions import col

from matchlake.llm import queries, sql
from matchlake.llm.filter_audit import (
    TEXT_FILTERS,
    FilterLattice,
    audit_filters,
    evaluate_text_filters,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    random_sentence,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, physical_plan, rows


def get_failed_filters(
    doc_id: int | None, text: str | None, records: list[tuple]
) -> set[str]:
    text, words = text or "", split_words(text)
    same_text_ids = [
        other_id
        for other_id, other_text, *_ in records
        if (other_text or "") == text and other_id is not None
    ]
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None
        and any(other_id < doc_id for other_id in same_text_ids),
    }
    return {name for name, failed in failure_flags.items() if failed}


def brute_force_audit(
    evaluated_docs: list[tuple], orders: list[tuple[str, ...]]
) -> list[tuple]:
    """Compute the expected audit rows from (group, failed filters, *label flags) tuples, one per document."""
    audit_rows, shapley = [], Counter()
    for group in {document[0] for document in evaluated_docs}:
        group_docs = [
            document[1:] for document in evaluated_docs if document[0] == group
        ]
        for order in orders:
            remaining = group_docs
            for step, name in enumerate(order, start=1):
                removed = [document for document in remaining if name in document[0]]
                remaining = [
                    document for document in remaining if name not in document[0]
                ]
                failure_sets = [
                    failed_filters
                    for failed_filters, *_ in group_docs
                    if name in failed_filters
                ]
                removed_per_label = [
                    sum(document[i] for document in removed)
                    for i in range(1, len(group_docs[0]))
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                    *removed_per_label,
                )
                audit_rows.append((group, "".join(order), step, *counts, name))
                shapley[group, name] += len(removed)
    return [(*row, shapley[row[0], name], name) for *row, name in audit_rows]


def numbered_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


def test_query_matches_brute_force_on_edge_case_rows(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    bodies = [
        numbered_words(250),
        numbered_words(20),
        "again " * 300,
        "LOUD " * 10,
        numbered_words(220).upper(),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            rng.choice(bodies) + rng.choice(["", " #", " x", " |", " y"])
            for _ in range(70)
        ),
    ]
    ids = rng.sample(range(-40, 200), len(texts))
    records = [
        (doc_id, text, rng.choice(["en", "fr", "", None]))
        for doc_id, text in zip(ids, texts)
    ]
    records += [
        (300, random_sentence(1, 80_000), "de"),
        *[(301, "twice", "en")] * 2,
        (None, "twice", "en"),
        (302, "twice", "it"),
    ]
    labels = [
        (rng.choice(ids), rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(90)
    ]
    labels.append((None, 1, 1))
    extra_columns = "part", "fails", "good", "toxic", "is_copy", "is_short"
    with_conflicting_columns(
        table(spark, "documents", records), *extra_columns
    ).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "labels", labels).write.parquet(f"{tmp_path}/labels.parquet")
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    evaluated_docs = [
        (
            lang or "",
            get_failed_filters(doc_id, text, records),
            doc_id in good_ids,
            doc_id in toxic_ids,
        )
        for doc_id, text, lang in records
    ]
    audit_df = queries.filter_interactions(spark, str(tmp_path))
    assert_same_rows(
        rows(audit_df), brute_force_audit(evaluated_docs, list(permutations("ABCDE")))
    )
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
        "string",
    ]


def test_text_passes_at_threshold_and_fails_beyond_it(spark):
    body = numbered_words(200)
    at_uppercase_limit = f"{body} {'X' * 30}".ljust(1000, "😀")
    at_repetition_limit = " ".join([numbered_words(100)] * 2)
    texts = [
        body,
        at_repetition_limit,
        at_uppercase_limit,
        numbered_words(199),
        f"{at_repetition_limit} w0",
        at_uppercase_limit[:-1],
        f"{body}%",
        body,
    ]
    failure_flags = rows(
        evaluate_text_filters(documents(spark, texts)).orderBy("doc_id"),
        *TEXT_FILTERS.values(),
    )
    assert failure_flags == [(False,) * 5] * 3 + [
        tuple(i == failed_index for i in range(5)) for failed_index in range(5)
    ]


def test_precedence_restricts_orders_and_changes_shapley_values(spark):
    rng = random.Random(1)
    precedence = [("p", "q"), ("q", "s")]
    records = [
        (rng.choice(["x", None]), *rng.choices([True, False, None], k=4))
        for _ in range(200)
    ]
    flags_df = spark.createDataFrame(
        records, "state string, p boolean, q boolean, r boolean, s boolean"
    )
    audit_df = audit_filters(
        flags_df,
        {name: col(name) for name in "pqrs"},
        col("state"),
        precedence=precedence,
    )
    orders = [
        order
        for order in permutations("pqrs")
        if all(order.index(a) < order.index(b) for a, b in precedence)
    ]
    evaluated_docs = [
        (group, {name for name, failed in zip("pqrs", flags) if failed})
        for group, *flags in records
    ]
    assert len(orders) == 4
    assert_same_rows(rows(audit_df), brute_force_audit(evaluated_docs, orders))


@pytest.mark.parametrize("size", [1, 2, 5, 7])
def test_path_counts_equal_shapley_weights(size):
    weights = FilterLattice("ABCDEFG"[:size]).orders_through()
    assert len(weights) == size * 2 ** (size - 1)
    for (state, _), n_orders in weights.items():
        assert n_orders == factorial(state.bit_count()) * factorial(
            size - 1 - state.bit_count()
        )


@pytest.mark.parametrize(
    ("names", "precedence"),
    [("", []), ("ABCDEFGH", []), ("AB", [("A", "B"), ("B", "A")])],
)
def test_rejects_invalid_filter_count_or_cyclic_precedence(names, precedence):
    with pytest.raises(ValueError):
        FilterLattice(names, precedence).orders_through()


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert queries.filter_interactions(spark, str(tmp_path)).collect() == []


def test_sample_matches_sql_without_python_udfs_or_cross_joins(spark, sample_dir):
    audit_df = queries.filter_interactions(spark, sample_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(audit_df))
    assert_agrees_with_sql(audit_df, sql.FILTER_INTERACTIONS, sample_dir)
