"""Tests token budgets against hand-computed values and document selection against a sort-based reference."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from matchlake.llm import queries
from matchlake.llm.mixing import MixtureLevel, Mixture, allocate_leaf_budgets, mix
from matchlake.llm.recipe import MIXTURE, mix_by_words
from tests.llm.support import (
    documents,
    random_sentence,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_records, rows

LEAF_CAPACITIES = {
    "web/en/a": 50,
    "web/en/b": 1000,
    "web/fr/a": 1000,
    "books/en/c": 100,
    "books/fr/c": 300,
    "spam/en/d": 500,
}
TREE = (
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        pytest.param(120, 1, [30, 30, 30, 20, 10, 0], id="weights multiply"),
        pytest.param(
            1200, 1, [50, 550, 300, 100, 200, 0], id="siblings make up a shortage"
        ),
        pytest.param(
            1900, 1, [50, 950, 500, 100, 300, 0], id="an exhausted family passes it up"
        ),
        pytest.param(1200, 1.5, [75, 525, 300, 150, 150, 0], id="epochs add capacity"),
        pytest.param(9999, 1, [50, 1000, 1000, 100, 300, 0], id="everything runs out"),
    ],
)
def test_allocates_leaf_budgets(spark, total, max_epochs, expected):
    values = ", ".join(
        f"(split('{leaf}', '/'), {tokens}L)" for leaf, tokens in LEAF_CAPACITIES.items()
    )
    mixture = Mixture(TREE, total_tokens=total, max_epochs=max_epochs)
    budgets = allocate_leaf_budgets(
        spark.sql(f"VALUES {values}").toDF("leaf", "tokens"), mixture
    )
    assert {
        "/".join(leaf): budget for leaf, budget in rows(budgets, "leaf", "budget")
    } == dict(zip(LEAF_CAPACITIES, expected))


def reference_allocation(
    budget: float, capacities: dict[tuple, int], levels: tuple[MixtureLevel, ...]
) -> dict[tuple, float]:
    """Allocate the budget by weighted water-filling, capping branches at capacity and redistributing the excess."""
    if not levels:
        return {(): budget}
    branches, allocated = defaultdict(dict), {}
    for (name, *subpath), capacity in capacities.items():
        branches[name][tuple(subpath)] = capacity
    branch_capacities = {
        name: sum(leaves.values()) for name, leaves in branches.items()
    }
    while weights := {
        name: levels[0].weights.get(name, 1)
        for name in branches
        if name not in allocated
    }:
        remaining = budget - sum(allocated.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        allocated |= {
            name: branch_capacities[name]
            for name in targets
            if branch_capacities[name] < targets[name]
        } or targets
    shares = {
        name: reference_allocation(allocated[name], leaves, levels[1:])
        for name, leaves in branches.items()
    }
    return {
        (name, *subpath): share
        for name in shares
        for subpath, share in shares[name].items()
    }


@pytest.mark.parametrize("share", [0.3, 0.85])
def test_random_tree_budgets_match_water_filling_reference(spark, share):
    rng = random.Random(share)
    levels = tuple(
        MixtureLevel(column, {name: rng.randint(1, 9) for name in "abc"})
        for column in ("x", "y", "z")
    )
    capacities = {
        tuple(rng.choices("abcd", k=3)): int(10 ** rng.uniform(2, 6)) for _ in range(40)
    }
    total = round(share * sum(capacities.values()))
    leaves = spark.createDataFrame(
        list(capacities.items()), "leaf array<string>, tokens long"
    )
    budgets_df = allocate_leaf_budgets(leaves, Mixture(levels, total_tokens=total))
    budgets = {
        tuple(leaf): budget for leaf, budget in rows(budgets_df, "leaf", "budget")
    }
    assert (
        budgets == pytest.approx(reference_allocation(total, capacities, levels), abs=3)
        and sum(budgets.values()) == total
    )


def test_equal_weight_siblings_round_deterministically_within_one_token(spark):
    leaves = spark.createDataFrame(
        [([name], 100) for name in "cab"], "leaf array<string>, tokens long"
    )
    budgets = allocate_leaf_budgets(
        leaves, Mixture([MixtureLevel("source")], total_tokens=10)
    )
    assert sorted(rows(budgets, "leaf", "budget")) == [
        (["a"], 3),
        (["b"], 4),
        (["c"], 3),
    ]


def test_each_leaf_fills_its_budget_in_epoch_and_seeded_hash_order(spark, as_if_large):
    rng = random.Random(0)
    records = [
        (
            doc_id,
            "",
            rng.choice(["en", "en", "fr", None]),
            rng.choice("aaaaaabc"),
            rng.randint(1, 90),
        )
        for doc_id in range(600)
    ]
    corpus = table(spark, "documents", records)
    mixture = Mixture(TREE[1:], total_tokens=30_001, max_epochs=3, seed=5)
    selected = mix(corpus, mixture, col("n_chars")).collect()
    budgets = {(row.lang, row.source): row.leaf_budget for row in selected}
    assert sum(budgets.values()) == mixture.total_tokens

    candidates = corpus.withColumn("epoch", explode(expr("array(0L, 1L, 2L)")))
    used_tokens, expected = defaultdict(int), []
    for row in candidates.orderBy(
        "epoch", xxhash64(lit(mixture.seed), "epoch", "doc_id")
    ).collect():
        if used_tokens[row.lang, row.source] < budgets[row.lang, row.source]:
            used_tokens[row.lang, row.source] += row.n_chars
            expected.append((row.doc_id, row.epoch))
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert sorted((row.doc_id, row.epoch) for row in selected) == sorted(expected)


def test_handles_edge_cases_long_texts_conflicting_columns_and_empty_input(spark):
    records = [
        (1, None),
        (2, " "),
        *[(3, "a b", "en", "x")] * 2,
        *[(None, "c", "fr")] * 2,
        (4, random_sentence(0, 100_000)),
    ]
    corpus = with_conflicting_columns(
        table(spark, "documents", records), "epoch", "leaf", "tokens", "domain"
    )
    mixed = mix_by_words(corpus, replace(MIXTURE, share=0.5, max_epochs=1))
    expected = (
        [(3, 2, 0, "extra")] * 2
        + [(None, 1, 0, "extra")] * 2
        + [(4, 100_000, 0, "extra")]
    )
    assert_same_rows(rows(mixed, "doc_id", "n_tokens", "epoch", "leaf"), expected)
    assert mix_by_words(documents(spark, []), MIXTURE).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})


def test_sample_budgets_match_domain_weights(spark, sample_dir):
    total = sum(
        len(split_words(record["text"]))
        for record in read_records(sample_dir, "documents")
    )
    leaves = queries.source_mixture(spark, sample_dir).groupBy(
        "domain", "lang", "source", "leaf_budget"
    )
    domain_budgets = defaultdict(int)
    for domain, _, _, budget, tokens, max_doc_tokens in rows(
        leaves.agg(F.sum("n_tokens"), F.max("n_tokens"))
    ):
        assert budget <= tokens < budget + max_doc_tokens
        domain_budgets[domain] += budget
    expected = {
        domain: total * weight / 100
        for domain, weight in MIXTURE.levels[0].weights.items()
    }
    assert domain_budgets == pytest.approx(expected, abs=1)
