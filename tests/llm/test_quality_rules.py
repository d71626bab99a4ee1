"""Tests for the quality rules: text metrics, line removal and document filtering."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from matchlake.llm import queries, sql
from matchlake.llm.quality_rules import RULES, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    random_sentence,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, read_records, rows

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "#\n", "\n"], k=length))
        for length in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 8,
        "x " * 9,
        random_sentence(1, 60_000) + " " + random_sentence(1, 30),
        "y" * 500_000,
    ]
    assert rows(apply_quality_rules(documents(spark, texts)), *MEASURES) == list(
        map(measures, texts)
    )


@pytest.mark.parametrize(
    ("rule", "lines"),
    [
        (
            "navigation",
            [
                "Home | News | About.",
                "Shop > Shoes > Boots",
                " « Previous ",
                "READ MORE...",
            ],
        ),
        (
            "boilerplate",
            ["© 2020 Example. All Rights Reserved.", "This site uses cookies."],
        ),
        (
            "punctuation",
            [
                "a heading",
                "1. Introduction",
                "BUY!! NOW!! CHEAP!!",
                "a### b$$$ c%%%.",
                '"'.ljust(3),
            ],
        ),
        (None, ["", 'She said: "Go."\r', "これは文です。", "Is 2 > 1?", "As follows:"]),
        (
            None,
            [
                "Откройте пункт menu и выберите язык.",
                "Ανοίξτε το menu για επιλογές.",
                "请打开 menu 选择语言。",
            ],
        ),
        (
            None,
            [
                f"{random_sentence(2, 60)} The privacy policy changed.",
                f"{random_sentence(2, 30)} ana@example.com",
            ],
        ),
    ],
)
def test_each_rule_removes_matching_lines(spark, rule, lines):
    body = random_sentence(0, 100)
    result = apply_quality_rules(
        documents(spark, [f"{line}\n{body}" for line in lines])
    )
    counts = tuple(int(name == rule) for name in RULES)
    expected = [(body if rule else f"{line}\n{body}", True, *counts) for line in lines]
    assert (
        rows(result, "clean_text", "kept", *(f"n_{name}_lines" for name in RULES))
        == expected
    )


def find_violated_rule(line: str) -> str | None:
    """Scan a stripped line and return the rule it violates, if any. Covers only the phrases in the test below."""
    symbol_threshold = max(2, len(line) / 40)
    is_short = len(line) <= 200
    padded = f" {line.lower()} "
    alnum_positions = [
        pos for pos, character in enumerate(padded) if character.isalnum()
    ] or [0]
    is_nav_label = padded[alnum_positions[0] : alnum_positions[-1] + 1] in (
        "menu",
        "read more",
    )
    if (is_short and is_nav_label) or sum(
        character in "|>•" for character in line
    ) >= symbol_threshold:
        return "navigation"
    phrase_positions = [
        pos for pos in range(len(padded)) if padded.startswith("privacy policy", pos)
    ]
    if is_short and any(
        not (padded[pos - 1].isalnum() or padded[pos + 14].isalnum())
        for pos in phrase_positions
    ):
        return "boilerplate"
    tail = line[len(line) // 2 :][-80:]
    has_sentence_end = any(
        word.rstrip('")').endswith((".", "!", "?")) for word in tail.split()
    )
    n_symbol_runs = sum(
        is_symbol and len(list(run)) > 1
        for is_symbol, run in groupby(line, "!?#$>".__contains__)
    )
    return (
        "punctuation"
        if line
        and (
            n_symbol_runs >= symbol_threshold
            or not (has_sentence_end or "。" in tail or tail.endswith(":"))
        )
        else None
    )


def test_cleaning_matches_brute_force_on_random_lines(spark):
    rng = random.Random(2)
    fragments = [
        "Menu",
        "read more",
        "Privacy Policy",
        " слово ",
        "7",
        "!!",
        "#$",
        *'  \t..?:")|>•。',
    ]
    fragments += [
        random_sentence(8, 6),
        random_sentence(9, 14),
        random_sentence(10, 40),
    ]

    def make_random_line() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def reference_apply_rules(text: str) -> tuple:
        lines = [
            (line, len(line.strip()), find_violated_rule(line.strip()))
            for line in text.split("\n")
        ]
        removed_chars = sum(size for _, size, rule in lines if rule)
        total_chars = sum(size for _, size, _ in lines)
        n_words, *_, n_repeat_words = measures(text)
        is_kept = (
            n_words >= 20
            and 100 * n_repeat_words <= 30 * n_words
            and 2 * removed_chars <= total_chars
        )
        counts = Counter(rule for *_, rule in lines)
        return (
            "\n".join(line for line, _, rule in lines if not rule),
            is_kept,
            *(counts[rule] for rule in RULES),
        )

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randrange(7)))
        for _ in range(1500)
    ]
    expected = list(map(reference_apply_rules, texts))
    result = apply_quality_rules(documents(spark, texts))
    assert all(len(set(column)) > 1 for column in zip(*expected))
    assert (
        rows(result, "clean_text", "kept", *(f"n_{rule}_lines" for rule in RULES))
        == expected
    )


def test_keeps_documents_at_limits_and_rejects_those_beyond(spark):
    body = random_sentence(3, 30)
    repeated_sentence = " ".join([random_sentence(4, 15)] * 2)
    at_limit = [
        f"{body}\n{'x' * len(body)}",
        random_sentence(5, 20),
        f"{repeated_sentence} {random_sentence(6, 70)}",
    ]
    beyond_limit = [
        f"{body}\n{'x' * (len(body) + 1)}",
        random_sentence(5, 19),
        f"{repeated_sentence} {random_sentence(6, 69)}",
        None,
        "",
    ]
    verdicts = rows(
        apply_quality_rules(documents(spark, at_limit + beyond_limit)),
        "base_failed",
        "kept",
    )
    assert verdicts == [(False, True)] * 3 + [(False, False)] + [(True, False)] * 4


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    duplicates = with_conflicting_columns(
        table(spark, "documents", [(None, random_sentence(7, 25))] * 2),
        "kept",
        "n_words",
    )
    assert (
        rows(apply_quality_rules(duplicates), "doc_id", "size", "n_words", "kept")
        == [(None, "extra", 25, True)] * 2
    )
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql_and_labels_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(verdicts))
    assert_agrees_with_sql(verdicts, sql.TEXT_MEASURES, sample_dir)
    kept_by_id = dict(rows(verdicts.filter("NOT base_failed"), "doc_id", "kept"))
    labels = [
        label
        for label in read_records(sample_dir, "labels")
        if label["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[label["doc_id"]] == label["quality"] for label in labels
    ) >= 0.99 * len(labels)
