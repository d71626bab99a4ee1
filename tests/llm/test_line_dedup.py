"""Tests that boilerplate lines are removed only from the sites that repeat them."""

import random

from pyspark.sql.functions import col

from matchlake.llm import queries, sql
from matchlake.llm.line_dedup import BoilerplateLimits, remove_boilerplate
from matchlake.llm.url_filter import url_host
from tests.llm.support import (
    assert_agrees_with_sql,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows

HALF_RATIO_LIMITS = BoilerplateLimits(ratio=0.5, min_pages=2)


def test_boilerplate_ratio_is_computed_per_host(spark):
    cases = [
        ("http://a.test/1", "menu\nhalf\n\nfirst\nmenu", "half\n\nfirst"),
        ("http://A.test/2", " menu\r\nhalf\n", "half\n"),
        ("http://a.test/3", "own\nown\nown\n\nmenu", "own\nown\nown\n"),
        ("http://a.test/4", "Menu", "Menu"),
        ("http://b.test/1", "menu\nhalf", "menu\nhalf"),
    ]
    pages = table(
        spark,
        "pages",
        [(page_id, url, text) for page_id, (url, text, _) in enumerate(cases)],
    )
    cleaned = remove_boilerplate(
        pages, url_host(col("url")), HALF_RATIO_LIMITS, text_column="html"
    )
    assert rows(cleaned.orderBy("page_id"), "html") == [
        (expected,) for _, _, expected in cases
    ]


def test_handles_skewed_site_edge_cases_long_texts_and_conflicting_columns(
    spark, as_if_large
):
    long_text = "\n".join(map(str, range(30_000)))
    skewed_rows = [(doc_id, f"footer\n{doc_id}", "en", "hot") for doc_id in range(20)]
    edge_case_rows = [
        (20, None, "en", "hot"),
        (21, "", "en", "hot"),
        (None, long_text),
        (None, long_text),
        (22, f"{long_text}\nend"),
    ]
    corpus = with_conflicting_columns(
        table(spark, "documents", skewed_rows + edge_case_rows), "site", "n_lines"
    )
    cleaned = remove_boilerplate(corpus, col("source"), HALF_RATIO_LIMITS)
    expected = [(doc_id, str(doc_id), 2, 1) for doc_id in range(20)]
    expected += [
        (20, None, 0, 0),
        (21, "", 1, 0),
        *[(None, "", 30_000, 30_000)] * 2,
        (22, "end", 30_001, 30_000),
    ]
    assert_same_rows(
        rows(cleaned, "doc_id", "text", "n_lines", "n_removed_lines"), expected
    )
    assert cleaned.columns == [*corpus.columns, "n_removed_lines"]


def test_matches_brute_force_on_random_sites(spark):
    rng = random.Random(0)
    line_variants = ["", " ", *"abcdefgh", " a", "b\r", "A"]
    pages = [
        (rng.choice([*"pppqqr", None]), rng.choices(line_variants, k=rng.randint(1, 7)))
        for _ in range(90)
    ]

    def reference_clean_page(site: str | None, lines: list[str]) -> str:
        site_pages = [
            {line.strip() for line in page_lines}
            for host, page_lines in pages
            if host == site
        ]
        page_counts = {
            line: (
                sum(line.strip() in page_lines for page_lines in site_pages)
                if line.strip()
                else 0
            )
            for line in lines
        }
        return "\n".join(
            line
            for line in lines
            if page_counts[line] < 5 or 4 * page_counts[line] <= len(site_pages)
        )

    records = [
        (doc_id, "\n".join(lines), None, site)
        for doc_id, (site, lines) in enumerate(pages)
    ]
    result = remove_boilerplate(
        table(spark, "documents", records), col("source"), BoilerplateLimits(ratio=0.25)
    )
    assert rows(result.orderBy("doc_id"), "text") == [
        (reference_clean_page(*page),) for page in pages
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, []), col("source")).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    cleaned = queries.deduplicated_lines(spark, sample_dir)
    assert not cleaned.filter("n_removed_lines > 0").isEmpty()
    assert_agrees_with_sql(cleaned, sql.LINES_WITHOUT_BOILERPLATE, sample_dir)
