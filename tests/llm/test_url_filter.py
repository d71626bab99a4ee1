"""URL filtering by rules and weighted keywords. All URLs are synthetic."""

import random
import re

import pytest

from matchlake.llm import queries, sql
from matchlake.llm.lookups import BROADCAST_SETTING
from matchlake.llm.recipe import URL_RULES
from matchlake.llm.url_filter import UrlRule, UrlVocabulary, classify_urls
from tests.llm.support import assert_agrees_with_sql, table, with_conflicting_columns
from tests.support import rows, settings

RULE_SCHEMA = "verdict string, host string, path string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTPS://WWW.Example.NET/en/casino?x=/#y": (
            "www.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "://a.org/fr/http://b.net/\nc": (
            "a.org",
            "/fr/http://b.net/\nc",
            "org/fr/",
            "allow",
        ),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, "allow")),
    }
    classified_df = classify_urls(table(spark, "pages", enumerate(cases)), URL_RULES)
    assert rows(classified_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    cases = {
        "http://Casino7.test/": (["casino"], [], "block"),
        "http://a.test/%63asino": (["casino"], [], "block"),
        "http://a.test/" + "x/" * 200_000 + "casino": (["casino"], [], "block"),
        "http://essex.test/alphabet/écasino": ([], [], "allow"),
        "http://poker.test/poker/poker": ([], ["poker"], "allow"),
        "http://a.test/free-download": ([], ["download", "free"], "allow"),
        "http://free.test/?q=bets": ([], ["bets", "free"], "block"),
    }
    classified_df = classify_urls(table(spark, "pages", enumerate(cases)))
    assert rows(classified_df, "strict_terms", "soft_terms", "verdict") == list(
        cases.values()
    )


def test_random_urls_match_reference_keyword_search(spark):
    rng = random.Random(0)
    soft_weights = {"bet": 2, "bets": 2, "win": 1, "free": 1, "ads": 3}
    tokens = [*soft_weights, "xxx", "XXX", "x", "é", "%62et", "7", *"--..//?_"]
    urls = [
        "http://" + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(1500)
    ]

    def classify_in_python(url: str) -> tuple:
        words = set(re.findall("[a-zé]+", url.replace("%62", "b").lower()))
        soft_terms = sorted(words & soft_weights.keys())
        weight = sum(soft_weights[term] for term in soft_terms)
        is_blocked = "xxx" in words or (len(soft_terms) >= 2 and weight >= 3)
        return (
            sorted(words & {"xxx"}),
            soft_terms,
            weight,
            "block" if is_blocked else "allow",
        )

    df = classify_urls(
        table(spark, "pages", enumerate(urls)),
        vocabulary=UrlVocabulary(["xxx"], soft_weights),
    )
    assert rows(df, "strict_terms", "soft_terms", "soft_weight", "verdict") == list(
        map(classify_in_python, urls)
    )


def test_handles_tied_rules_empty_vocabulary_duplicates_conflicting_columns_and_empty_input(
    spark,
):
    tied_rules = [UrlRule("block", "a.test", "/"), UrlRule("allow", "test", "/x/")]
    pages = with_conflicting_columns(
        table(spark, "pages", [(None, "http://a.test/x/")] * 2), "host", "verdict"
    )
    classified_df = classify_urls(pages, tied_rules, UrlVocabulary((), {}))
    assert (
        rows(classified_df, "page_id", "key", "host", "verdict")
        == [(None, "extra", "a.test", "block")] * 2
    )
    assert classify_urls(table(spark, "pages", []), URL_RULES).collect() == []
    with pytest.raises(ValueError):
        UrlRule("maybe", "test")


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "-1"])
def test_rule_table_matches_brute_force(spark, hot_groups, broadcast_bytes):
    rng = random.Random(1)

    def make_url_parts(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(min_labels, 4))
        )
        return host, "/" + "".join(rng.choices("xy/😀", k=rng.randrange(5)))

    rules = [
        ("allow", "a", "/x"),
        *((rng.choice(["allow", "block"]), *make_url_parts(2)) for _ in range(200)),
    ]
    url_parts = [make_url_parts(1) for _ in range(400)] + [("b.a", "/xy")] * 200

    def find_best_rule(host: str, path: str) -> tuple:
        matches = [
            (domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return min(
            matches,
            key=lambda rule: (-len(rule[0]), rule[1] == "allow", rule[0]),
            default=(None, "allow"),
        )

    pages = table(
        spark, "pages", enumerate(f"http://{host}{path}?q" for host, path in url_parts)
    )
    with settings(
        spark,
        dict.fromkeys(
            [BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"], broadcast_bytes
        ),
    ):
        actual = rows(
            classify_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA)),
            "page_id",
            "rule",
            "verdict",
        )
    assert sorted(actual) == [
        (page_id, *find_best_rule(*parts)) for page_id, parts in enumerate(url_parts)
    ]


def test_rule_table_handles_malformed_rules_long_urls_conflicting_columns_and_empty_input(
    spark,
):
    rule_rows = [
        ("block", "A.Test", None),
        ("allow", "a.test", "/"),
        ("maybe", "test", "/"),
        ("block", None, ""),
    ]
    rules = with_conflicting_columns(
        spark.createDataFrame(rule_rows * 2, RULE_SCHEMA), "rule_host", "allows"
    )
    urls = [
        None,
        "",
        "http://b.test/",
        "http://a.test/",
        "http://" + "a." * 100_000 + "test/" + "x" * 100_000,
    ]
    pages = with_conflicting_columns(
        table(spark, "pages", [*enumerate(urls)] * 2),
        "host",
        "rule",
        "length",
        "allows",
    )
    expected = [(page_id, None, "allow") for page_id in range(3)] + [
        (3, "a.test/", "block"),
        (4, "a.test/", "block"),
    ]
    assert sorted(
        rows(classify_urls(pages, rules), "page_id", "rule", "verdict")
    ) == sorted(expected * 2)
    assert (
        rows(classify_urls(pages, rules.limit(0)), "rule", "verdict", "allows")
        == [(None, "allow", "extra")] * 10
    )
    assert classify_urls(table(spark, "pages", []), rules).collect() == []


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_agrees_with_sql(
        queries.url_verdicts(spark, sample_dir), sql.URL_RULE_MATCHES, sample_dir
    )
