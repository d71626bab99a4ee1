"""URL filtering: apply explicit host and path rules first, then fall back to weighted keyword matching."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from matchlake.llm.columns import ascii_lower, sanitize_text, with_struct_fields
from matchlake.llm.lookups import with_lookup
from matchlake.operators.skew import skewed_join
from matchlake.runtime import unique_name, written

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# A single match on any of these terms flags an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "casino",
    "sportsbook",
    "viagra",
    "warez",
    "keygen",
)

# Ambiguous terms and their weights: 2 is suspicious, and 1 matters only in combination with other terms.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "adult",
            "sex",
            "nude",
            "escort",
            "bet",
            "bets",
            "betting",
            "poker",
            "slots",
            "jackpot",
        ),
        2,
    ),
    **dict.fromkeys(
        ("pills", "payday", "replica", "torrent", "crack", "spam", "ads", "popup"), 2
    ),
    **dict.fromkeys(
        (
            "free",
            "cheap",
            "buy",
            "win",
            "bonus",
            "cash",
            "loans",
            "prize",
            "pharmacy",
            "download",
        ),
        1,
    ),
    **dict.fromkeys(
        ("hot", "live", "dating", "webcam", "click", "track", "tracker", "affiliate"), 1
    ),
}


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a lowercase host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase terms and thresholds for keyword filtering.

    A URL is blocked by one strict term, or by at least ``min_soft_terms`` soft terms whose total weight reaches
    ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, int] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: int = 3


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, breaking ties by list order."""
    rule_cases = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*rule_cases, lit(None).cast("struct<rule string, verdict string>"))


def _deduplicate_rules(rule_table: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path. ``allows`` is true only if no rule in the group blocks."""
    host = ascii_lower(sanitize_text("host"))
    path = coalesce("path", lit("/"))
    valid_rules = rule_table.filter(
        (host != "") & col("verdict").isin("allow", "block")
    )
    grouped_rules = valid_rules.groupBy(
        host.alias("rule_host"), path.alias("rule_path")
    )
    return written(
        grouped_rules.agg(bool_and(col("verdict") == "allow").alias("allows"))
    )


def _join_rule_table(pages: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Add the longest ``rule`` in the table that matches each row's ``host`` and ``path``, and its ``verdict``.

    Uses two equi-joins: each URL is joined to the rule path lengths for its domain suffixes, then to the single
    rule for each path prefix of those lengths. This avoids a cross product for hosts with many pages and rules.
    """
    rules = _deduplicate_rules(rule_table)
    url_key = concat("host", "path")
    max_labels = rules.agg(F.max(size(split("rule_host", r"\.")))).first()[0] or 1
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    url_domains = written(pages.select("host", "path").distinct()).withColumn(
        "rule_host", explode(domains)
    )
    path_lengths = written(
        rules.select("rule_host", length("rule_path").alias("length")).distinct()
    )
    prefixes = skewed_join(url_domains, path_lengths, ["rule_host"], url_key).filter(
        col("length") <= length("path")
    )
    candidates = prefixes.withColumn("rule_path", left("path", "length"))
    matches = skewed_join(candidates, rules, ["rule_host", "rule_path"], url_key)
    name = concat("rule_host", "rule_path").alias("rule")
    longest_matches = matches.groupBy(url_key).agg(
        F.min(struct((-length(name)).alias("rank"), "allows", name))
    )
    match_col = unique_name("rule")
    joined = with_lookup(
        pages,
        match_col,
        url_key,
        longest_matches,
        spread=struct(pages["*"]).cast("string"),
    )
    is_allowed = col(match_col)["allows"]
    verdict = when(is_allowed, "allow").when(~is_allowed, "block")
    return joined.withColumns(
        {"rule": col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def _find_whole_word_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return the distinct terms in a URL that have no adjacent letter, so ``essex`` does not match ``sex``."""
    text = f" {unquote(url).lower()} "
    hits = automaton.iter(text) if len(automaton) else ()
    return sorted(
        {
            term
            for end, term in hits
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
        }
    )


def _vocabulary_hits(url: Column, vocabulary: UrlVocabulary) -> Column:
    strict = frozenset(vocabulary.strict)
    soft = dict(vocabulary.soft)

    @arrow_udf(
        "strict_terms array<string>, soft_terms array<string>, soft_weight bigint"
    )
    def vocabulary_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict | soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            hits = [
                _find_whole_word_terms(automaton, url_text)
                for url_text in urls.to_pylist()
            ]
            hits_by_tier = [
                [[term for term in terms if term in tier] for terms in hits]
                for tier in (strict, soft)
            ]
            weights = pa.array(
                [sum(soft.get(term, 0) for term in terms) for terms in hits], pa.int64()
            )
            columns = [
                *(pa.array(terms, pa.list_(pa.string())) for terms in hits_by_tier),
                weights,
            ]
            yield pa.StructArray.from_arrays(
                columns, ["strict_terms", "soft_terms", "soft_weight"]
            )

    return vocabulary_hits(url)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule``, matched terms and ``verdict``.

    A matching rule determines the verdict, with ties broken by list order. If no rule matches, the verdict is
    ``block`` when ``strict_terms``, ``soft_terms`` and ``soft_weight`` meet the vocabulary's thresholds, otherwise
    ``allow``. Terms are matched against the full percent-decoded URL, regardless of length, and each counts once.

    Pass a small rule set as a list to avoid a shuffle. A blocklist of any size can be passed as a DataFrame of
    ``verdict``, ``host`` and ``path``, where a null path defaults to ``/`` and rows without a host or a valid
    verdict are ignored. DataFrames are unordered, so ties go to block rules first and are then broken by name.

    A URL that is null, empty or has no ``://`` gets an empty host and path and matches no rule. Rows are classified
    independently, so duplicates are preserved and empty input produces empty output. Other columns pass through
    unless overwritten by an output column of the same name.
    """
    url = sanitize_text(url_column)
    parsed_pages = pages.withColumns(
        {"host": url_host(url), "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    if isinstance(rules, DataFrame):
        pages_with_rules = _join_rule_table(parsed_pages, rules)
    else:
        pages_with_rules = with_struct_fields(
            parsed_pages, _longest_matching_rule(col("host"), col("path"), rules)
        )
    has_min_terms = size("soft_terms") >= vocabulary.min_soft_terms
    is_flagged = (size("strict_terms") > 0) | (
        has_min_terms & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    verdict = coalesce("verdict", when(is_flagged, "block").otherwise("allow"))
    return with_struct_fields(
        pages_with_rules, _vocabulary_hits(url, vocabulary)
    ).withColumn("verdict", verdict)
