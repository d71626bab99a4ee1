"""Remove boilerplate lines repeated across many pages of a site, such as menus, footers and notices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from matchlake.llm.columns import let, split_lines, strip_whitespace, with_struct_fields
from matchlake.llm.lookups import with_lookup
from matchlake.runtime import unique_name

# Map and array lookups in Spark are linear scans, so each site's line hashes are split into this many small buckets.
_NUM_BUCKETS = 256


@dataclass(frozen=True)
class BoilerplateLimits:
    """A line is boilerplate if it appears on more than ``ratio`` of a site's pages and on at least ``min_pages``.

    Without ``min_pages``, every line of a small site would qualify by exceeding the ratio.
    """

    ratio: float = 0.02
    min_pages: int = 5


def _line_hash(line: Column) -> Column:
    return xxhash64(strip_whitespace(line))


def _line_bucket(line_hash: Column) -> Column:
    return pmod(line_hash, lit(_NUM_BUCKETS))


def _boilerplate_by_site(pages: DataFrame, limits: BoilerplateLimits) -> DataFrame:
    """Map buckets to boilerplate line hashes for each ``site``. A site has at most (mean lines per page / ratio) hashes."""
    non_blank_lines = F.filter(
        split_lines(col("text")), lambda line: strip_whitespace(line) != ""
    )
    line_hashes = pages.select(
        "site",
        explode(array_distinct(transform(non_blank_lines, _line_hash))).alias("line"),
    )
    frequent_lines = (
        line_hashes.groupBy("site", "line")
        .count()
        .filter(col("count") >= limits.min_pages)
    )
    page_counts = pages.groupBy("site").count().filter(col("count") >= limits.min_pages)
    return (
        with_lookup(
            frequent_lines, "total", col("site"), page_counts, spread=col("line")
        )
        .filter(col("count") / col("total") > limits.ratio)
        .groupBy("site", _line_bucket(col("line")).alias("shelf"))
        .agg(collect_list("line").alias("lines"))
        .groupBy("site")
        .agg(map_from_entries(collect_list(struct("shelf", "lines"))))
    )


def remove_boilerplate(
    pages: DataFrame,
    host: Column,
    limits: BoilerplateLimits = BoilerplateLimits(),
    text_column: str = "text",
) -> DataFrame:
    """Remove each site's boilerplate lines from its texts, and add ``n_lines`` and ``n_removed_lines``.

    ``host`` identifies a page's site. Lines are split on ``\\n`` and compared by 64-bit hash, ignoring surrounding
    whitespace. A line is counted at most once per page. Blank lines and lines exactly at the ratio are kept.
    Retained lines keep their original order and content, regardless of text length.

    Every row is kept and counts as a page, including duplicates. Null text stays null and has no lines; text that
    is entirely boilerplate becomes empty. Pages with a null host form one site. Empty input produces empty output.
    Other columns pass through unless overwritten by a result column.
    """
    site = struct(host.alias("host"))
    text = col(text_column)
    buckets_column = unique_name("shelves")

    def is_content(line: Column) -> Column:
        is_boilerplate = let(
            _line_hash(line),
            lambda line_hash: array_contains(
                col(buckets_column)[_line_bucket(line_hash)], line_hash
            ),
        )
        return ~coalesce(is_boilerplate, lit(False))

    def build_result(lines: Column, content: Column) -> Column:
        return struct(
            array_join(content, "\n").alias(text_column),
            zeroifnull(array_size(lines)).cast("bigint").alias("n_lines"),
            zeroifnull(array_size(lines) - array_size(content))
            .cast("bigint")
            .alias("n_removed_lines"),
        )

    boilerplate = _boilerplate_by_site(
        pages.select(site.alias("site"), text.alias("text")), limits
    )
    cleaned = let(
        split_lines(text),
        lambda lines: let(
            F.filter(lines, is_content), lambda content: build_result(lines, content)
        ),
    )
    row_json = to_json(struct("*"))
    return with_struct_fields(
        with_lookup(pages, buckets_column, site, boilerplate, spread=row_json), cleaned
    ).drop(buckets_column)
