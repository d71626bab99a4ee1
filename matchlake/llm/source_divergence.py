"""Term distribution divergence between the sources of a language, and between each source and the language overall.

Each source assigns every vocabulary term a smoothed probability (``share``), stored as integer parts per billion. All
terms unseen in a source have the same probability (``floor``). The L1 distance between two sources can therefore be
computed from sparse counts: first assume they have no terms in common, then apply a correction for each common term.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from matchlake.functions.frames import sum_metrics
from matchlake.llm.columns import array_sum, sanitize_text
from matchlake.llm.term_counts import VocabularyConfig, term_counts
from matchlake.operators.ordering import top_n_per_group
from matchlake.operators.skew import skewed_join
from matchlake.runtime import written

# Spark sorts fastest when the high-cardinality key comes first.
_GROUP_KEY = ["source", "lang"]
_TERM_KEY = ["term", "lang"]

_INTEGER_TYPES = ("bigint", "decimal(19,0)")


@dataclass(frozen=True)
class DivergenceConfig:
    """Divergence settings. With vocabulary size ``V``, a term seen ``count`` times in ``N`` tokens has the share

        1 + floor(scale * (count + smoothing) / (N + smoothing * V)).

    Up to ``top_terms`` terms are reported per source. Sources are compared in tiles of about ``tile_sources``.
    """

    scale: int = 10**9
    smoothing: int = 5
    top_terms: int = 50
    tile_sources: int = 64

    def share(self, count: Column, total_count: Column) -> Column:
        """Return the scaled, smoothed probability. Needs a ``vocabulary`` size column; uses decimals past 64 bits."""
        smoothed = count + self.smoothing
        denominator = greatest(total_count + self.smoothing * col("vocabulary"), lit(1))
        via_bigint, via_decimal = (
            call_function("div", smoothed.cast(dtype) * self.scale, denominator)
            for dtype in _INTEGER_TYPES
        )
        return 1 + when(smoothed < 2**63 // self.scale - 1, via_bigint).otherwise(
            via_decimal
        )


def _source_sizes(
    sources: DataFrame,
    counts: DataFrame,
    term_totals: DataFrame,
    config: DivergenceConfig,
) -> DataFrame:
    """Return each source's ``uses`` and ``floor``, with its language's ``lang_uses``, ``vocabulary`` and ``tiles``."""
    sizes = sum_metrics(_GROUP_KEY, [(sources, {}), (counts, {"uses": col("count")})])
    one = lit(1)
    lang_stats = sum_metrics(
        ["lang"],
        [
            (sizes, {"sources": one, "lang_uses": col("uses")}),
            (term_totals, {"vocabulary": one}),
        ],
    )
    derived_columns = {
        "floor": config.share(lit(0), col("uses")),
        "tiles": ceil(col("sources") / config.tile_sources),
    }
    return written(
        sizes.join(lang_stats, "lang").withColumns(derived_columns).drop("sources")
    )


def _join_source_pairs(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Self-join on ``keys``, returning each source pair once with its ``fields`` in the structs ``one`` and ``other``.

    Each source is hashed to one tile and the tile pair is part of the join key, so no task receives all sources.
    """
    replicated = df.select(
        *keys,
        struct("source", *fields),
        pmod(xxhash64("source"), "tiles"),
        explode(sequence(lit(0), col("tiles") - 1)),
    )
    left = replicated.toDF(*keys, "one", "left", "right")
    right = replicated.toDF(*keys, "other", "right", "left")
    return left.join(right, [*keys, "left", "right"]).filter(
        col("one.source") < col("other.source")
    )


def _pairwise_distances(sizes: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the L1 distance (``value``) from each source to every other source (``item``) in its language."""
    left, right = col("one"), col("other")
    floor_diff = F.abs(left["floor"] - right["floor"])

    def excess_distance(share: Column, other: Column) -> Column:
        """Return the distance a term adds beyond ``floor_diff``, assuming it is unseen in the other source."""
        return F.abs(share - other["floor"]) - floor_diff

    def sum_excess_distances(source: Column, other: Column) -> Column:
        excesses = transform(
            source["levels"],
            lambda level: level["count"] * excess_distance(level["share"], other),
        )
        return zeroifnull(array_sum(excesses))

    def select_pair_values(pairs: DataFrame, value: Column) -> DataFrame:
        return pairs.select(
            "lang",
            left["source"].alias("low"),
            right["source"].alias("high"),
            value.alias("value"),
        )

    # The collected list is bounded: shares sum to about the scale, so at most sqrt(2 * scale) of them are distinct.
    histograms = (
        shares.groupBy(*_GROUP_KEY, "share")
        .count()
        .groupBy(_GROUP_KEY)
        .agg(collect_list(struct("share", "count")))
    )
    profiles = written(
        sizes.join(histograms.toDF(*_GROUP_KEY, "levels"), _GROUP_KEY, "left")
    )
    disjoint_distance = (
        left["vocabulary"] * floor_diff
        + sum_excess_distances(left, right)
        + sum_excess_distances(right, left)
    )
    assumed_term_distance = (
        floor_diff
        + excess_distance(left["share"], right)
        + excess_distance(right["share"], left)
    )
    correction = F.abs(left["share"] - right["share"]) - assumed_term_distance
    distances = (
        select_pair_values(
            _join_source_pairs(profiles, ["lang"], ["floor", "levels", "vocabulary"]),
            disjoint_distance,
        )
        .union(
            select_pair_values(
                _join_source_pairs(shares, _TERM_KEY, ["floor", "share"]), correction
            )
        )
        .groupBy("lang", "low", "high")
        .agg(F.sum("value").alias("value"))
    )
    return distances.select(
        "lang",
        stack(lit(2), "low", "high", "high", "low").alias("source", "item"),
        "value",
    )


def compare_sources(
    sources: DataFrame, counts: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Compute the ``source_divergence`` result from (``lang``, ``source``) rows and their ``term_counts``."""
    term_totals = counts.groupBy(_TERM_KEY).agg(F.sum("count").alias("lang_count"))
    sizes = _source_sizes(sources, counts, term_totals, config)
    # Only this source key is skewed, as a source may contain every term. A term here, like a source in the pairwise
    # output, has at most one row per source.
    enriched = skewed_join(
        counts.join(term_totals, _TERM_KEY), sizes, _GROUP_KEY, "term"
    )
    share = config.share(col("count"), col("uses"))
    share_diff = share - config.share(col("lang_count"), col("lang_uses"))
    shares = written(
        enriched.select(
            *_GROUP_KEY,
            "term",
            "floor",
            "tiles",
            share.alias("share"),
            share_diff.alias("value"),
        )
    )

    order = [desc("value"), col("item")]
    rank_window = Window.partitionBy(_GROUP_KEY).orderBy(order)
    overrepresented = shares.filter(col("value") > 0).select(
        *_GROUP_KEY, col("term").alias("item"), "value"
    )
    rankings = {
        "pair": _pairwise_distances(sizes, shares).withColumn(
            "rank", row_number().over(rank_window)
        ),
        "term": top_n_per_group(
            overrepresented, _GROUP_KEY, order, config.top_terms, "rank"
        ),
    }
    pairs, terms = (
        df.select(
            "lang",
            "source",
            lit(part).alias("part"),
            "item",
            "value",
            col("rank").cast("int"),
        )
        for part, df in rankings.items()
    )
    return pairs.union(terms)


def source_divergence(
    documents: DataFrame,
    vocabulary: VocabularyConfig = VocabularyConfig(),
    config: DivergenceConfig = DivergenceConfig(),
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as rows of ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks all other sources in the language by the L1 distance between their term shares. Part ``term``
    lists the top terms that occur in the source with a larger share than in the language overall, and the value is
    the difference in share. All arithmetic is exact.

    Ranks start at 1 in descending value order, with ties broken by item in UTF-8 order. A null text, language or
    source is treated as empty. A source with no vocabulary terms is still compared, and all distances are 0 in a
    language with an empty vocabulary. Texts are not truncated and rows are not deduplicated. Other columns are
    ignored. Empty input returns an empty result.
    """
    counts = term_counts(documents, vocabulary, text_column, lang_column, source_column)
    sources = documents.select(
        sanitize_text(lang_column).alias("lang"),
        sanitize_text(source_column).alias("source"),
    )
    return compare_sources(sources, counts, config)
