"""Finding license names and notices by diagonal voting, with built-in expressions only.

Every run of ``k`` words in a document is joined, by its hash, to the places where a template has it. A hit votes
for its diagonal: the word at which the template would start. An inserted or missing word shifts the later votes
to a neighbouring diagonal, so neighbours are added up. Around a diagonal with enough votes, every span that could be a
match is then compared word by word. Each vote takes those words along in a code, so no text is ever shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    decode,
    flatten,
    greatest,
    inline,
    levenshtein,
    lit,
    lpad,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    xxhash64,
)

from matchlake.functions.frames import evaluate_once
from matchlake.llm.columns import (
    ascii_lower,
    count_matches,
    let,
    sanitize_text,
    ngram_hashes,
    extract_words,
)
from matchlake.llm.license_templates import TEMPLATES, Template
from matchlake.llm.lookups import with_lookup

# A word ends at any ASCII character but a letter or digit. Java tests a list ten times faster than several ranges.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Texts are joined in passages of this many words, so that what a hit carries along does not grow with its text.
_PASSAGE_WORDS = 512


def _tokenize(text: Column) -> Column:
    return extract_words(ascii_lower(text), WORD_PATTERN)


def _build_template_array(templates: Sequence[Template], k: int) -> Column:
    """The templates as a constant array of their ``label``, ``words`` and allowed ``edits``."""
    if not templates:
        raise ValueError("A scan needs at least one template.")
    entries = []
    for template in templates:
        length = len(re.findall(WORD_PATTERN, template.text))
        edits = length * template.edit_percent // 100
        if length < k * (edits + 1):
            raise ValueError(
                f"A match of {template.text!r} need not have {k} words in a row, and could be missed."
            )
        fields = {
            "label": lit(template.label),
            "words": _tokenize(lit(template.text)),
            "edits": lit(edits),
        }
        entries.append(struct(*(value.alias(name) for name, value in fields.items())))
    return array(*entries)


def _split_passages(words: Column, k: int, reach: int) -> Column:
    """Each passage's ``origin``, the ``grams`` that start in it, and its words with ``reach`` more around."""

    def passage(origin: Column) -> Column:
        grams = ngram_hashes(F.slice(words, origin + 1, _PASSAGE_WORDS + k - 1), k)
        nearby = F.slice(
            words, greatest(origin - reach, lit(0)) + 1, _PASSAGE_WORDS + 2 * reach
        )
        return struct(
            origin.alias("origin"), grams.alias("grams"), nearby.alias("nearby")
        )

    return transform(
        sequence(lit(0), greatest(F.size(words) - k, lit(0)), lit(_PASSAGE_WORDS)),
        passage,
    )


def _encode_words(words: Column, template: Column) -> Column:
    """Each word as one character, its first place in the template, so that ``levenshtein`` counts edits of words."""

    def character(word: Column) -> Column:
        return decode(
            unhex(lpad(F.hex(array_position(template, word)), 4, "0")), "UTF-16BE"
        )

    return array_join(transform(words, character), "")


def _diagonal_votes(
    texts: DataFrame, templates: Sequence[Template], k: int
) -> DataFrame:
    """Per document, template and diagonal: how many of the template's runs lie on it, and the coded words around."""
    one_row = texts.sparkSession.range(0, 1, 1, 1)
    template_grams = one_row.select(
        posexplode(_build_template_array(templates, k)).alias("template", "entry")
    ).select(
        "template",
        "entry.*",
        _encode_words(col("entry.words"), col("entry.words")).alias("expected"),
        posexplode(ngram_hashes(col("entry.words"), k)).alias("offset", "gram"),
    )
    reach = max(
        len(re.findall(WORD_PATTERN, template.text))
        * (100 + template.edit_percent)
        // 100
        for template in templates
    )
    passages = texts.select(
        "document",
        inline(
            let(_tokenize(col("text")), lambda words: _split_passages(words, k, reach))
        ),
    )
    grams = passages.select("*", posexplode_outer("grams").alias("position", "gram"))
    diagonal = col("origin") + col("position") - col("offset")
    first = greatest(diagonal - col("edits"), lit(0))
    end = diagonal + F.size("words") + col("edits")
    around = F.slice(
        "nearby", first - greatest(col("origin") - reach, lit(0)) + 1, end - first
    )
    hits = grams.join(broadcast(template_grams), "gram").withColumns(
        {
            "diagonal": diagonal,
            "first": first,
            "found": _encode_words(around, col("words")),
        }
    )
    votes = F.size(collect_set("offset")).alias("votes")
    return hits.groupBy(
        "document",
        "template",
        "label",
        "edits",
        "expected",
        "diagonal",
        "first",
        "found",
    ).agg(votes)


def _diagonal_window(width: int) -> WindowSpec:
    """The diagonals within ``width`` times the template's edits."""
    scaled = col("diagonal") / (width * col("edits") + 0.5)
    return (
        Window.partitionBy("document", "template").orderBy(scaled).rangeBetween(-1, 1)
    )


def _best_span() -> Column:
    """The span of the ``found`` words with the smallest ``distance`` to the template; then the shortest, the first."""
    found = col("found")
    trims = sequence(lit(0), 2 * col("edits"))

    def span(start: Column, trim: Column) -> Column:
        size = F.length(found) - start - trim
        distance = levenshtein(substr(found, start + 1, size), "expected")
        return struct(
            distance.alias("distance"),
            size.alias("size"),
            (col("first") + start).alias("start"),
        )

    return array_min(
        flatten(
            transform(
                trims, lambda start: transform(trims, lambda trim: span(start, trim))
            )
        )
    )


def _verify_matches(votes: DataFrame, k: int) -> DataFrame:
    """Verify each diagonal that has enough votes together with its neighbours, and keep the best of those nearby.

    An edit spoils at most ``k`` runs of words, which tells how many votes a match must have.
    """
    length = F.length("expected")
    merit = struct("span", "diagonal")
    supported = votes.withColumn("support", F.sum("votes").over(_diagonal_window(1)))
    verified = (
        supported.filter(col("support") >= length - k + 1 - k * col("edits"))
        .withColumn("span", evaluate_once(_best_span()))
        .filter(col("span.distance") <= col("edits"))
    )
    match = struct(
        col("span.start").cast("bigint").alias("first_word"),
        "template",
        "label",
        col("span.size").cast("bigint").alias("n_words"),
        (1 - col("span.distance") / length).alias("similarity"),
    )
    best = verified.withColumn(
        "is_best", merit == F.min(merit).over(_diagonal_window(2))
    ).filter("is_best")
    return best.groupBy("document").agg(sort_array(collect_set(match)))


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``n_words`` and its ``matches``, ordered by their first word, then by template.

    A match has a ``label``, the index of its ``template``, its ``first_word`` from 0, its ``n_words`` and a
    ``similarity`` of one minus the share of edited words. A to Z count as lower case and ASCII punctuation as
    space. Every place of a word-for-word template is reported, also where places touch or overlap.

    A null text counts as empty and has no matches. Texts of any length are scanned whole. The id only spreads
    equal texts over tasks, so it may be null or repeated: every row stays and gets the matches of its own text.
    No rows give no rows. Other columns pass through, unless a result column has their name and replaces them.
    """
    text = sanitize_text(text_column)
    document = struct(col(id_column).alias("id"), xxhash64(text).alias("digest"))
    votes = _diagonal_votes(
        documents.select(document.alias("document"), text.alias("text")), templates, k
    )
    found = with_lookup(
        documents.withColumn("n_words", count_matches(text, WORD_PATTERN)),
        "matches",
        document,
        _verify_matches(votes, k),
    )
    return found.withColumn("matches", coalesce("matches", array()))
