"""DuckDB reference SQL for the corpus queries, run against views named after the datasets.

The statements are written independently of the Spark code, and the tests compare the results. If a statement covers
only a subset of a query's columns, its name reflects that.
"""

TEXT_MEASURES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS phrase
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(n_repeat_words, 0) > 30 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

URL_RULE_MATCHES = r"""
WITH rules (rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""

ARCHIVE_RECORD_TYPES = """
SELECT page_id, strlen(payload) AS payload_bytes,
       CASE WHEN page_id = newest THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(newest, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
      FROM pages)
"""

LINES_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, place, bare <> '' AND holders >= 5 AND 100 * holders > 2 * pages AS removed
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS holders FROM lines) AS counted
    JOIN sites ON sites.source IS NOT DISTINCT FROM counted.source
)
SELECT doc_id, source, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed_lines,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), overall AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q FROM kept
), own AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT lang, source, term, count(document) AS n
          FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL)
), gaps AS (
    SELECT lang, one.source, other.source AS item, sum(abs(one.p - other.p)) AS value
    FROM own one JOIN own other USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN gaps USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM own JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, good, toxic,
           concat(if(len(words) < 200, 'A', ''), if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts
), orders AS (
    WITH RECURSIVE prefixes (filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter FROM prefixes JOIN unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
        ON NOT contains(filter_order, letter)
    )
    SELECT filter_order, unnest(range(1, 6))::INT AS step FROM prefixes WHERE length(filter_order) = 5
), steps AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (arrives AND NOT here) AS kept, count(*) FILTER (arrives AND here) AS removed,
           count(*) FILTER (here AND NOT arrives) AS redundant, count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (arrives AND here AND good) AS good_lost,
           count(*) FILTER (arrives AND here AND toxic) AS toxic_lost
    FROM (SELECT *, filter_order[step] AS letter, contains(fails, letter) AS here,
                 translate(fails, left(filter_order, step - 1), '') = fails AS arrives
          FROM judged, orders)
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley, letter AS "filter"
FROM steps
"""
