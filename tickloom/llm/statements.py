"""Reference implementations of the queries in DuckDB SQL, used by tests and not meant to scale."""

from tickloom.llm.stop_words import STOP_WORDS

#: Reference SQL for `quality_rule_verdicts`.
QUALITY_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS t(step) GROUP BY 1
), stops AS (
    SELECT doc_id, count(*) AS n_stop_words FROM placed
    WHERE word IN (SELECT unnest([form, upper(form[1]) || form[2:]])
                   FROM unnest({sorted(STOP_WORDS)}) AS t(form))
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(',',
            if(n_words < 50, 'too_short', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
            if(word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'word_length', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(50 * coalesce(n_stop_words, 0) < n_words, 'few_stop_words', NULL),
            if(length(array_to_string(list_distinct(lines), ''))
                < 0.7 * length(array_to_string(lines, '')), 'repeated_lines', NULL),
            if(len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦▪]\s')])
                > 0.9 * len(lines), 'bullet_lines', NULL),
            if(len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')])
                > 0.3 * len(lines), 'ellipsis_lines', NULL)
        ) AS failed_rules
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM judged
"""

#: Reference SQL for the host, path and matching rule in `url_verdicts`, plus that rule's verdict.
URL_RULES_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

#: Reference SQL for `benchmark_overlap`.
BENCHMARK_HITS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, least(len(words), 10) AS own_width, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT is_item, id, place, width, array_to_string(run[1:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT own_width AS width FROM placed WHERE is_item)
    WHERE len(run) >= width AND (NOT is_item OR width = own_width)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""
