"""DuckDB reference implementations of some of the `queries`, limited to the columns that SQL can express."""

_TOKENIZE_SQL = r"""
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
"""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
addresses AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BASE_LICENSE_PHRASES_SQL = f"""
WITH texts AS ({_TOKENIZE_SQL} FROM documents),
phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS start
    FROM texts JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

CONTAMINATION_REPORT_SQL = f"""
WITH texts AS ({_TOKENIZE_SQL} FROM documents),
items AS (SELECT *, least(len(words), 10) AS width FROM ({_TOKENIZE_SQL} FROM benchmark) WHERE len(words) > 0),
windows AS (
    SELECT item_id::VARCHAR AS item,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM items
),
runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + width)) AS word_no FROM runs JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
