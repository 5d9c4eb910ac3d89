"""Independent DuckDB reference implementations of the queries that can be expressed in SQL."""

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_COPIES = f"""
WITH lowered AS (SELECT doc_id, translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}) AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM lowered
WINDOW copies AS (PARTITION BY text)
"""

URL_VERDICTS = f"""
WITH rules(domain, prefix, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(action, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(domain || prefix) DESC) = 1
"""
