"""DuckDB reference SQL for the upload and publishing queries."""

from ironquarry.queries.repos_sql import INGEST_REPOS
from ironquarry.queries.shared_sql import (
    RECORD_COLUMNS,
    lines,
    is_permissive_sql,
    quote_values,
)
from ironquarry.schemas import RECORD_SCHEMA

_SQL_TYPES = {name: "VARCHAR" for name in RECORD_SCHEMA.names} | {
    "licenses": "VARCHAR[]",
    "num_tokens": "BIGINT",
}
_TEXT_KEYS = quote_values(
    f"$.{name}" for name, dtype in _SQL_TYPES.items() if dtype == "VARCHAR"
)
_RECORD_KEYS = quote_values(f"$.{name}" for name in RECORD_SCHEMA.names)
_STRUCTURE = ", ".join(f'"{name}": "{dtype}"' for name, dtype in _SQL_TYPES.items())

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for those separately.
# It rejects unpaired surrogates, so parse each line twice: with them escaped and with them removed.
_LINES = rf"""
WITH paired AS (
    SELECT *, regexp_replace(replace(line_text, '\\', '\u005c'),
        '\\u([dD][89abAB]\w\w)\\u([dD][c-fC-F]\w\w)', '\\\\\1\\\\\2', 'g') AS guarded,
        '\\u[dD]([89a-fA-F][[:xdigit:]]{{2}})' AS half,
        regexp_replace(guarded, half, '\\u005cud\1', 'g').replace('\\', '\u') AS spelled,
        regexp_replace(guarded, half, '', 'g').replace('\\', '\u') AS without_halves
    FROM upload_lines WHERE NOT regexp_full_match(line_text, '[ \t\r]*')
), parsed AS (
    SELECT *, CASE WHEN json_valid(spelled) AND regexp_matches(spelled, '^\s*\{{')
        AND NOT regexp_matches(
            regexp_replace(spelled, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[]}}]|(?i)nan|inf'
        ) THEN spelled::JSON END AS doc
    FROM paired
), findings AS (
    SELECT upload_id, file_name, line_no, count(*) = count(DISTINCT (parent, key)) AS is_object,
        bool_and(CASE WHEN type = 'NULL' THEN true
            WHEN fullkey IN ({_TEXT_KEYS}) OR path = '$.licenses' THEN type = 'VARCHAR'
            WHEN fullkey = '$.licenses' THEN type = 'ARRAY'
            WHEN fullkey = '$.num_tokens'
                THEN type LIKE '%BIGINT' AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL
            ELSE true END) AS fits
    FROM parsed, LATERAL json_tree(doc) GROUP BY ALL
), checked AS (
    SELECT *, CASE WHEN is_object IS NOT true THEN 'not_object'
        WHEN fits AND json_extract(doc, [{_RECORD_KEYS}])
            = json_extract(without_halves, [{_RECORD_KEYS}]) THEN 'ok'
        ELSE 'wrong_type' END AS status
    FROM parsed LEFT JOIN findings USING (upload_id, file_name, line_no)
), records AS (
    SELECT upload_id, file_name, line_no, status,
        unnest(json_transform(CASE WHEN status = 'ok' THEN doc END, '{{{_STRUCTURE}}}'))
    FROM checked
), verdicts AS (
    SELECT upload_id,
        CASE WHEN bool_or(NOT ends_with(file_name, '.jsonl')) THEN 'bad_suffix'
            WHEN bool_or(status <> 'ok') THEN 'bad_line' ELSE 'accepted' END AS verdict,
        count(DISTINCT file_name) AS files,
        count(*) FILTER (status = 'ok') AS good_lines, count(*) FILTER (status <> 'ok') AS bad_lines
    FROM upload_lines LEFT JOIN records USING (upload_id, file_name, line_no) GROUP BY upload_id
), accepted AS (
    FROM records WHERE upload_id IN (SELECT upload_id FROM verdicts WHERE verdict = 'accepted')
)
"""

READ_JSONL = f"{_LINES} SELECT * FROM records"

VALIDATE_UPLOADS = f"{_LINES} SELECT * FROM verdicts"

REJECTED_UPLOAD_LINES = f"""{_LINES}
SELECT upload_id, file_name, line_no, line_text,
    CASE WHEN ends_with(file_name, '.jsonl') THEN status ELSE 'bad_suffix' END AS reason
FROM checked WHERE reason <> 'ok'
"""

INFER_UPLOAD_SCHEMA = f"""{_LINES}
SELECT upload_id, key AS field_name,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float' WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer' ELSE lower(type) END AS json_type,
    count(*) AS occurrences, key IN ({quote_values(RECORD_SCHEMA.names)}) AS declared
FROM checked, LATERAL json_each(doc) WHERE is_object GROUP BY ALL
"""

READ_PUBLISHED = "SELECT * FROM published_corpus"

WRITE_PUBLISHED = f"{_LINES} SELECT {RECORD_COLUMNS} FROM accepted"

PUBLISH_CORPUS = f"{WRITE_PUBLISHED} UNION ALL {READ_PUBLISHED}"

MERGE_WITH_EXISTING = PUBLISH_CORPUS

RELEASE_TO_CATALOG = f"{READ_PUBLISHED} UNION ALL FROM ({INGEST_REPOS})"

PUBLISH_NEW_ONLY = f"""{_LINES}
{READ_PUBLISHED} UNION ALL (SELECT {RECORD_COLUMNS} FROM accepted EXCEPT {READ_PUBLISHED})
"""

UPSERT_PUBLISHED = f"""{_LINES}, newest AS (
    SELECT DISTINCT {RECORD_COLUMNS} FROM accepted
    WHERE repo_name IS NOT NULL AND file_path IS NOT NULL
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY source, repo_name, file_path)
)
SELECT * FROM newest
UNION ALL
SELECT stored.* FROM published_corpus AS stored ANTI JOIN newest
    ON stored.source IS NOT DISTINCT FROM newest.source
    AND stored.repo_name = newest.repo_name AND stored.file_path = newest.file_path
"""

COMPACT_PUBLISHED = "SELECT DISTINCT * FROM published_corpus"

_VIOLATIONS = {
    "no_content": "coalesce(content, '') = ''",
    "line_bounds": f"content <> '' AND {lines('content')} NOT BETWEEN 10 AND 10000",
    "token_range": "coalesce(num_tokens, -1) NOT BETWEEN 0 AND 128000",
    "provenance": "('' IN (repo_name, file_path, language, host_url)) IS NOT false",
    "source": "coalesce(source, '') NOT IN ('stack', 'bigquery')",
    "license_type": "coalesce(license_type, '') NOT IN ('permissive', 'no_license')",
    "licenses": "licenses IS NULL OR len([n FOR n IN licenses IF n <> '']) < len(licenses)",
    "commit_date": r"""(commit_date = '' OR (
        regexp_full_match(commit_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?')
        AND year(try_strptime(commit_date[:19], '%Y-%m-%dT%H:%M:%S')) > 0)) IS NOT true""",
}

VALIDATE_PUBLISHED = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations FROM published_corpus WHERE {predicate}"
    for name, predicate in _VIOLATIONS.items()
)

CORPUS_COMPOSITION = """
SELECT grouping(source, language, license_type)::INTEGER AS rolled_up,
    source, language, license_type, count(*) AS records, count(DISTINCT repo_name) AS repos,
    coalesce(sum(num_tokens), 0)::BIGINT AS tokens,
    tokens / nullif((SELECT sum(num_tokens) FROM published_corpus), 0) AS token_share
FROM published_corpus GROUP BY CUBE (source, language, license_type) HAVING count(*) > 0
"""

ATTRIBUTION_MANIFEST = """
SELECT host_url, repo_name, count(*) AS records, count(DISTINCT file_path) AS files,
    list_sort(list_distinct([item FOR item IN flatten(list(licenses)) IF item <> ''])) AS licenses,
    list_sort(list_distinct(list(language))) AS languages
FROM published_corpus GROUP BY host_url, repo_name
"""

RELABEL_PUBLISHED = f"""
SELECT * REPLACE (
    CASE WHEN source IS DISTINCT FROM 'bigquery' THEN license_type
        WHEN list_bool_and([{is_permissive_sql("name")} FOR name IN licenses]) THEN 'permissive'
        ELSE 'no_license' END AS license_type
) FROM published_corpus
"""
