"""DuckDB reference SQL for the repository table queries."""

from ironquarry.functions.languages import (
    REPO_EXTENSIONS,
    SELECTED_EXTENSIONS,
    UNSELECTED_EXTENSIONS,
)
from ironquarry.queries.shared_sql import (
    license_key,
    license_list,
    license_type,
    lines,
    matched_by,
    passes,
    is_permissive_sql,
    quote_values,
    words,
)

_STAGES = rf"""
WITH listed AS (
    SELECT *,
        coalesce(lower(regexp_extract(path, '\.([^.]*)$', 1)), '') AS extension,
        CASE WHEN extension IN ({quote_values(REPO_EXTENSIONS["JCL"])}) THEN 'JCL'
            WHEN extension IN ({quote_values(REPO_EXTENSIONS["PL/I"])}) THEN 'PL/I'
            WHEN extension IN ({quote_values(REPO_EXTENSIONS["HLASM"])}, 'asm') THEN 'HLASM'
            WHEN extension IN ({quote_values(REPO_EXTENSIONS["BMS"])}) THEN 'BMS'
            ELSE 'UNKNOWN' END AS language,
        extension IN ({quote_values(SELECTED_EXTENSIONS)}) AS known_extension,
        coalesce(regexp_matches(path, '\.({"|".join(SELECTED_EXTENSIONS)})$'), false)
            AS suffix_match
    FROM repo_files
), chosen AS (
    SELECT * FROM listed
    WINDOW best_first AS (PARTITION BY id ORDER BY path DESC NULLS LAST, repo_name NULLS LAST)
    QUALIFY row_number() OVER best_first = 1
), unwrapped AS (
    SELECT *, regexp_replace(content, '[^A-Za-z0-9+/=]', '', 'g') AS symbols FROM repo_contents
), unpacked AS (
    SELECT *,
        CASE WHEN strlen(content) = length(content) AND length(symbols) % 4 = 0
            AND regexp_full_match(symbols, '[^=]*==?|[^=]*') THEN from_base64(symbols) END AS bytes
    FROM unwrapped
), decoded AS (
    SELECT id, content, "binary", size, bytes,
        coalesce(NOT "binary" AND size < 2000000, false) AS eligible,
        try(decode(bytes)) AS utf8,
        CASE WHEN length(utf8) = octet_length(bytes) THEN utf8 ELSE array_to_string(
            [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(bytes), '..')], ''
        ) END AS latin1
    FROM unpacked
), assessed AS (
    SELECT *, {words("latin1")} AS num_tokens, {passes("latin1")} AS passes FROM decoded
), candidates AS (
    SELECT chosen.*, assessed.* EXCLUDE (id), license,
        repo_licenses.repo_name IS NOT NULL AS declared
    FROM chosen JOIN assessed USING (id) LEFT JOIN repo_licenses USING (repo_name)
    WHERE suffix_match AND eligible
)
"""

_PROFILES = {
    "repo_files": ("id", "repo_name", "path"),
    "repo_contents": ("id", "content", "binary", "size"),
    "repo_licenses": ("repo_name", "license"),
}

SCAN_REPO_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS num_rows, '{column}' AS column_name,
        count(*) - count("{column}") AS num_nulls FROM {table}"""
    for table, columns in _PROFILES.items()
    for column in columns
)

DEDUP_BY_CONTENT_ID = f"{_STAGES} SELECT id, repo_name, path FROM chosen"

FILTER_PATH_SUFFIX = (
    f"{_STAGES} SELECT id, repo_name, path FROM listed WHERE suffix_match"
)

EXTRACT_EXTENSION = (
    f"{_STAGES} SELECT extension, count(*) AS files FROM listed GROUP BY ALL"
)

FILTER_KNOWN_EXTENSIONS = f"""{_STAGES}
SELECT id, repo_name, path, extension, language FROM listed WHERE known_extension
"""

INFER_LANGUAGE = f"""{_STAGES}
SELECT DISTINCT path, extension, language, known_extension, suffix_match FROM listed
"""

DROP_BINARY_FILES = 'SELECT id, size FROM repo_contents WHERE "binary" = false'

FILTER_FILE_SIZE = "SELECT id, size FROM repo_contents WHERE size < 2000000"

JOIN_FILE_CONTENTS = f"""{_STAGES}
SELECT id, repo_name, path, content FROM chosen JOIN decoded USING (id) WHERE eligible
"""

JOIN_REPO_LICENSES = f"""{_STAGES}
SELECT id, repo_name, path, license FROM chosen LEFT JOIN repo_licenses USING (repo_name)
"""

SELECT_REPO_CANDIDATES = (
    f"{_STAGES} SELECT id, repo_name, path, content, license FROM candidates"
)

DECODE_BASE64_CONTENT = f"""{_STAGES}
SELECT id, latin1 AS content FROM decoded WHERE bytes IS NOT NULL
"""

NORMALIZE_REPO_ROWS = f"""{_STAGES}
SELECT latin1 AS content, repo_name, path AS file_path, language, extension,
    {license_type("license")} AS license_type, {license_list("license")} AS licenses,
    'https://github.com' AS host_url, 'bigquery' AS source, num_tokens,
    '' AS revision_id, '' AS commit_date, '' AS branch
FROM candidates WHERE bytes IS NOT NULL
"""

INGEST_REPOS = f"{NORMALIZE_REPO_ROWS} AND passes"

WRAP_LICENSE_ARRAY = (
    f"SELECT *, {license_list('license')} AS licenses FROM repo_licenses"
)

CLASSIFY_LICENSE = f"""
SELECT *, {license_type("license")} AS license_type, {license_list("license")} AS licenses
FROM repo_licenses
"""

REPO_INGEST_STATS = f"""{_STAGES}
SELECT count(*) AS candidates,
    count(*) FILTER (bytes IS NULL) AS undecodable,
    count(*) FILTER (bytes IS NOT NULL AND NOT passes) AS failed_gate,
    count(*) FILTER (NOT passes) AS skipped,
    count(*) FILTER (passes) AS kept
FROM candidates
"""

REPO_FILTER_FUNNEL = f"""{_STAGES}, stored AS (FROM chosen JOIN assessed USING (id))
SELECT 1 AS stage_no, 'listed' AS stage, count(*) AS remaining FROM listed
UNION ALL SELECT 2, 'deduplicated', count(*) FROM chosen
UNION ALL SELECT 3, 'has_contents', count(*) FROM stored
UNION ALL SELECT 4, 'not_binary', count(*) FROM stored WHERE NOT "binary"
UNION ALL SELECT 5, 'suffix', count(*) FROM stored WHERE NOT "binary" AND suffix_match
UNION ALL SELECT 6, 'size', count(*) FROM stored WHERE eligible AND suffix_match
UNION ALL SELECT 7, 'decoded', count(bytes) FROM stored WHERE eligible AND suffix_match
UNION ALL SELECT 8, 'gated', count(*) FROM stored WHERE eligible AND suffix_match AND passes
UNION ALL SELECT 9, 'licensed', count(*) FROM candidates WHERE passes
"""

DEDUP_LOST_CONTENTS = f"""{_STAGES}
SELECT id, chosen.path AS chosen_path, loser.repo_name, loser.path, num_tokens
FROM chosen JOIN listed AS loser USING (id) JOIN assessed USING (id)
WHERE NOT chosen.suffix_match AND loser.suffix_match AND eligible AND passes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loser.path DESC, loser.repo_name NULLS LAST) = 1
"""

MISSED_SUFFIX_YIELD = f"""{_STAGES}
SELECT extension, count(*) AS files, count(*) FILTER (eligible AND passes) AS usable,
    coalesce(sum(num_tokens) FILTER (eligible AND passes), 0)::BIGINT AS tokens
FROM chosen LEFT JOIN assessed USING (id)
WHERE id IS NOT NULL AND NOT suffix_match
    AND (known_extension OR extension IN ({quote_values(UNSELECTED_EXTENSIONS)}))
GROUP BY ALL
"""

LATIN1_MISREAD_AUDIT = f"""{_STAGES}
SELECT id, {lines("latin1")} AS latin1_lines, {words("latin1")} AS latin1_tokens,
    {lines("utf8")} AS utf8_lines, {words("utf8")} AS utf8_tokens,
    {passes("latin1")} <> {passes("utf8")} AS gate_differs
FROM decoded WHERE NOT "binary" AND utf8 <> latin1
"""

CHECK_REPO_TABLES = f"""{_STAGES}
SELECT 'null_field' AS check_name, count(*) - count(id || repo_name || path) AS violations
FROM repo_files
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (id, repo_name, path)) FROM repo_files
UNION ALL SELECT 'id_without_contents', count(DISTINCT id)
FROM repo_files ANTI JOIN repo_contents USING (id)
UNION ALL SELECT 'contents_without_file', count(*)
FROM repo_contents ANTI JOIN repo_files USING (id)
UNION ALL SELECT 'wrong_size', count(*) FROM unpacked WHERE size <> octet_length(bytes)
UNION ALL SELECT 'repo_without_license', count(DISTINCT repo_name)
FROM repo_files ANTI JOIN repo_licenses USING (repo_name)
UNION ALL SELECT 'license_without_repo', count(DISTINCT repo_name)
FROM repo_licenses ANTI JOIN repo_files USING (repo_name)
UNION ALL SELECT 'several_license_rows', count(*)
FROM (SELECT repo_name FROM repo_licenses GROUP BY ALL HAVING count(*) > 1)
"""

MOST_COPIED_CONTENTS = """
WITH counted AS (
    SELECT id, count(*) AS copies, count(DISTINCT repo_name) AS repos, count(DISTINCT path) AS paths
    FROM repo_files WHERE id IS NOT NULL GROUP BY id
)
SELECT (row_number() OVER (ORDER BY copies DESC, id))::INTEGER AS place, counted.*, size
FROM counted LEFT JOIN repo_contents USING (id)
QUALIFY place <= 100
"""

LICENSE_RULE_AUDIT = f"""{_STAGES}, names AS (
    SELECT {license_key("license")} AS license_key, count(DISTINCT repo_name) AS repos
    FROM repo_licenses GROUP BY ALL
), used AS (
    SELECT {license_key("license")} AS license_key, count(*) AS records
    FROM candidates WHERE passes AND declared GROUP BY ALL
)
SELECT license_key, {matched_by("license_key")} AS matched_by, repos,
    coalesce(records, 0) AS records
FROM names LEFT JOIN used USING (license_key)
"""

LICENSE_CONFLICTS = f"""{_STAGES}, permitted AS (
    SELECT repo_name FROM repo_licenses WHERE {is_permissive_sql("license")}
), holders AS (
    SELECT DISTINCT id, repo_name, repo_name IN (FROM permitted) AS is_permissive
    FROM repo_files WHERE repo_name IS NOT NULL AND id IN (SELECT id FROM candidates)
), counted AS (
    SELECT id, count(*) FILTER (is_permissive) AS permissive_repos,
        count(*) FILTER (NOT is_permissive) AS other_repos
    FROM holders GROUP BY id
)
SELECT id, repo_name AS chosen_repo,
    coalesce(repo_name IN (FROM permitted), false) AS chosen_permissive,
    permissive_repos, other_repos
FROM counted JOIN chosen USING (id) WHERE permissive_repos > 0 AND other_repos > 0
"""

MERGE_LICENSE_ROWS = f"""{_STAGES}
SELECT id, repo_name, path AS file_path, num_tokens,
    list_sort(list_distinct(list(nullif(license, '')))) AS licenses, count(*) AS records,
    count(*) FILTER ({is_permissive_sql("license")}) AS permissive_records,
    num_tokens * (count(*) - 1) AS surplus_tokens
FROM candidates WHERE passes GROUP BY id, repo_name, path, num_tokens
"""

REPO_REJECTS = f"""{_STAGES}
SELECT id, repo_name, path, license,
    CASE WHEN content IS NULL THEN 'no_content' WHEN bytes IS NULL THEN 'undecodable'
        WHEN latin1 = '' THEN 'empty' WHEN {lines("latin1")} < 10 THEN 'too_few_lines'
        WHEN {lines("latin1")} > 10000 THEN 'too_many_lines' ELSE 'too_many_tokens' END AS reason
FROM candidates WHERE NOT passes
"""
