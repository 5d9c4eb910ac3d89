"""DuckDB reference SQL for the archive queries that do not decompress blobs."""

from ironquarry.functions.languages import ARCHIVE_EXTENSIONS
from ironquarry.queries.shared_sql import is_permissive_sql, quote_values

_COMMIT_DATE = (
    "replace(strftime(committer_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"
)
_NORMALIZED = r"coalesce(regexp_replace(lower(extension), '^\.+', ''), '')"

PROJECT_ARCHIVE_METADATA = f"""
SELECT blob_id, src_encoding, detected_licenses AS licenses, license_type,
    'https://github.com' AS host_url, repo_name, path AS file_path, language, extension,
    branch_name AS branch, revision_id, {_COMMIT_DATE} AS commit_date
FROM archive_meta
"""

SCAN_LANGUAGE_PARTITIONS = f"""
{PROJECT_ARCHIVE_METADATA} WHERE language IN ('COBOL', 'REXX', 'PL/I')
"""

FORMAT_COMMIT_DATE = (
    f"SELECT blob_id, revision_id, {_COMMIT_DATE} AS commit_date FROM archive_meta"
)

NORMALIZE_EXTENSION = f"""
SELECT extension, {_NORMALIZED} AS normalized_extension, count(*) AS files
FROM archive_meta GROUP BY ALL
"""

FILTER_LANGUAGE_EXTENSIONS = f"""
SELECT blob_id, repo_name, path, language, extension, {_NORMALIZED} AS normalized_extension
FROM archive_meta
WHERE CASE upper(language)
    WHEN 'COBOL' THEN normalized_extension IN ({quote_values(ARCHIVE_EXTENSIONS["COBOL"])})
    WHEN 'REXX' THEN normalized_extension IN ({quote_values(ARCHIVE_EXTENSIONS["REXX"])})
    WHEN 'RPGLE' THEN normalized_extension IN ({quote_values(ARCHIVE_EXTENSIONS["RPGLE"])})
    ELSE true END
"""

ARCHIVE_LICENSE_CHECK = f"""
WITH counted AS (
    SELECT language, license_type, coalesce(len(detected_licenses), 0) AS named,
        len(list_filter(detected_licenses, lambda item: {is_permissive_sql("item")})) AS permitted
    FROM archive_meta
)
SELECT language, license_type,
    CASE WHEN named = 0 THEN 'no_names' WHEN permitted = named THEN 'all_permissive'
        WHEN permitted = 0 THEN 'none_permissive' ELSE 'mixed' END AS verdict,
    count(*) AS files
FROM counted GROUP BY ALL
"""
