"""DuckDB reference SQL for the queries over `plain_files`."""

from ironquarry.queries.shared_sql import lines, passes, words

_MEASURED = f"""
(SELECT *, {lines("content")} AS num_lines, {words("content")} AS num_tokens FROM plain_files)
"""

COUNT_LINES = f"SELECT file_id, num_lines FROM {_MEASURED}"

COUNT_TOKENS = f"SELECT file_id, num_tokens FROM {_MEASURED}"

COUNT_LINES_AND_TOKENS = f"SELECT file_id, num_lines, num_tokens FROM {_MEASURED}"

DROP_MISSING_CONTENT = "SELECT * FROM plain_files WHERE length(content) > 0"

FILTER_LINE_BOUNDS = f"""
SELECT file_id, language, num_lines FROM {_MEASURED} WHERE num_lines BETWEEN 10 AND 10000
"""

FILTER_TOKEN_LIMIT = f"""
SELECT file_id, language, num_tokens FROM {_MEASURED} WHERE num_tokens <= 128000
"""

QUALITY_GATE = f"""
SELECT file_id, language, content, num_tokens FROM {_MEASURED} WHERE {passes("content")}
"""

GATE_THRESHOLD_SWEEP = f"""
WITH limits AS (
    SELECT *, unnest([2000, 8000, 128000]) AS max_tokens
    FROM (SELECT *, unnest([1000, 10000]) AS max_lines
          FROM (SELECT unnest([1, 5, 10, 20]) AS min_lines))
)
SELECT min_lines, max_lines, max_tokens,
    count(file_id) AS files, coalesce(sum(num_tokens), 0)::BIGINT AS tokens
FROM limits LEFT JOIN {_MEASURED}
    ON num_lines BETWEEN min_lines AND max_lines AND num_tokens <= max_tokens
GROUP BY ALL
"""
