"""DuckDB reference SQL for the expected results of the JSON Lines round trips."""

WRITE_JSONL = "SELECT * FROM published_corpus"

WRITE_JSONL_BY_LANGUAGE = """
SELECT * FROM published_corpus
WHERE language IN ('COBOL', 'REXX', 'RPGLE', 'JCL', 'PL/I', 'HLASM', 'BMS')
"""
