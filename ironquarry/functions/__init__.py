"""Row-level column expressions that depend only on the current row."""
