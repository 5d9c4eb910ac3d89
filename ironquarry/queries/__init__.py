"""Predefined queries: each takes a session and a directory of input tables and returns a DataFrame.

They run the operators, jobs and reports with standard settings. Jobs that write use scratch space,
with a copy of the published dataset if needed, and return what they wrote. Any query is therefore
safe to use as a dry run against production tables.

The `*_sql` modules provide independent reference implementations in DuckDB SQL where possible.
"""
