"""DuckDB SQL fragments shared by the `*_sql` modules."""

from collections.abc import Iterable

from ironquarry.schemas import RECORD_SCHEMA

_LINE_BREAK_CHARS = r"\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}"
_WHITESPACE_CHARS = (
    _LINE_BREAK_CHARS
    + r"\t\x1f \x{a0}\x{1680}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}"
)

RECORD_COLUMNS = ", ".join(RECORD_SCHEMA.names)


def quote_values(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def bind_license_keys(statement: str, keys: Iterable[str]) -> str:
    """Replace any `$permissive_licenses` placeholder in the statement with the quoted keys."""
    return statement.replace("$permissive_licenses", quote_values(keys))


def lines(text_expr: str) -> str:
    line_pattern = rf"[^{_LINE_BREAK_CHARS}]*(?:\r\n|[{_LINE_BREAK_CHARS}])|[^{_LINE_BREAK_CHARS}]+"
    return f"len(regexp_extract_all({text_expr}, '{line_pattern}'))"


def words(text_expr: str) -> str:
    return f"len(regexp_extract_all({text_expr}, '[^{_WHITESPACE_CHARS}]+'))"


def passes(text_expr: str) -> str:
    return f"coalesce({lines(text_expr)} BETWEEN 10 AND 10000 AND {words(text_expr)} <= 128000, false)"


def license_key(license_expr: str) -> str:
    return f"coalesce(lower(regexp_replace({license_expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')), '')"


def matched_by(key_expr: str) -> str:
    return f"""CASE WHEN {key_expr} = '' THEN 'absent'
        WHEN {key_expr} IN ($permissive_licenses) THEN 'key'
        WHEN regexp_matches({key_expr}, 'mit|apache') THEN 'substring'
        WHEN starts_with({key_expr}, 'bsd') THEN 'prefix' ELSE 'none' END"""


def is_permissive_sql(license_expr: str) -> str:
    return (
        f"({matched_by(license_key(license_expr))} IN ('key', 'substring', 'prefix'))"
    )


def license_type(license_expr: str) -> str:
    return f"CASE WHEN {is_permissive_sql(license_expr)} THEN 'permissive' ELSE 'no_license' END"


def license_list(license_expr: str) -> str:
    return (
        f"CASE WHEN {license_expr} <> '' THEN [{license_expr}] ELSE []::VARCHAR[] END"
    )
