"""Mappings between mainframe languages and file extensions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    ltrim,
    substring_index,
    upper,
    when,
)

# Allowed archive file extensions by language. Unlisted languages accept any extension.
ARCHIVE_EXTENSIONS = {
    "COBOL": ("cbl", "cob", "cobol", "cpy", "ccp", "wks", "pco"),
    "REXX": ("rexx", "rex", "rx", "rxj", "pprx", "orx", "rexg", "exec"),
    "RPGLE": ("rpgle", "sqlrpgle", "rpg", "dds"),
}

# Extensions used to select files from the repository tables, keyed by the inferred language.
REPO_EXTENSIONS = {
    "JCL": ("jcl", "job", "proc", "prc", "cntl"),
    "PL/I": ("pli", "pl1", "plinc"),
    "HLASM": ("hla", "hlasm", "assemble"),
    "BMS": ("bms", "bmc"),
}

# Other mainframe extensions that are not used to select repository files.
UNSELECTED_EXTENSIONS = ("plc", "asm", "mac", "mlc", "cpy", "map")

DEFAULT_LANGUAGES = tuple(ARCHIVE_EXTENSIONS)
SELECTED_EXTENSIONS = tuple(
    ext for extensions in REPO_EXTENSIONS.values() for ext in extensions
)

Languages = str | Iterable[str] | None
Extensions = Mapping[str, Sequence[str]]


def normalize_languages(languages: Languages) -> list[str]:
    """Return a deduplicated language list. None selects the defaults; a string is one language."""
    if languages is None:
        return list(DEFAULT_LANGUAGES)
    return [languages] if isinstance(languages, str) else list(dict.fromkeys(languages))


def extract_extension(path: Column) -> Column:
    """Return the lowercased text after the last dot in the full path, or '' for null or no dot."""
    return when(path.contains("."), lower(substring_index(path, ".", -1))).otherwise("")


def normalize_extension(extension: Column) -> Column:
    """Lowercase the extension and strip leading dots. Returns '' for null."""
    return coalesce(ltrim(lower(extension), lit(".")), lit(""))


def _is_one_of(extension: Column, extensions: Sequence[str]) -> Column:
    return extension.isin([ext.lower() for ext in extensions])


def infer_language(
    extension: Column, extension_map: Extensions = REPO_EXTENSIONS
) -> Column:
    """Infer a repository file's language from its normalized extension, defaulting to UNKNOWN."""
    matches = (
        when(_is_one_of(extension, extensions), language)
        for language, extensions in extension_map.items()
    )
    return coalesce(*matches, when(extension == "asm", "HLASM"), lit("UNKNOWN"))


def extension_matches_language(
    language: Column, extension: Column, extension_map: Extensions = ARCHIVE_EXTENSIONS
) -> Column:
    """Check whether an archive file's extension is allowed for its language, ignoring case."""
    language, extension = upper(language), normalize_extension(extension)
    checks = [
        when(language == language_name.upper(), _is_one_of(extension, extensions))
        for language_name, extensions in extension_map.items()
    ]
    return coalesce(*checks, lit(True))


def is_known_extension(extension: Column) -> Column:
    """Check whether a normalized extension is used to select repository files."""
    return extension.isin(*SELECTED_EXTENSIONS)


def has_selected_suffix(
    path: Column, extension_map: Extensions = REPO_EXTENSIONS
) -> Column:
    """Check whether the path ends with a selected extension (case-sensitive). Never null."""
    suffix_checks = (
        path.endswith(f".{ext}")
        for extensions in extension_map.values()
        for ext in extensions
    )
    return path.isNotNull() & reduce(or_, suffix_checks, lit(False))
