"""URL parsing helpers for filters and site statistics."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, group)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host, from the first `://` to `/`, `?`, `#` or the end of the URL.

    Return '' if the URL is null or has no `://`.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the raw path, excluding the query string and fragment, or '' if there is no host."""
    return _extract_url_part(url, 2)


def extract_section(url: Column | str) -> Column:
    """Return the path's top-level directory, such as `/news/`, or '' if there is none."""
    return regexp_extract(extract_path(url), r"^/[^/]*/", 0)
