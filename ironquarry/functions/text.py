"""Line and word counts for source text, supporting legacy line terminators and whitespace.

The line terminators are CRLF, U+000A to U+000D, U+001C to U+001E, U+2028, U+2029 and U+0085
(the EBCDIC newline).

Each regex uses a single built-in character class. Java evaluates a multi-range class one range at
a time for every character, which is many times slower on long texts, so the few characters missing
from the built-in classes are replaced before matching.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, regexp_count, replace

# Word delimiters: Unicode whitespace and the four ASCII separators.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _replace_each(text: Column, characters: str, replacement: str) -> Column:
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def count_lines(text: Column) -> Column:
    """Count lines, including blank ones. A trailing terminator adds no line, and '' has 0 lines."""
    # Match line terminators, except a trailing one or the CR of a CRLF.
    line_break_pattern = lit(r"\R(?!\z|(?<=\r)\n)")
    break_count = regexp_count(
        _replace_each(text, "\x1c\x1d\x1e", "\f"), line_break_pattern
    )
    return break_count + (text != "").cast("long")


def count_words(text: Column) -> Column:
    """Count whitespace-delimited words."""
    padded = concat(lit(" "), _replace_each(text, "\x1c\x1d\x1e\x1f", " "), lit(" "))
    delimiter_count = regexp_count(padded, lit(r"\p{IsWhite_Space}+"))
    return delimiter_count.cast("long") - 1


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_absent(text: Column) -> Column:
    """Return whether the text is null or empty."""
    return text.isNull() | (text == "")
