"""ISO 8601 formatting and validation for the commit timestamps stored in records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    rpad,
    substring,
    substring_index,
    when,
)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?\z"
)


def format_commit_date(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as YYYY-MM-DDTHH:MM:SS, with six-digit microseconds if nonzero.

    Uses a cast because `date_format` applies the session time zone and would shift timestamps
    that fall in a daylight saving gap.
    """
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    seconds = substring_index(text, ".", 1)
    fraction = substring_index(text, ".", -1)
    with_micros = concat(seconds, lit("."), rpad(fraction, 6, "0"))
    return when(text.contains("."), with_micros).otherwise(text)


def is_commit_date(text: Column) -> Column:
    """Check whether the text is a valid timestamp in `format_commit_date` format. Never null."""
    is_valid_date = substring(text, 1, 10).try_cast("date").isNotNull()
    return is_valid_date & text.rlike(_ISO_TIMESTAMP_PATTERN)
