"""Lenient string parsers that return null for invalid input instead of failing.

Spark's built-in casts are both too permissive (``'2024'`` is a date) and too strict (``'on'`` is not a boolean), so
the accepted formats are defined here. Results are independent of ANSI mode and the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    trim,
    when,
)

# Accepted values, matched case-insensitively.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO = rf"\A{_YEAR}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY}Z?)?\z"
_ISO_WITH_OFFSET = rf"\A({_YEAR}-\d\d-\d\d[ T]{_TIME_OF_DAY})[+-]\d\d:\d\d\z"
_MONTH_FIRST = rf"\A(\d\d)/(\d\d)/({_YEAR})\z"
_NAMED_MONTH = rf"\A\d\d-[A-Za-z]{{3}}-{_YEAR}\z"


def lenient_timestamp(column: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]``, ``MM/DD/YYYY`` or ``DD-MON-YYYY`` as ``timestamp_ntz``.

    A trailing ``Z`` or UTC offset is accepted but ignored, because all warehouse timestamps are timezone-naive.
    """
    text = trim(column)
    month = find_in_set(lower(substring(text, 4, 3)), lit(",".join(MONTH_NAMES))).cast(
        "string"
    )
    iso_text = (
        when(text.rlike(_ISO), substring_index(text, "Z", 1))
        .when(text.rlike(_ISO_WITH_OFFSET), regexp_extract(text, _ISO_WITH_OFFSET, 1))
        .when(text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2"))
        .when(
            text.rlike(_NAMED_MONTH),
            concat_ws("-", substring(text, 8, 4), month, substring(text, 1, 2)),
        )
    )
    return iso_text.try_cast("timestamp_ntz")


def lenient_date(column: Column | str) -> Column:
    """Parse a date from any format that ``lenient_timestamp`` accepts."""
    return lenient_timestamp(column).cast("date")


def lenient_boolean(column: Column | str) -> Column:
    """Parse ``TRUE_STRINGS`` and ``FALSE_STRINGS`` values as booleans, ignoring case and surrounding spaces."""
    normalized = lower(trim(column))
    return when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )
