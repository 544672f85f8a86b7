"""Split CSV text into records and validate them.

Spark's CSV reader silently repairs bad quoting, which would load a truncated record as a shorter value. These
checks detect malformed records before parsing. The regexes use possessive quantifiers, so they run in linear
time and do not grow the stack, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from rosterlake.functions.rules import first_match

# Spark CSV options for extract files: quotes are escaped by doubling; backslashes and surrounding spaces are preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",]*+)'
_LENIENT_FIELD = rf'(?:{_OPEN_FIELD}"|(?!"))[^,\n]*+'


def split_records(text: Column) -> Column:
    """Split a file's contents into an array of records, keeping line terminators.

    A quote only opens a quoted field at the start of a field, so a stray quote corrupts only its own record. An
    unterminated quoted field consumes the rest of the file.
    """
    record_pattern = (
        rf"(?!\z)(?:{_LENIENT_FIELD},)*+(?:{_LENIENT_FIELD}|{_OPEN_FIELD})\n?"
    )
    return regexp_extract_all(text, lit(record_pattern), 0)


def field_count(record: Column) -> Column:
    """Return the number of fields in a record, or null if any field has malformed quoting."""

    def count_fields(unquoted: Column) -> Column:
        return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1

    is_well_formed = record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    outside_quotes = regexp_replace(record, r'"[^"]*+"', "")
    return when(~record.contains('"'), count_fields(record)).when(
        is_well_formed, count_fields(outside_quotes)
    )


def reject_reason(actual_count: Column, expected_count: int) -> Column:
    """Return a record's rejection reason given its ``field_count``, or null if the record is valid."""
    return first_match(
        [
            (actual_count.isNull(), "bad_quoting"),
            (actual_count < expected_count, "too_few_fields"),
            (actual_count > expected_count, "too_many_fields"),
        ]
    )


def ends_inside_quotes(line: Column, *, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, using the same rules as ``split_records``."""
    text = concat(lit('"'), line) if starts_inside else line
    return when(
        line.contains('"'), text.rlike(rf"\A(?:{_LENIENT_FIELD},)*+{_OPEN_FIELD}\z")
    ).otherwise(starts_inside)
