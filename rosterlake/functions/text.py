"""Column expressions for normalizing and comparing text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    regexp_substr,
    struct,
    trim,
    upper,
    when,
)

FINGERPRINT_FIELDS = ("_hash_high", "_hash_low")


def is_blank(column: Column | str) -> Column:
    """Check whether a value is null, empty or only spaces. Never returns null."""
    return coalesce(trim(column), lit("")) == ""


def empty_to_null(column: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(column, lit(""))


def folded(column: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces. Tabs and line breaks are preserved."""
    return lower(trim(column))


def composed(column: Column) -> Column:
    """Normalize to Unicode NFC. Uses a pandas UDF because Spark has no built-in, so apply it to distinct values."""
    return pandas_udf(lambda series: series.str.normalize("NFC"), "string")(column)


def lacks_at_sign(email: Column) -> Column:
    """Check whether an email is null or has no ``@``. Never returns null."""
    return email.isNull() | ~email.contains("@")


def anchor_pattern(pattern: str) -> str:
    """Anchor a Java regular expression at both ends. Unlike ``$``, this rejects a trailing line break."""
    return rf"\A(?:{pattern})\z"


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the columns as a struct of the two ``FINGERPRINT_FIELDS``.

    Spark's hash functions skip nulls, so a null indicator is also hashed for each column.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return struct(
        *(
            expr(f"xxhash64('{field}', {hash_args}) AS {field}")
            for field in FINGERPRINT_FIELDS
        )
    )


def _placeholder_to_null(identifier: Column) -> Column:
    return regexp_substr(identifier, lit(r"\A[^1-9]*+[1-9].*"))


def document_key(national_id: Column | str) -> Column:
    """Normalize a national ID to uppercase ASCII letters and digits. Placeholders (no digit 1-9) become null."""
    return _placeholder_to_null(upper(regexp_replace(national_id, "[^A-Za-z0-9]", "")))


def phone_key(phone: Column | str) -> Column:
    """Normalize a phone number to its ASCII digits. Placeholders (no digit 1-9) become null."""
    return _placeholder_to_null(regexp_replace(phone, "[^0-9]", ""))


def email_key(email: Column) -> Column:
    """Return the trimmed, lowercased email, or null if it has no ``@``."""
    return when(email.contains("@"), folded(email))
