"""Column expressions for code mappings, ordered rules and nullable booleans."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first rule whose condition is true, or ``default``. Null conditions do not match."""
    return coalesce(
        *(when(condition, value) for condition, value in rules), lit(default)
    )


def map_codes(column: Column, codes: Mapping[str, int], default: int | None) -> Column:
    """Map strings to codes by exact match in a small lookup. Null and unmapped values return ``default``."""
    return first_match(
        ((column == text, code) for text, code in codes.items()), default
    )


def is_true(flag: Column) -> Column:
    """Check whether a nullable boolean is true, treating null as false."""
    return flag.eqNullSafe(True)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
