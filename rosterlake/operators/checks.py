"""Declarative data quality checks. Each check can list its failures, and a suite of any size is counted in one scan."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from rosterlake.functions.text import anchor_pattern

log = logging.getLogger(__name__)

PASS, WARN, ERROR = "pass", "warn", "error"


class FailureUnit(Enum):
    """The unit in which a check's failures are counted."""

    ROWS = "a violating row"
    VALUES = "a distinct violating value"
    REPEATED_VALUES = "a value that occurs more than once"


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. A row fails only if ``violation`` is true, so a null result passes."""

    kind: str
    column: str
    violation: Column
    counts: FailureUnit = FailureUnit.ROWS
    severity: str = ERROR
    scope: Column = field(default_factory=lambda: lit(True))

    def as_warning(self) -> Check:
        """Return a copy with warning severity, whose failures are reported but never fail a run."""
        return replace(self, severity=WARN)

    def only_where(self, condition: Column) -> Check:
        """Return a copy scoped to the rows that match ``condition``."""
        return replace(self, scope=condition)

    def status(self, failure_count: int) -> str:
        """Return ``pass`` if there are no failures, otherwise the check's severity."""
        return self.severity if failure_count else PASS

    @property
    def fails(self) -> Column:
        """A predicate that is true for in-scope rows that violate the check."""
        return self.scope & self.violation

    @property
    def min_records(self) -> int:
        """The minimum number of occurrences for a violating value to count as a failure."""
        return 2 if self.counts is FailureUnit.REPEATED_VALUES else 1


def not_null(column: str) -> Check:
    """Build a check that counts one failure per null."""
    return Check("not_null", column, col(column).isNull())


def unique(column: str) -> Check:
    """Build a check that counts one failure per distinct non-null value with duplicates."""
    return Check("unique", column, col(column).isNotNull(), FailureUnit.REPEATED_VALUES)


def accepted_values(column: str, values: Sequence, expr: Column | None = None) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``values``.

    Pass ``expr`` to convert the column to the type of ``values``.
    """
    expr = col(column) if expr is None else expr
    allowed = [value for value in values if value is not None]
    return Check(
        "accepted_values",
        column,
        expr.isNotNull() & ~expr.isin(allowed),
        FailureUnit.VALUES,
    )


def accepted_range(
    column: str,
    low: int | None = None,
    high: int | None = None,
    expr: Column | None = None,
) -> Check:
    """Build a check that counts one failure per row outside the inclusive bounds.

    Pass ``expr`` to parse the number from a string column.
    """
    expr = col(column) if expr is None else expr
    return Check("accepted_range", column, (expr < lit(low)) | (expr > lit(high)))


def match_regex(column: str, pattern: str) -> Check:
    """Build a check that counts one failure per row whose string value does not fully match a Java regex."""
    return Check(
        "match_regex",
        column,
        ~col(column).cast("string").rlike(anchor_pattern(pattern)),
    )


def get_failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the rows that fail a row-level check."""
    return df.filter(check.fails)


def _find_violations(df: DataFrame, checks: Mapping[int | str, Check]) -> DataFrame:
    violations = (
        when(
            check.fails,
            struct(
                lit(name).alias("check"),
                (lit(None) if check.counts is FailureUnit.ROWS else col(check.column))
                .cast("string")
                .alias("value"),
                lit(check.min_records).alias("min_records"),
            ),
        )
        for name, check in checks.items()
    )
    return df.select(inline(array(*violations))).filter(col("check").isNotNull())


def get_failing_values(
    *suites: tuple[DataFrame, Mapping[int | str, Check]]
) -> DataFrame:
    """Run named checks on their tables, with one scan per table and a single shuffle overall.

    Returns ``check``, the failing ``value`` as a string, and its ``n_records``. A failing row-level check produces
    one row with a null value.
    """
    return (
        reduce(DataFrame.union, (_find_violations(df, checks) for df, checks in suites))
        .groupBy("check", "value", "min_records")
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") >= col("min_records"))
        .drop("min_records")
    )


def count_failures[Name: (int, str)](
    *suites: tuple[DataFrame, Mapping[Name, Check]]
) -> Counter[Name]:
    """Count each check's failures in its own ``FailureUnit``."""
    failure_count = when(col("value").isNull(), col("n_records")).otherwise(1)
    return Counter(
        dict(
            get_failing_values(*suites)
            .groupBy("check")
            .agg(F.sum(failure_count))
            .collect()
        )
    )


def count_checked_rows[Name](
    df: DataFrame, checks: Mapping[Name, Check]
) -> dict[Name, int]:
    """Count the rows in scope for each check, reading only the columns that the scopes reference."""
    return dict(
        zip(
            checks,
            df.agg(*(count_if(check.scope) for check in checks.values())).first(),
            strict=True,
        )
    )


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys in ``child`` that are missing from ``parent``, with row counts as ``n_records``."""
    key_counts = (
        child.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_records"))
    )
    return key_counts.join(parent.select(key).distinct(), key, "left_anti")


@dataclass(frozen=True)
class CheckReport:
    """The results of a check suite: its persisted report and the status of each check by name."""

    rows: DataFrame
    statuses: Mapping[str, str]

    @property
    def errors(self) -> list[str]:
        """The names of failed checks with error severity."""
        return [name for name, status in self.statuses.items() if status == ERROR]

    @property
    def warnings(self) -> list[str]:
        """The names of failed checks with warning severity."""
        return [name for name, status in self.statuses.items() if status == WARN]

    @property
    def passed(self) -> bool:
        """Whether the suite has no errors. Warnings do not fail a suite."""
        return not self.errors

    @property
    def verdict(self) -> str:
        """A one-line summary for logs and notifications."""
        errors, warnings = (
            ", ".join(names) or "none" for names in (self.errors, self.warnings)
        )
        return f"{'passed' if self.passed else 'failed'}; errors: {errors}; warnings: {warnings}"

    def deliver(self, listener: VerdictListener | None) -> DataFrame:
        """Log the verdict, notify the listener if given, and return the report rows even if the suite failed."""
        log.info("checks %s", self.verdict)
        if listener:
            listener(self)
        return self.rows


type VerdictListener = Callable[[CheckReport], object]
