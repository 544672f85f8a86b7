"""Metadata-driven data quality checks, defined in a rule table instead of in code."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NumericType

from rosterlake.functions.text import anchor_pattern
from rosterlake.operators import checks
from rosterlake.operators.checks import Check

INVALID = "invalid"

# Each rule adds expressions to the query plan, so large rule tables are run in batches of this size.
RULES_PER_QUERY = 200


class Rule(NamedTuple):
    """A check on one column of the table ``model``, scoped to rows whose ``where_column`` equals ``where_value``."""

    model: str
    rule_id: int | None
    column_name: str
    rule_kind: str
    accepted: Sequence[str] | None = None
    min_value: int | None = None
    max_value: int | None = None
    pattern: str | None = None
    where_column: str | None = None
    where_value: str | None = None
    severity: str | None = None


class RuleResult(NamedTuple):
    """The result of evaluating a rule. A rule that cannot be run has status ``invalid`` and no counts."""

    model: str
    rule_id: int | None
    column_name: str
    rule_kind: str
    severity: str
    rows_checked: int | None
    failures: int | None
    status: str

    @property
    def name(self) -> str:
        """The rule's display name in a report verdict."""
        return (
            f"{self.rule_kind}({self.model}.{self.column_name})"
            if self.rule_id is None
            else f"rule {self.rule_id}"
        )


def iter_rules(rules_df: DataFrame) -> Iterator[Rule]:
    """Iterate over a rule table, fetching one partition at a time to the driver."""
    return map(Rule._make, rules_df.select(*Rule._fields).toLocalIterator())


def build_check(rule: Rule, df: DataFrame) -> Check | None:
    """Build the check for a rule, or return None if it cannot be run on ``df``.

    Range rules compare numeric columns by value; for other types, they check only values made up of 1 to 18 digits.
    All other comparisons use strings.
    """
    column = rule.column_name
    if column not in df.columns or rule.where_column not in {None, *df.columns}:
        return None
    text = col(column).cast("string")
    match rule.rule_kind:
        case "not_null":
            check = checks.not_null(column)
        case "unique":
            check = checks.unique(column)
        case "accepted_values" if rule.accepted is not None:
            check = checks.accepted_values(column, rule.accepted, text)
        case "accepted_range" if isinstance(df.schema[column].dataType, NumericType):
            check = checks.accepted_range(column, rule.min_value, rule.max_value)
        case "accepted_range":
            number = when(
                text.rlike(anchor_pattern(r"\d{1,18}")), text.try_cast("long")
            )
            check = checks.accepted_range(
                column, rule.min_value, rule.max_value, number
            )
        case "match_regex" if _is_valid_java_regex(df.sparkSession, rule.pattern):
            check = checks.match_regex(column, rule.pattern)
        case _:
            return None
    if rule.where_column is not None:
        check = check.only_where(
            col(rule.where_column).cast("string") == lit(rule.where_value)
        )
    return check.as_warning() if rule.severity == checks.WARN else check


def run_rules(
    tables: Mapping[str, DataFrame], rules: Iterable[Rule]
) -> Iterator[RuleResult]:
    """Yield one result per rule. Rules run in batches of ``RULES_PER_QUERY``, and each batch scans its tables twice."""
    for batch in batched(rules, RULES_PER_QUERY):
        suites = {model: {} for model in tables}
        for index, rule in enumerate(batch):
            if rule.model in tables and (
                check := build_check(rule, tables[rule.model])
            ):
                suites[rule.model][index] = check
        runnable = [(tables[model], suite) for model, suite in suites.items() if suite]
        failure_counts = checks.count_failures(*runnable) if runnable else {}
        row_counts = {
            index: count
            for suite in runnable
            for index, count in checks.count_checked_rows(*suite).items()
        }
        for index, rule in enumerate(batch):
            severity = checks.WARN if rule.severity == checks.WARN else checks.ERROR
            if index in row_counts:
                status = suites[rule.model][index].status(failure_counts[index])
                yield RuleResult(
                    *rule[:4],
                    severity,
                    row_counts[index],
                    failure_counts[index],
                    status,
                )
            else:
                yield RuleResult(*rule[:4], severity, None, None, INVALID)


def get_rule_statuses(results: Iterable[RuleResult]) -> dict[str, str]:
    """Map each rule name to its status, keeping the most severe status when rules share a name."""
    by_severity = sorted(
        results,
        key=lambda result: (
            result.status == checks.ERROR,
            result.status == checks.WARN,
        ),
    )
    return {result.name: result.status for result in by_severity}


def _is_valid_java_regex(spark: SparkSession, pattern: str | None) -> bool:
    """Return whether the pattern compiles on the JVM, since Spark evaluates it as a Java regex."""
    if pattern is None:
        return False
    try:
        for regex in (pattern, anchor_pattern(pattern)):
            spark._jvm.java.util.regex.Pattern.compile(regex)
    except IllegalArgumentException:
        return False
    return True
