import pytest
from pyspark.sql.functions import col

from rosterlake.operators import checks
from tests.support import assert_rows_equal, table


@pytest.fixture
def rows(spark):
    data = [
        ("a", 0),
        ("a", 120),
        ("a", 121),
        ("b", -1),
        ("b", -1),
        ("B", None),
        (None, 5),
        (None, 5),
    ]
    return table(spark, "text string, age int", data)


def test_failure_counts_depend_on_check_type_and_nulls_fail_only_not_null(rows):
    expected = [
        (checks.not_null("text"), 2),
        (checks.unique("text"), 2),
        (checks.accepted_values("text", ["a"]), 2),
        (checks.accepted_values("text", ["a", None]), 2),
        (checks.accepted_values("age", [-1, 0, 5, 120, 121]), 0),
        (checks.accepted_range("age", 0, 120), 3),
        (checks.accepted_range("age", low=0), 2),
        (checks.accepted_range("age"), 0),
        (checks.match_regex("text", "[a-z]"), 1),
        (checks.unique("text").only_where(col("age") >= 0), 1),
    ]
    failures = checks.count_failures(
        (rows, {i: check for i, (check, _) in enumerate(expected)})
    )
    assert [failures[i] for i in range(len(expected))] == [
        count for _, count in expected
    ]


def test_skips_rows_where_filter_condition_is_null(rows):
    suite = {
        "all": checks.not_null("text"),
        "some": checks.not_null("text").only_where(col("age") < 1),
    }
    assert checks.count_checked_rows(rows, suite) == {"all": 8, "some": 3}


def test_failing_values_include_row_counts(rows):
    assert_rows_equal(
        checks.get_failing_values((rows, {"key": checks.unique("text")})),
        [("key", "a", 3), ("key", "b", 2)],
    )


def test_find_orphan_keys_ignores_nulls_and_duplicate_parent_keys(spark, rows):
    parent_df = table(spark, "text string", [("a",), ("a",), (None,)])
    assert_rows_equal(
        checks.find_orphan_keys(rows, parent_df, "text"), [("b", 2), ("B", 1)]
    )


def test_only_errors_fail_a_suite(rows):
    assert checks.CheckReport(rows, {"one": checks.PASS, "two": checks.WARN}).passed
    report = checks.CheckReport(rows, {"one": checks.ERROR, "two": checks.WARN})
    assert not report.passed and report.verdict == "failed; errors: one; warnings: two"
