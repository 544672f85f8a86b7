from datetime import date, timedelta
from decimal import Decimal

import pytest

from rosterlake.functions import times
from tests.support import at, evaluate_column_function


@pytest.mark.parametrize(
    ("between", "start", "end", "expected"),
    [
        (times.calendar_years_between, "2006-12-31", "2024-01-01", 18),
        (times.completed_years_between, "2006-12-31", "2024-01-01", 17),
        (times.completed_years_between, "2008-02-29", "2026-02-28", 17),
        (times.completed_years_between, "2008-02-29", "2026-03-01", 18),
        (times.calendar_days_between, "2025-01-01 23:00", "2025-01-02 01:00", 1),
        (times.calendar_days_between, "2025-01-02 00:00", "2025-01-01 23:59", -1),
        (
            times.seconds_between,
            "2025-03-09 01:00",
            "2025-03-09 03:00:00.000001",
            Decimal("7200.000001"),
        ),
    ],
)
def test_time_differences(spark, between, start, end, expected):
    assert (
        spark.range(1)
        .select(between(times.instant(at(start)), times.instant(at(end))))
        .first()[0]
        == expected
    )


def test_time_range_includes_start_and_excludes_end(spark):
    start = at("2025-03-09 02:30")
    end = at("2025-03-10")
    epsilon = timedelta(microseconds=1)
    expected = {
        start - epsilon: False,
        start: True,
        end - epsilon: True,
        end: False,
        None: None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda ts: times.in_time_range(ts, start, end),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_weeks_start_on_monday(spark):
    expected = {
        at("2025-03-09 23:59"): date(2025, 3, 3),
        at("2025-03-10"): date(2025, 3, 10),
    }
    assert (
        evaluate_column_function(spark, times.week_start, expected, "timestamp_ntz")
        == expected
    )


def test_time_buckets_are_epoch_aligned_before_and_after_1970(spark):
    expected = {
        at("1969-12-31 23:59"): -1,
        at("1970-01-01 05:59:59"): 0,
        at("1970-01-01 06:00"): 1,
    }
    width = timedelta(hours=6)
    assert (
        evaluate_column_function(
            spark, lambda ts: times.time_bucket(ts, width), expected, "timestamp_ntz"
        )
        == expected
    )
