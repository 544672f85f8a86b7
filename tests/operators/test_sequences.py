from functools import partial
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, floor, lit

from rosterlake.operators import sequences
from rosterlake.operators.sequences import (
    NextValue,
    Ordering,
    PreviousValue,
    PrecedingSum,
)
from tests.support import assert_rows_equal, table

# Long runs of nulls force values to propagate across multiple slices.
_random_choice = Random(3).choice
SEQUENCES = {
    "long": [
        value
        for _ in range(40)
        for value in [_random_choice([None, 1, 2])] * _random_choice([1, 1, 2, 20])
    ],
    "nulls": [None] * 20,
    "single": [1],
}


@pytest.fixture(params=[None, "part"], ids=["whole", "sliced"])
def ordering(request) -> Ordering:
    return Ordering(["key"], ["time"], sliced_by=request.param)


@pytest.fixture
def rows(spark):
    data = [
        (key, time, value, time // 7)
        for key, values in SEQUENCES.items()
        for time, value in enumerate(values)
    ]
    return table(
        spark,
        "key string, time int, value int, part int",
        Random(4).sample(data, len(data)),
    )


def test_scan_propagates_values_across_slices(rows, ordering):
    def first_non_null(values):
        return next(filter(None, values), None)

    value = col("value")
    result_df = sequences.scan(
        rows,
        ordering,
        before=PreviousValue(value),
        after=NextValue(value),
        total=PrecedingSum(value),
    )
    expected = [
        (
            key,
            i,
            first_non_null(values[:i][::-1]),
            first_non_null(values[i + 1 :]),
            sum(filter(None, values[:i])),
        )
        for key, values in SEQUENCES.items()
        for i in range(len(values))
    ]
    assert_rows_equal(
        result_df.select("key", "time", "before", "after", "total"), expected
    )


def test_runs_of_equal_values_collapse_to_first_row(rows, ordering):
    expected = []
    for key, values in SEQUENCES.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    start,
                    value,
                    run_no,
                    end - start,
                    end if end < len(values) else None,
                )
            )
            start = end
    runs_df = sequences.collapse_runs(rows, ordering, "time", ["value"])
    assert_rows_equal(
        runs_df.select("key", "time", "value", "run_no", "run_rows", "run_end"),
        expected,
    )


def test_next_greater_value_skips_ties(rows, ordering):
    result_df = sequences.with_next_greater(
        rows.withColumn("day", floor(col("time") / 16)), ordering, "day", "next"
    )
    expected = [
        (key, time, time // 16 + 1 if time // 16 < (len(values) - 1) // 16 else None)
        for key, values in SEQUENCES.items()
        for time in range(len(values))
    ]
    assert_rows_equal(result_df.select("key", "time", "next"), expected)


def test_slices_only_hot_keys_and_balances_slices_despite_skewed_times(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    data = [("hot", time if time < 990 else time**3) for time in range(1000)] + [
        (str(n), 0) for n in range(2000)
    ]
    slice_counts = []

    def add_row_numbers(rows, ordering):
        if ordering.sliced_by:
            slice_counts.extend(
                rows.groupBy("key", ordering.sliced_by).count().collect()
            )
        return sequences.scan(rows, ordering, place=PrecedingSum(lit(1)))

    result_df = sequences.apply_per_sequence(
        table(spark, "key string, time int", data), "key", ["time"], add_row_numbers
    )
    assert_rows_equal(
        result_df, [(*row, i if i < 1000 else 0) for i, row in enumerate(data)]
    )
    assert {row.key for row in slice_counts} == {"hot"}
    assert max(row["count"] for row in slice_counts) < 200


def test_aggregates_duplicates_before_slicing(spark):
    df = table(
        spark, "key string, time int", [("hot", 1)] * 500 + [("hot", 2), ("cold", 1)]
    )
    add_preceding_count = partial(sequences.scan, before=PrecedingSum(col("count")))
    result_df = sequences.apply_per_sequence(
        df, "key", ["time"], add_preceding_count, sequences.count_copies
    )
    assert_rows_equal(
        result_df, [("hot", 1, 500, 0), ("hot", 2, 1, 500), ("cold", 1, 1, 0)]
    )
