import pytest

from rosterlake.operators import key_ranges
from rosterlake.operators.key_ranges import build_key_range_filter
from tests.support import collect_stage_metrics, table

STORED_KEYS = [
    None,
    "",
    "😀",
    "😀é",
    *("x" * 100 + suffix for suffix in "abc"),
    *map(str, range(3000)),
]


def near(spark, batch: list) -> set:
    stored_df, batch_df = (
        table(spark, "key string", zip(keys)) for keys in (STORED_KEYS, batch)
    )
    return {
        row.key
        for row in stored_df.filter(build_key_range_filter(batch_df, "key")).collect()
    }


@pytest.mark.parametrize(
    "batch", [[], [None], ["", "1", "12", "1234", "😀é", "x" * 100 + "b"]]
)
def test_small_batch_filter_matches_only_batch_keys_and_null(spark, batch):
    assert near(spark, batch) == {None, *batch}


def test_large_batch_filter_covers_all_keys_and_outliers_do_not_widen_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 8)
    batch = ["", "1", "1001", *map(str, range(2500, 2900, 3))]
    assert set(batch) <= near(spark, batch) and len(near(spark, batch)) < 450
    assert near(spark, STORED_KEYS) == set(STORED_KEYS)


@pytest.mark.parametrize("files", [50, 100_000])
def test_peak_memory_is_bounded_for_long_keys(spark, files):
    key_expr = f"format_string('landing/players/dwh_player_20250601_060000/part-%06d.csv', id % {files}) AS key"
    batch_df = spark.range(100_000, numPartitions=1).selectExpr(key_expr)
    stages = collect_stage_metrics(
        spark, lambda: build_key_range_filter(batch_df, "key")
    )
    assert (
        0
        < max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)
        < 300 * 2**20
    )
