import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from rosterlake.operators import skew
from tests.support import assert_rows_equal, table


@pytest.fixture
def rows(spark):
    keys = (
        ["hot"] * 300
        + ["hot and unmatched"] * 200
        + [None] * 200
        + [str(i) for i in range(300)]
    )
    return table(spark, "number int, key string", enumerate(keys))


def test_hot_key_filter_includes_null_keys_and_is_null_safe(rows):
    is_hot = skew.hot_key_filter(rows, "key")
    assert_rows_equal(
        rows.filter(is_hot).select("key").distinct(),
        [("hot",), ("hot and unmatched",), (None,)],
    )
    assert rows.filter(~is_hot).count() == 300


def test_uniform_and_empty_inputs_have_no_hot_keys(spark, rows):
    assert (
        skew.hot_key_filter(
            spark.range(10_000).select((col("id") % 100).alias("key")), "key"
        )
        is None
    )
    assert skew.hot_key_filter(rows.filter("number < 0"), "key") is None


def test_default_threshold_detects_hot_key_in_large_table(spark, configure):
    configure(skew.MIN_HOT_ROWS_SETTING, skew.DEFAULT_MIN_HOT_ROWS)
    keys_df = spark.range(150_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert_rows_equal(
        keys_df.filter(skew.hot_key_filter(keys_df, "key")).groupBy("key").count(),
        [(-1, 50_000)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_join_lookup_matches_standard_join(spark, rows, how):
    lookup_df = table(
        spark, "key string, found int", [("hot", 1), ("5", 2), ("absent", 3), (None, 4)]
    )
    assert_rows_equal(
        skew.join_lookup(rows, lookup_df, "key", how), rows.join(lookup_df, "key", how)
    )


def test_adds_group_aggregates_to_every_row_and_keeps_hot_keys_distributed(rows):
    totals_df = skew.with_group_aggregates(
        rows.dropna().repartition(8, "number"), "key", size=count("*")
    )
    assert totals_df.filter("size = 1").count() == 300
    partition_counts = (
        totals_df.filter("size > 1")
        .groupBy("key", "size", spark_partition_id())
        .count()
        .collect()
    )
    assert {row[:2] for row in partition_counts} == {
        ("hot", 300),
        ("hot and unmatched", 200),
    }
    assert sum(row["count"] for row in partition_counts) == 500
    assert all(row["count"] < 0.6 * row.size for row in partition_counts)
