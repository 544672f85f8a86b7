from random import Random
from statistics import median

from pyspark.sql.functions import ceil, col, desc, floor, when

from rosterlake.operators.intervals import sum_points_in_intervals
from rosterlake.operators.profiling import find_frequent_values
from rosterlake.operators.quantiles import exact_medians
from rosterlake.operators.sampling import stratified_sample
from tests.support import assert_rows_equal, table


def test_medians_are_exact_across_bucket_boundaries(spark):
    rng = Random(7)
    groups = {
        "one": [3.5],
        "far apart": [1.0, 1.0, 500.0, 900.0],
        "equal": [2.0] * 10,
        "odd": [rng.uniform(-50, 50) for _ in range(501)],
        "even with ties": [float(rng.randrange(40)) for _ in range(500)],
    }
    df = table(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in [*groups[key], None]],
    )
    medians_df = exact_medians(df, "key", "value", floor(col("value") / 10))
    assert_rows_equal(
        medians_df, [(key, median(values)) for key, values in groups.items()]
    )


def test_stratified_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    players_df = spark.range(6001).withColumn("stratum", col("id") == 6000)

    def sample_ids(df, seed: int) -> list[int]:
        sample_df = stratified_sample(
            df, "id", ["stratum"], lambda size: ceil(size / 5), seed
        )
        return sorted(row.id for row in sample_df.collect())

    ids = sample_ids(players_df, seed=1)
    assert len(set(ids)) == len(ids) == 1201 and ids[-1] == 6000
    assert 0.45 < sum(id < 3000 for id in ids) / 1200 < 0.55
    assert sample_ids(players_df.orderBy(desc("id")).repartition(3), seed=1) == ids
    assert 0.15 < len(set(sample_ids(players_df, seed=2)) & set(ids)) / 1200 < 0.25


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id = col("id")
    text = (
        when(id % 500 == 0, "at the limit")
        .when(id % 1001 == 1, "rare")
        .when(id % 3 > 0, id.cast("string"))
    )
    df = spark.range(0, 500_000, 1, 20).select(text.alias("text"))
    ((column, value, estimate),) = find_frequent_values(df, ["text"], 0.002).collect()
    assert (column, value) == ("text", "at the limit") and abs(estimate - 1000) < 250


def test_interval_sums_include_both_endpoints(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng, keys = Random(8), ["hot"] * 8 + ["a", "b"]
    points = [
        (rng.choice(keys), rng.randrange(0, 200, 5), rng.randint(1, 9))
        for _ in range(60)
    ]
    intervals = {
        (rng.choice([*keys, "c"]), start, start + rng.choice([0, 3, 10]))
        for start in range(200)
    }
    expected = []
    for key, start, end in intervals:
        matches = [
            (time, weight)
            for point_key, time, weight in points
            if point_key == key and start <= time <= end
        ]
        expected.append(
            (
                key,
                start,
                end,
                sum(weight for _, weight in matches),
                min(matches, default=[None])[0],
            )
        )
    intervals_df = table(spark, "key string, start int, end int", intervals)
    totals_df = sum_points_in_intervals(
        intervals_df, table(spark, "key string, time int, weight int", points), "key"
    )
    assert_rows_equal(totals_df, expected)
