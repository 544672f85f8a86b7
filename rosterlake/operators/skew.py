"""Hot key detection and skew-aware joins and aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, desc, grouping

# Session config for the minimum row count of a hot key. Smaller keys are not worth splitting.
MIN_HOT_ROWS_SETTING = "spark.rosterlake.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# Any key outside the top 1,000 holds less than 0.1% of the rows and is treated as a regular key.
MAX_HOT_KEYS = 1_000

# The sampling fraction is chosen so that the smallest hot key appears about this many times in the sample.
_SAMPLES_PER_HOT_KEY = 200


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def hot_key_filter(df: DataFrame, key: str) -> Column | None:
    """Return a null-safe predicate matching the hot values of ``key``, or None if there are none.

    A key is hot if it alone fills an average shuffle partition. Detection costs one scan of the key column. Estimated
    sizes are sufficient because they only select the execution path, and both paths produce the same result.
    """
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    min_samples = min(min_hot_rows, _SAMPLES_PER_HOT_KEY)
    sample_df = df.select(key).sample(min_samples / min_hot_rows, seed=0)
    sizes = sample_df.rollup(key).agg(
        count("*").alias("size"), grouping(key).alias("is_total")
    )
    largest = (
        sizes.filter(col("size") >= min_samples)
        .orderBy(desc("is_total"), desc("size"))
        .take(MAX_HOT_KEYS + 1)
    )
    hot_keys = [
        row[key]
        for row in largest[1:]
        if row.size >= largest[0].size / get_shuffle_partitions(df)
    ]
    if not hot_keys:
        return None
    column = col(key)
    non_null_keys = [value for value in hot_keys if value is not None]
    return (
        column.isNull() | column.isin(non_null_keys)
        if None in hot_keys
        else column.isNotNull() & column.isin(non_null_keys)
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``right`` join to a lookup table with at most one row per non-null key.

    Lookup rows for hot keys (at most ``MAX_HOT_KEYS``) are broadcast, so the skewed rows of ``df`` are not shuffled.
    """
    is_hot = hot_key_filter(df, key)
    if is_hot is None:
        return df.join(lookup_df, key, how)
    is_hot_non_null = is_hot & col(key).isNotNull()
    regular_df = df.filter(~is_hot).join(lookup_df.filter(~is_hot_non_null), key, how)
    hot_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot_non_null)),
        key,
        "left" if how == "left" else "inner",
    )
    return regular_df.unionByName(hot_df)


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to every row, one column per keyword. The key must be non-null.

    Regular keys use a window. Hot keys are aggregated separately, and the results (at most ``MAX_HOT_KEYS`` rows)
    are broadcast. ``df`` is scanned more than once, so it should be cheap to read.
    """
    window_cols = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    is_hot = hot_key_filter(df, key)
    if is_hot is None:
        return df.withColumns(window_cols)
    hot_agg_df = (
        df.filter(is_hot)
        .groupBy(key)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_cols)
        .unionByName(df.filter(is_hot).join(broadcast(hot_agg_df), key))
    )
