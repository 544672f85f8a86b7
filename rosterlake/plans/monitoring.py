"""Feed monitoring: column profiles, hot keys, distinct player counts and data quality anomalies."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    median,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from rosterlake import layers, schemas
from rosterlake.functions.lenient import lenient_date
from rosterlake.functions.text import is_blank, lacks_at_sign
from rosterlake.operators.profiling import find_frequent_values, profile_columns
from rosterlake.plans import models
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse

# A value in one of these columns is a hot key if its share of the landing rows reaches the threshold.
SKEW_CHECK_COLUMNS = ("id", "national_id", "phone", "email")
HOT_KEY_THRESHOLD = 0.002

# A day is anomalous if its defect rate exceeds the median by both this margin and this many median absolute deviations.
MIN_EXCESS, MIN_SPREADS = 0.05, 5

# 2**15 registers give HyperLogLog a standard error of 0.6%.
_SKETCH_BITS = 15

DAILY_SKETCHES = TableSpec(
    layers.AUDIT,
    "daily_player_sketches",
    schemas.build_schema(
        ["load_date", "loaded_rows", "players"],
        load_date=schemas.DATE,
        loaded_rows=schemas.BIGINT,
        players=BinaryType(),
    ),
    key=("load_date",),
)


def _group_by_load_date(raw_df: DataFrame) -> GroupedData:
    return raw_df.filter("_loaded_at IS NOT NULL").groupBy(
        col("_loaded_at").cast("date").alias("load_date")
    )


def update_daily_sketches(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Upsert an HLL sketch of player ids per load date and return all sketches. ``raw_df`` must hold complete days."""
    sketch_table = warehouse.table(DAILY_SKETCHES)
    # Hash the id first because the sketch ignores empty strings.
    player_sketch = hll_sketch_agg(xxhash64("id"), _SKETCH_BITS).alias("players")
    sketch_table.upsert(
        _group_by_load_date(raw_df.filter(models.has_id_and_time())).agg(
            count("*").alias("loaded_rows"), player_sketch
        )
    )
    return sketch_table.read()


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct players. The global window has only one row per day."""
    date_window = Window.orderBy(unix_date("load_date"))
    frame_starts = {"week_players": -6, "total_players": Window.unboundedPreceding}
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("players").over(date_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return sketches.select(
        "load_date",
        "loaded_rows",
        hll_sketch_estimate("players").alias("day_players"),
        *estimates
    )


def detect_defect_anomalies(raw_df: DataFrame) -> DataFrame:
    """Flag anomalies in three daily defect rates using the median and median absolute deviation across all days."""
    defect_conditions = {
        "invalid_email": lacks_at_sign(col("email")),
        "no_birth_date": lenient_date("birth_date").isNull(),
        "no_document": is_blank("national_id"),
    }
    rates = (
        avg(condition.cast("int")).alias(name)
        for name, condition in defect_conditions.items()
    )
    metric_window = Window.partitionBy("metric")
    deviation = col("defect_rate") - col("usual_rate")
    return (
        _group_by_load_date(raw_df)
        .agg(count("*").alias("loaded_rows"), *rates)
        .unpivot(
            ["load_date", "loaded_rows"],
            list(defect_conditions),
            "metric",
            "defect_rate",
        )
        .select("load_date", "metric", "loaded_rows", "defect_rate")
        .withColumn("usual_rate", median("defect_rate").over(metric_window))
        .withColumn("usual_spread", median(F.abs(deviation)).over(metric_window))
        .withColumn(
            "anomalous",
            (deviation > MIN_EXCESS) & (deviation > MIN_SPREADS * col("usual_spread")),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column of the landing table."""
    return profile_columns(
        read_input(spark, data_dir, "player_raw"), schemas.BUSINESS_COLUMNS
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, min_share: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find high-frequency ids, national ids, phones and emails in the landing table, such as those of test accounts."""
    frequent_values = find_frequent_values(
        read_input(spark, data_dir, "player_raw"), SKEW_CHECK_COLUMNS, min_share
    )
    return frequent_values.toDF("column_name", "raw_value", "estimated_rows")


def approx_distinct_players(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Estimate the number of distinct players loaded per day, over the trailing 7 days and to date."""
    return estimate_distinct_players(
        update_daily_sketches(
            Warehouse(spark, root), read_input(spark, data_dir, "player_raw")
        )
    )


def load_quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag load dates on which a column's defect rate is far above the feed's baseline."""
    return detect_defect_anomalies(read_input(spark, data_dir, "player_raw"))
