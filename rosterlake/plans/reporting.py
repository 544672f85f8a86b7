"""Reports on the current players for dashboards and downstream systems."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    grouping,
    percentile_approx,
    row_number,
    try_divide,
)

from rosterlake import schemas
from rosterlake.functions.lenient import lenient_boolean
from rosterlake.functions.rules import first_match
from rosterlake.functions.text import composed, empty_to_null, folded
from rosterlake.functions.times import instant, interval, week_start
from rosterlake.operators.diff import diff_by_key
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF, PREVIOUS_BUILD
from rosterlake.sources.inputs import read_input
from rosterlake.sources.warehouse import Warehouse

VERIFICATION_DEADLINES = (2, 7, 30)
TENURE_PERCENTILES = (10, 50, 90, 99)


def rollup_by_geography(dimension: DataFrame) -> DataFrame:
    """Roll up the dimension by city, province, state and total. ``geo_level`` separates subtotals from null locations.

    Players are pre-aggregated by city, so the rollup expands city rows rather than player rows.
    """
    geo_columns = ["state", "province", "city"]
    city_totals = dimension.groupBy(*geo_columns).agg(
        count("*").alias("players"),
        count_if("verified").alias("verified_players"),
        count_if(col("currency_code") == models.CURRENCIES.codes["USD"]).alias(
            "usd_players"
        ),
        F.sum("dias_como_jugador").alias("tenure_sum"),
        count("dias_como_jugador").alias("tenure_count"),
    )
    rollup_df = city_totals.rollup(*geo_columns).agg(
        first_match(
            [(grouping(name) == 0, name) for name in reversed(geo_columns)], "total"
        ).alias("geo_level"),
        *(
            F.sum(name).alias(name)
            for name in ("players", "verified_players", "usd_players")
        ),
        try_divide(F.sum("tenure_sum"), F.sum("tenure_count")).alias(
            "mean_tenure_days"
        ),
    )
    return rollup_df.select(
        "geo_level",
        *geo_columns,
        "players",
        "verified_players",
        "usd_players",
        "mean_tenure_days",
    )


def get_top_cities(dimension: DataFrame, top: int) -> DataFrame:
    """Return each state's ``top`` cities by player count. City names are normalized for case, padding and Unicode form."""
    variant_counts = (
        dimension.groupBy("state", folded("city").alias("city"))
        .count()
        .filter("city != ''")
    )
    city_totals = (
        variant_counts.withColumn("city_name", composed(col("city")))
        .groupBy("state", "city_name")
        .agg(F.sum("count").alias("players"))
    )
    state_totals = city_totals.groupBy(col("state").alias("counted_state")).agg(
        F.sum("players").alias("state_players")
    )
    rank = row_number().over(
        Window.partitionBy("state").orderBy(desc("players"), "city_name")
    )
    return (
        city_totals.withColumn("city_rank", rank)
        .filter(col("city_rank") <= top)
        .join(state_totals, col("state").eqNullSafe(col("counted_state")))
        .selectExpr(
            "state",
            "city_rank",
            "city_name",
            "players",
            "players / state_players AS state_share",
        )
    )


def compute_affiliate_metrics(staging: DataFrame) -> DataFrame:
    """Aggregate player counts and quality metrics by referring affiliate. Untagged players form the null group."""
    return staging.groupBy(empty_to_null(folded("source_tag")).alias("affiliate")).agg(
        count("*").alias("players"),
        count_if("verified").alias("verified_players"),
        count_if(col("status_code") == models.STATUSES.codes[models.BLOCKED]).alias(
            "blocked_players"
        ),
        count_if("flag_menor_de_edad").alias("minors"),
        count_if("flag_sin_documento_identidad").alias("without_document"),
        count_if("flag_email_invalido").alias("invalid_emails"),
        avg(models.in_exceptions().cast("int")).alias("exception_rate"),
    )


def compute_verification_by_cohort(
    raw_df: DataFrame, history: DataFrame, clock: datetime
) -> DataFrame:
    """Count players verified within each deadline per weekly sign-up cohort, using raw loads and the status history."""
    created_at = col("created_date")
    verified_at = col("verified_at")
    raw_verifications = raw_df.filter(lenient_boolean("verified")).selectExpr(
        "id AS player_id", "_loaded_at AS verified_at"
    )
    history_verifications = history.filter("verified").select("player_id", "valid_from")
    first_verified = (
        raw_verifications.union(history_verifications)
        .groupBy("player_id")
        .agg(F.min(verified_at).alias("verified_at"))
    )
    deadline_counts = (
        count_if(verified_at <= created_at + interval(timedelta(days=days))).alias(
            f"within_{days}_days"
        )
        for days in VERIFICATION_DEADLINES
    )
    return (
        models.filter_identified_players(models.build_current_players(raw_df, clock))
        .filter(created_at < instant(clock))
        .join(first_verified, "player_id", "left")
        .groupBy(week_start(created_at).alias("cohort_week"))
        .agg(
            count("*").alias("players"),
            *deadline_counts,
            count(verified_at).alias("ever_verified"),
        )
    )


def compute_tenure_percentiles(dimension: DataFrame) -> DataFrame:
    """Estimate tenure percentiles by state and currency, using mergeable sketches with a rank error of at most 0.1%."""
    percentiles = percentile_approx(
        "dias_como_jugador", [percent / 100 for percent in TENURE_PERCENTILES], 1000
    )
    estimates = (
        percentiles[index].alias(f"p{percent}")
        for index, percent in enumerate(TENURE_PERCENTILES)
    )
    non_null_df = dimension.filter("dias_como_jugador IS NOT NULL")
    return non_null_df.groupBy("state", "currency_code").agg(
        count("*").alias("players"), *estimates
    )


def diff_dimensions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two builds of the dimension, ignoring changes in tenure."""
    compare_columns = [
        name
        for name in schemas.DIMENSION.names
        if name not in ("player_id", "dias_como_jugador")
    ]
    return diff_by_key(old_df, new_df, "player_id", compare_columns).selectExpr(
        "player_id",
        "change_type",
        "changed_columns",
        "old.status_code AS old_status_code",
        "new.status_code AS new_status_code",
    )


def geography_rollup(
    spark: SparkSession, data_dir: str, *, clock: datetime = AS_OF
) -> DataFrame:
    """Aggregate the dimension by city, province and state, with a grand total."""
    return rollup_by_geography(models.read_dimension(spark, data_dir, clock))


def top_cities_per_state(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Rank the cities with the most players in each state."""
    return get_top_cities(models.read_dimension(spark, data_dir), top)


def affiliate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the referring affiliates by how many of their players are verified, blocked or exceptions."""
    return compute_affiliate_metrics(models.read_players(spark, data_dir))


def signup_cohort_verification(
    spark: SparkSession, data_dir: str, *, clock: datetime = AS_OF
) -> DataFrame:
    """Count the players in each weekly sign-up cohort recorded as verified within 2, 7 and 30 days."""
    raw_df = read_input(spark, data_dir, "player_raw")
    history = read_input(spark, data_dir, "status_history")
    return compute_verification_by_cohort(raw_df, history, clock)


def approx_tenure_percentiles(
    spark: SparkSession, data_dir: str, *, clock: datetime = AS_OF
) -> DataFrame:
    """Estimate tenure percentiles by state and currency, since incorrect dates skew the mean."""
    return compute_tenure_percentiles(models.read_dimension(spark, data_dir, clock))


def dimension_change_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    published_at: datetime = PREVIOUS_BUILD,
) -> DataFrame:
    """Publish the change feed between an earlier build of the player dimension and the current one."""
    previous_dimension = models.build_dimension_as_of(
        read_input(spark, data_dir, "player_raw"), published_at
    )
    changes = diff_dimensions(
        previous_dimension, models.read_dimension(spark, data_dir, clock)
    )
    return Warehouse(spark, root).store("gold", "dim_players_changes", changes)
