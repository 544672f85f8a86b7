"""Reports on the status history, which may contain gaps, overlaps and duplicate rows from earlier runs."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc_nulls_last,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    make_dt_interval,
    sequence,
    struct,
    unix_date,
    when,
)

from rosterlake.functions.times import instant, seconds_between
from rosterlake.operators import checks, scd2
from rosterlake.operators.latest import first_per_key
from rosterlake.operators.quantiles import exact_medians
from rosterlake.operators.sequences import (
    Ordering,
    collapse_runs,
    count_copies,
    apply_per_sequence,
    with_next_greater,
)
from rosterlake.operators.skew import join_lookup
from rosterlake.plans.model_checks import store_check_failures
from rosterlake.sources.inputs import read_input
from rosterlake.sources.scratch import materialize
from rosterlake.sources.warehouse import Warehouse

# Default period for the history reports.
FIRST_DAY = date(2024, 10, 1)
LAST_DAY = date(2025, 3, 31)
MONTH_STARTS = (
    datetime(2024, 11, 1),
    datetime(2024, 12, 1),
    *(datetime(2025, month, 1) for month in range(1, 5)),
)

ACCOUNT_AGES = (1, 7, 30)

_SECONDS_PER_DAY = timedelta(days=1).total_seconds()


def _filter_valid_versions(history: DataFrame) -> DataFrame:
    return history.filter(scd2.has_key_and_start("player_id"))


def _desc_nulls_last(*columns: str) -> list[Column]:
    return [desc_nulls_last(column) for column in columns]


def find_integrity_issues(history: DataFrame) -> DataFrame:
    """Count the affected rows per player and type of integrity issue. The result is empty for a valid history."""
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("next_start")
    row_count = col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count))

    def count_issues(versions: DataFrame, ordering: Ordering) -> DataFrame:
        intervals = with_next_greater(versions, ordering, "valid_from", "next_start")
        return intervals.groupBy("player_id").agg(
            count_where(
                next_start.isNotNull() & (end.isNull() | (end > next_start))
            ).alias("overlap"),
            count_where(end < next_start).alias("gap"),
            count_where(end <= start).alias("backwards"),
            (F.sum(row_count) - count_distinct(start)).alias("repeated_start"),
            when(bool_and(end.isNotNull()), F.sum(row_count)).alias("no_open_version"),
        )

    valid_versions = _filter_valid_versions(history).select("player_id", start, end)
    issue_counts = apply_per_sequence(
        valid_versions, "player_id", [start, end], count_issues, count_copies
    )
    null_key_counts = (
        history.filter(~scd2.has_key_and_start("player_id"))
        .groupBy("player_id", lit("null_key"))
        .count()
    )
    return (
        issue_counts.unpivot("player_id", None, "issue", "n_records")
        .filter("n_records > 0")
        .union(null_key_counts)
    )


def get_status_as_of(history: DataFrame, moments: Sequence[datetime]) -> DataFrame:
    """Return each player's effective version at each timestamp, resolving overlaps by the latest ``valid_from``."""
    value_cols = ["regulatory_status", "verified", "city"]
    exploded = _filter_valid_versions(history).withColumn(
        "as_of", explode(array(*map(instant, moments)))
    )
    effective = exploded.filter(scd2.is_valid_at(col("as_of"))).select(
        "as_of", "player_id", *value_cols, "valid_from"
    )
    return first_per_key(
        effective, ["player_id", "as_of"], _desc_nulls_last("valid_from", *value_cols)
    )


def get_status_at_account_age(
    players: DataFrame, history: DataFrame, ages: Sequence[int]
) -> DataFrame:
    """Return the version effective ``ages`` days after each account's sign-up, or nulls if there was none."""
    value_cols = ["regulatory_status", "verified"]
    accounts = (
        players.groupBy("player_id")
        .agg(F.min("created_date").alias("signed_up"))
        .dropna()
    )
    intervals = _filter_valid_versions(history).select(
        "player_id", *value_cols, "valid_from", "valid_to"
    )
    versions = join_lookup(intervals, accounts, "player_id", "right")
    exploded = versions.withColumn("age_days", explode(lit(list(ages)))).withColumn(
        "as_of", col("signed_up") + make_dt_interval("age_days")
    )
    effective_version = when(
        scd2.is_valid_at(col("as_of")), struct("valid_from", *value_cols)
    )
    return (
        exploded.groupBy("player_id", "age_days", "as_of")
        .agg(F.max(effective_version).alias("version"))
        .select(
            "player_id",
            "age_days",
            "as_of",
            *(f"version.{name}" for name in [*value_cols, "valid_from"]),
        )
    )


def compute_daily_population(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count distinct players and verified players per status at the end of each day.

    To avoid exploding versions into one row per day, each is converted to a date interval. A player's overlapping
    intervals are trimmed to prevent double counting, and the counts are a running sum of +1/-1 deltas at interval
    starts and ends. Both windows see at most one row per day per partition, however many versions a player has.
    """

    def to_report_date(timestamp_col: str) -> Column:
        return expr(f"date({timestamp_col} - INTERVAL 1 MICROSECOND)")

    start, stop = col("start"), col("stop")
    intervals = _filter_valid_versions(history).withColumns(
        {
            "start": greatest(to_report_date("valid_from"), lit(first_day)),
            "stop": least(
                to_report_date("valid_to"), lit(last_day + timedelta(days=1))
            ),
        }
    )
    longest_intervals = (
        intervals.filter(start < stop)
        .groupBy("player_id", "regulatory_status", start)
        .agg(
            F.max(stop).alias("players"),
            F.max(when(col("verified"), stop)).alias("verified_players"),
        )
    )

    metrics = ["players", "verified_players"]
    player_window = Window.partitionBy(
        "player_id", "regulatory_status", "figure"
    ).orderBy(start)
    covered_until = F.max(stop).over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        longest_intervals.unpivot(
            ["player_id", "regulatory_status", "start"], metrics, "figure", "stop"
        )
        .filter(stop.isNotNull())
        .withColumn("start", greatest(start, covered_until))
        .filter(start < stop)
        .selectExpr(
            "regulatory_status", "figure", "stack(2, start, 1, stop, -1) AS (day, step)"
        )
        .groupBy("regulatory_status", "day")
        .agg(
            *(
                F.sum(when(col("figure") == name, col("step")).otherwise(0)).alias(name)
                for name in metrics
            )
        )
    )

    status_window = Window.partitionBy("regulatory_status").orderBy("day")
    running_totals = {name: F.sum(name).over(status_window) for name in metrics}
    population = deltas.withColumns(
        running_totals | {"next": lead("day").over(status_window)}
    )
    days = explode(sequence(unix_date("day"), unix_date("next") - 1))
    return (
        population.filter("players > 0")
        .withColumn("day", days)
        .select(
            date_from_unix_date("day").alias("report_date"),
            "regulatory_status",
            *metrics,
        )
    )


def compute_transition_statistics(history: DataFrame) -> DataFrame:
    """For each status transition, compute its count, distinct players, and mean and median days in the prior status."""

    def deduplicate(versions: DataFrame) -> DataFrame:
        return versions.groupBy("player_id", "valid_from").agg(
            F.max("regulatory_status").alias("status")
        )

    versions = _filter_valid_versions(history).select(
        "player_id", "valid_from", "regulatory_status"
    )
    collapse_unchanged = partial(collapse_runs, time="valid_from", values=["status"])
    status_periods = apply_per_sequence(
        versions, "player_id", ["valid_from"], collapse_unchanged, deduplicate
    )
    transitions = materialize(
        status_periods.filter("run_end IS NOT NULL").select(
            expr(
                "struct(status AS from_status, next_values.status AS to_status) AS move"
            ),
            "player_id",
            (
                seconds_between(col("valid_from"), col("run_end")).cast("double")
                / _SECONDS_PER_DAY
            ).alias("days"),
        )
    )
    totals = transitions.groupBy("move").agg(
        count("*").alias("moves"),
        count_distinct("player_id").alias("players"),
        avg("days").alias("mean_days"),
    )
    # Use log-scale buckets because durations range from microseconds to years.
    medians = exact_medians(
        transitions, "move", "days", bucket=floor(log("days") * 1000)
    )
    return totals.join(medians, "move").selectExpr(
        "move.*", "moves", "players", "mean_days", "median AS median_days"
    )


def history_integrity_audit(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Check the history for overlaps, gaps, duplicate starts, inverted intervals and players with no open version."""
    issues = find_integrity_issues(read_input(spark, data_dir, "status_history"))
    return store_check_failures(
        Warehouse(spark, root), "history_issues", issues, checks.WARN
    ).rows


def history_point_in_time(
    spark: SparkSession, data_dir: str, *, moments: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Reconstruct every player's recorded status at the start of each month, for regulatory reporting."""
    return get_status_as_of(read_input(spark, data_dir, "status_history"), moments)


def history_at_account_age(
    spark: SparkSession, data_dir: str, *, ages: Sequence[int] = ACCOUNT_AGES
) -> DataFrame:
    """Look up the recorded status of each stored account 1, 7 and 30 days after sign-up."""
    players = read_input(spark, data_dir, "player_stored")
    history = read_input(spark, data_dir, "status_history")
    return get_status_at_account_age(players, history, ages)


def history_daily_population(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count the players in each regulatory status at the end of every day."""
    return compute_daily_population(
        read_input(spark, data_dir, "status_history"), first_day, last_day
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transition counts between regulatory statuses, and the time spent in the prior status."""
    return compute_transition_statistics(read_input(spark, data_dir, "status_history"))
