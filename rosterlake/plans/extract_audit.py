"""Audit extracts windowed on sign-up time for missing, duplicated and stale records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    when,
    zeroifnull,
)

from rosterlake import layers, schemas
from rosterlake.functions.paths import get_extract_dir_name, parent_folder
from rosterlake.functions.text import empty_to_null
from rosterlake.operators.intervals import coverage_segments, join_windows
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.extract import filter_successful_runs, select_in_scope_accounts
from rosterlake.sources.accounts import ExportedAccounts
from rosterlake.sources.drops import write_drop
from rosterlake.sources.inputs import read_input
from rosterlake.sources.warehouse import Warehouse

# Columns compared between the source and the warehouse to detect drift.
DRIFT_COLUMNS = (
    "regulatory_status",
    "verified",
    "birth_date",
    "national_id",
    "email",
    "city",
)


def _get_extracted_segments(runs: DataFrame, clock: datetime) -> DataFrame:
    return coverage_segments(
        filter_successful_runs(runs), "window_start", "window_end", clock
    )


def _with_segment(accounts: DataFrame, segments: DataFrame) -> DataFrame:
    return join_windows(
        accounts, "created_date", segments, "segment_start", "segment_end", "left"
    )


def compute_extract_coverage(
    runs: DataFrame, accounts: DataFrame, clock: datetime
) -> DataFrame:
    """Segment sign-up time by the number of successful runs covering it, and count the accounts in each segment."""
    segments = _get_extracted_segments(runs, clock)
    account_segments = _with_segment(accounts.select("created_date"), segments)
    return segments.join(
        account_segments.groupBy("segment_start").count(), "segment_start", "left"
    ).selectExpr(
        "segment_start",
        "segment_end",
        "covering AS runs_covering",
        "zeroifnull(count) AS accounts",
    )


def missed_accounts(
    accounts: DataFrame, known_ids: DataFrame, runs: DataFrame, clock: datetime
) -> DataFrame:
    """Return the accounts missing from ``known_ids``, with ``covering_runs`` and the ``reason`` derived from it."""
    missing = accounts.join(known_ids.toDF("id").distinct(), "id", "left_anti")
    covering_runs = zeroifnull("covering")
    reason = when(covering_runs == 0, "never_extracted").otherwise("not_loaded")
    account_segments = _with_segment(missing, _get_extracted_segments(runs, clock))
    return account_segments.select(
        *accounts.columns, covering_runs.alias("covering_runs"), reason.alias("reason")
    )


def compute_completeness_by_run(
    runs: DataFrame, accounts: DataFrame, loads: DataFrame
) -> DataFrame:
    """For each successful run, count the accounts in its window that were and were not loaded from its own extract."""
    windows = filter_successful_runs(runs).select(
        "run_id", "output_path", "window_start", "window_end"
    )
    expected = join_windows(
        accounts, "created_date", windows, "window_start", "window_end", "inner"
    )
    loaded = loads.select(
        parent_folder("_file_name").alias("output_path"),
        "id",
        lit(True).alias("arrived"),
    )
    counts = (
        expected.join(loaded.distinct(), ["output_path", "id"], "left")
        .groupBy("run_id")
        .agg(
            count("*").alias("due_accounts"), count("arrived").alias("loaded_accounts")
        )
    )
    return (
        windows.join(counts, "run_id", "left")
        .fillna(0, ["due_accounts", "loaded_accounts"])
        .select("run_id", "output_path", "due_accounts", "loaded_accounts")
        .withColumn("missing_accounts", col("due_accounts") - col("loaded_accounts"))
    )


def find_drifted_values(users: DataFrame, loads: DataFrame) -> DataFrame:
    """Return one row per player and column that differs between the latest load and the source.

    Empty strings are treated as null.
    """
    target_cols = (empty_to_null(col(name).cast("string")) for name in DRIFT_COLUMNS)
    source_cols = (
        empty_to_null(col(schemas.SOURCE_NAMES.get(name, name)).cast("string"))
        for name in DRIFT_COLUMNS
    )
    latest = models.cast_to_bronze(models.latest_loads(loads))
    target = latest.select(
        col("id").alias("player_id"),
        array(*target_cols).alias("warehouse_value"),
        "_loaded_at",
    )
    source = users.select(
        col("user_id").alias("player_id"), array(*source_cols).alias("source_value")
    )
    has_drift = ~col("warehouse_value").eqNullSafe(col("source_value"))
    value_pairs = arrays_zip(
        lit(list(DRIFT_COLUMNS)).alias("column_name"), "warehouse_value", "source_value"
    )
    drifted_players = target.join(source, "player_id").filter(has_drift)
    return drifted_players.select(
        "player_id", inline(value_pairs), "_loaded_at"
    ).filter(has_drift)


def extract_coverage_segments(
    spark: SparkSession, data_dir: str, *, clock: datetime = AS_OF
) -> DataFrame:
    """Report gaps and overlaps in the sign-up time ranges covered by successful extracts."""
    accounts = select_in_scope_accounts(
        ExportedAccounts(spark, data_dir).created_between(None, clock)
    )
    return compute_extract_coverage(
        read_input(spark, data_dir, "extract_runs"), accounts, clock
    )


def recover_missed_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
) -> DataFrame:
    """Find in-scope accounts missing from the warehouse, record the reason, and write them to a catch-up extract."""
    warehouse = Warehouse(spark, root)
    accounts = select_in_scope_accounts(
        ExportedAccounts(spark, data_dir).created_between(None, clock)
    )
    loaded = read_input(spark, data_dir, "player_raw")
    stored = read_input(spark, data_dir, "player_stored")
    known_ids = loaded.select("id").union(stored.select("player_id"))
    missing = missed_accounts(
        accounts, known_ids, read_input(spark, data_dir, "extract_runs"), clock
    )
    audit_records = warehouse.store(layers.AUDIT, "missed_accounts", missing)
    write_drop(
        audit_records.to(schemas.EXTRACT),
        warehouse.drops,
        f"{get_extract_dir_name(clock)}_catch_up",
    )
    return audit_records.selectExpr(
        "id AS player_id", "created_date", "covering_runs", "reason"
    )


def drop_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract against the source at account level to detect partial loads."""
    accounts = read_input(spark, data_dir, "source_users")
    loads = read_input(spark, data_dir, "player_raw")
    return compute_completeness_by_run(
        read_input(spark, data_dir, "extract_runs"),
        select_in_scope_accounts(accounts),
        loads,
    )


def source_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that changed in the source after their last extraction."""
    return find_drifted_values(
        read_input(spark, data_dir, "source_users"),
        read_input(spark, data_dir, "player_raw"),
    )
