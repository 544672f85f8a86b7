"""Checks that extracts reached the landing table: the freshness gate and exact file-level reconciliation."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    shiftright,
    struct,
    when,
)

from rosterlake.functions.paths import (
    LANDING_PREFIX,
    get_extract_dir_name,
    extraction_time,
    is_loadable,
    parent_folder,
)
from rosterlake.functions.rules import first_match
from rosterlake.functions.times import instant, interval, seconds_between, time_bucket
from rosterlake.operators.skew import join_lookup
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.extract import filter_successful_runs
from rosterlake.sources.inputs import read_input
from rosterlake.sources.scratch import materialize

# The gate opens if any row was loaded within the lookback window. It is polled after each extract, up to the timeout.
FRESHNESS_LOOKBACK = timedelta(minutes=10)
POLL_INTERVAL = timedelta(seconds=15)
POLL_TIMEOUT = timedelta(minutes=10)


def _is_recent(clock: datetime, look_back: timedelta) -> Column:
    return col("_loaded_at") > instant(clock - look_back)


def gate_is_open(
    loads: DataFrame, clock: datetime, look_back: timedelta = FRESHNESS_LOOKBACK
) -> bool:
    """Return whether any row was loaded within ``look_back``, allowing downstream steps to start.

    Older row groups are skipped using Parquet statistics, and a single matching row is sufficient.
    """
    return not loads.filter(_is_recent(clock, look_back)).isEmpty()


def drop_is_loaded(loads: DataFrame, clock: datetime) -> bool:
    """Return whether any rows from the extract taken at ``clock`` are visible, ignoring all other loads."""
    return not loads.filter(
        col("_file_name").startswith(f"{LANDING_PREFIX}{get_extract_dir_name(clock)}/")
    ).isEmpty()


def check_freshness(
    loads: DataFrame, clock: datetime, look_back: timedelta = FRESHNESS_LOOKBACK
) -> DataFrame:
    """Return a single row with the recent row count, gate status and latest load time."""
    recent_rows = count_if(_is_recent(clock, look_back))
    return loads.agg(
        recent_rows.alias("recent_rows"),
        (recent_rows > 0).alias("gate_open"),
        F.max("_loaded_at").alias("newest_loaded_at"),
    )


def is_file_created_event() -> Column:
    """Return whether an object store notification reports the creation of a loadable file."""
    return col("event_name").startswith("ObjectCreated:") & is_loadable(
        col("object_key")
    )


def _aggregate_loads_by_file(loads: DataFrame) -> DataFrame:
    return loads.groupBy("_file_name").agg(
        parent_folder("_file_name").alias("output_path"),
        count("*").alias("rows_loaded"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )


def summarize_loads_by_run(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Summarize the files and rows in the landing table for each successful run, including late arrivals."""
    loads_by_path = (
        _aggregate_loads_by_file(loads)
        .groupBy("output_path")
        .agg(
            count("*").alias("files_loaded"),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
    return (
        filter_successful_runs(runs)
        .join(loads_by_path, "output_path", "left")
        .fillna(0, ["files_loaded", "rows_loaded"])
        .selectExpr("run_id", *loads_by_path.columns, "rows_loaded > 0 AS arrived")
    )


def _get_gate_open_times(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the time of the first poll after each run that finds a load within the lookback window.

    A lookback window overlaps at most two time buckets of the same length, so the first and last load in each bucket
    determine the result of every poll. Only two timestamps per bucket are joined, regardless of table size.
    """
    poll = col("poll")
    loaded_at = col("_loaded_at")
    load_bounds = (
        loads.groupBy(time_bucket(loaded_at, FRESHNESS_LOOKBACK).alias("slot"))
        .agg(array(F.min(loaded_at), F.max(loaded_at)).alias("_loaded_at"))
        .withColumn("_loaded_at", explode(loaded_at))
    )
    polls = (
        runs.withColumn(
            "attempt", explode(sequence(lit(0), lit(POLL_TIMEOUT // POLL_INTERVAL)))
        )
        .select(
            "run_id",
            (col("finished_at") + interval(POLL_INTERVAL) * col("attempt")).alias(
                "poll"
            ),
        )
        .withColumn(
            "slot",
            explode(
                array(
                    time_bucket(poll, FRESHNESS_LOOKBACK) - 1,
                    time_bucket(poll, FRESHNESS_LOOKBACK),
                )
            ),
        )
    )
    successful_polls = polls.join(load_bounds, "slot").filter(
        (loaded_at <= poll) & (loaded_at > poll - interval(FRESHNESS_LOOKBACK))
    )
    return successful_polls.groupBy("run_id").agg(F.min(poll).alias("opened_at"))


def evaluate_gate_outcomes(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Replay the freshness gate for each finished run and classify it as ``timeout``, ``early`` or ``complete``."""
    finished_runs = filter_successful_runs(runs).filter("finished_at IS NOT NULL")
    timestamped_loads = loads.filter("_loaded_at IS NOT NULL")
    total_files = col("own_files")
    ready_files = col("files_ready")
    outcome = first_match(
        [
            (col("opened_at").isNull(), "timeout"),
            ((ready_files == total_files) & (total_files > 0), "complete"),
        ],
        "early",
    )
    file_counts = (
        _aggregate_loads_by_file(timestamped_loads)
        .groupBy("output_path", "first_loaded_at")
        .count()
    )
    return (
        finished_runs.join(
            _get_gate_open_times(finished_runs, timestamped_loads), "run_id", "left"
        )
        .join(file_counts, "output_path", "left")
        .groupBy("run_id", "opened_at")
        .agg(
            expr("zeroifnull(sum(count)) AS own_files"),
            expr(
                "zeroifnull(sum(count) FILTER (WHERE first_loaded_at <= opened_at)) AS files_ready"
            ),
        )
        .withColumn("verdict", outcome)
    )


def reconcile_files(notifications: DataFrame, loads: DataFrame) -> DataFrame:
    """Reconcile file notifications with loads, returning one row and ``outcome`` per file found in either."""
    notified_files = (
        notifications.filter(is_file_created_event())
        .groupBy(col("object_key").alias("file_name"))
        .agg(
            count_distinct("notice_id").alias("notices"),
            F.min("event_time").alias("first_notice_at"),
        )
    )
    # Row numbers within a file are dense, so pack them into 64-bit bitmaps to reduce shuffle size.
    bitmaps = loads.groupBy("_file_name", shiftright("_file_row", 6)).agg(
        count("*").alias("rows"),
        expr("bit_or(shiftleft(1L, int(_file_row & 63))) AS lines"),
        F.min("_loaded_at").alias("_loaded_at"),
    )
    loaded_files = bitmaps.groupBy(col("_file_name").alias("file_name")).agg(
        F.sum("rows").alias("loaded_rows"),
        F.sum(bit_count("lines")).alias("distinct_lines"),
        F.min("_loaded_at").alias("first_loaded_at"),
    )
    loaded_rows = col("loaded_rows")
    outcome_rules = [
        (loaded_rows == 0, "never_loaded"),
        (col("notices") == 0, "unannounced"),
        (loaded_rows > col("distinct_lines"), "duplicated"),
    ]
    files = notified_files.join(loaded_files, "file_name", "full").fillna(
        0, ["notices", "loaded_rows", "distinct_lines"]
    )
    return files.withColumn("outcome", first_match(outcome_rules, "ok"))


def find_incomplete_files(manifest: DataFrame, loads: DataFrame) -> DataFrame:
    """Find files with records missing from the landing table, based on the latest record count in the manifest.

    Record numbers are shuffled as 64-bit bitmap words, so a very large file does not cause skew. The first missing
    record is in the first incomplete word, or at the start of the first missing word.
    """
    entries_by_file = manifest.filter("record_count IS NOT NULL").groupBy("file_name")
    latest_counts = entries_by_file.agg(
        max_by("record_count", struct("written_at", "entry_id")).alias(
            "records_written"
        )
    )
    files = materialize(latest_counts.filter("records_written > 0"))
    records = loads.filter("_file_row > 0").selectExpr(
        "_file_name AS file_name", "_file_row - 1 AS place", "_loaded_at"
    )
    bitmaps = (
        join_lookup(records, files, "file_name", "inner")
        .filter("place < records_written")
        .groupBy("file_name", shiftright("place", 6).alias("word"))
        .agg(
            expr("bit_or(shiftleft(1L, int(place & 63))) AS bits"),
            F.max("_loaded_at").alias("_loaded_at"),
        )
    )
    padded_bitmaps = bitmaps.selectExpr(
        "file_name", "stack(2, word, bits, word + 1, 0L) AS (word, bits)", "_loaded_at"
    )
    load_stats = (
        padded_bitmaps.unionByName(
            files.selectExpr("*", "0L AS word", "0L AS bits"), allowMissingColumns=True
        )
        .groupBy("file_name", "word")
        .agg(
            bit_or("bits").alias("bits"),
            *(F.max(name).alias(name) for name in ("records_written", "_loaded_at")),
        )
        .groupBy("file_name")
        .agg(
            F.max("records_written").alias("records_written"),
            expr("sum(bit_count(bits)) AS records_loaded"),
            expr("max(records_written) - sum(bit_count(bits)) AS records_missing"),
            expr(
                "min(64 * word + instr(reverse(bin(~bits)), '1')) FILTER (WHERE bits != -1) AS first_missing_row"
            ),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
    )
    outcome = when(col("records_loaded") == 0, "never_loaded").otherwise("partial")
    return load_stats.filter("records_missing > 0").withColumn("outcome", outcome)


def compute_daily_latency(loads: DataFrame) -> DataFrame:
    """Compute file latency from extraction to first load, aggregated by extract date.

    A file is late if its latency exceeds ``POLL_TIMEOUT``. Files without an extraction or load timestamp are excluded.
    """
    extracted_at = col("extracted_at")
    seconds = col("seconds")
    files = _aggregate_loads_by_file(loads).withColumn(
        "extracted_at", extraction_time("_file_name")
    )
    latencies = files.withColumn(
        "seconds", seconds_between(extracted_at, col("first_loaded_at")).cast("double")
    )
    is_late = seconds > POLL_TIMEOUT.total_seconds()
    return (
        latencies.filter(seconds.isNotNull())
        .groupBy(extracted_at.cast("date").alias("extract_date"))
        .agg(
            count("*").alias("files"),
            count_if(is_late).alias("late_files"),
            F.sum(when(is_late, col("rows_loaded")).otherwise(0)).alias("late_rows"),
            avg(seconds).alias("mean_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def load_freshness_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: datetime = AS_OF,
    look_back: timedelta = FRESHNESS_LOOKBACK,
) -> DataFrame:
    """Check for rows loaded within ``look_back`` (ten minutes by default), which unblocks the transformation run."""
    return check_freshness(read_input(spark, data_dir, "player_raw"), clock, look_back)


def file_arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extract run's files reached the landing table."""
    return summarize_loads_by_run(
        read_input(spark, data_dir, "extract_runs"),
        read_input(spark, data_dir, "player_raw"),
    )


def freshness_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit past runs for cases where the gate timed out or opened before the run's files were loaded."""
    return evaluate_gate_outcomes(
        read_input(spark, data_dir, "extract_runs"),
        read_input(spark, data_dir, "player_raw"),
    )


def file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that were never loaded despite a notification, loaded without one, or loaded more than once."""
    return reconcile_files(
        read_input(spark, data_dir, "file_notices"),
        read_input(spark, data_dir, "player_raw"),
    )


def incomplete_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were partially loaded or never loaded, based on the manifest's record counts."""
    return find_incomplete_files(
        read_input(spark, data_dir, "file_manifest"),
        read_input(spark, data_dir, "player_raw"),
    )


def load_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily file load latency, for tuning the freshness gate's timeout."""
    return compute_daily_latency(read_input(spark, data_dir, "player_raw"))
