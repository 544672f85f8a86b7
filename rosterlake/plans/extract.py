"""Extract accounts from the operational table to CSV. Extracts only select and rename; values are not transformed."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, lit, trunc

from rosterlake import schemas
from rosterlake.functions.paths import LANDING_PREFIX, get_extract_dir_name
from rosterlake.functions.times import utc_now
from rosterlake.layers import EXTRACT_RUNS
from rosterlake.operators.merge import high_watermark
from rosterlake.plans.clocks import AS_OF
from rosterlake.sources import drops
from rosterlake.sources.accounts import AccountSource, ExportedAccounts
from rosterlake.sources.drops import DropResult
from rosterlake.sources.files import Folder
from rosterlake.sources.inputs import read_input
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The tenant and currencies in scope for this warehouse.
TENANT = "OLI"
CURRENCIES = ("PEN", "USD")

WINDOW = timedelta(hours=24)
SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"

# Backfill batch size. Each batch reads the source once, and an interruption loses at most the current batch.
MONTHS_PER_PASS = 36

# Name format of the marker that records a monthly directory's high watermark.
_UNTIL_FORMAT = "until_%Y%m%d_%H%M%S_%f"


def _matches_case_sensitive(column: str, values: Sequence[str]) -> Column:
    """Build a case-sensitive membership filter.

    ``isin`` is pushed down to the source. ``array_contains`` rechecks in Spark, as a database may be case-insensitive.
    """
    return col(column).isin(*values) & array_contains(lit(list(values)), col(column))


def select_in_scope_accounts(users: DataFrame) -> DataFrame:
    """Filter accounts to the in-scope tenant and currencies, and rename the columns to the warehouse schema."""
    in_scope = users.filter(
        _matches_case_sensitive("company", [TENANT])
        & _matches_case_sensitive("currency", CURRENCIES)
    )
    return in_scope.withColumnsRenamed(
        {src: dst for dst, src in schemas.SOURCE_NAMES.items()}
    ).to(schemas.EXTRACT)


def filter_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the control table rows for extracts that succeeded."""
    return runs.filter(col("run_status") == SUCCEEDED)


def extract_window(
    source: AccountSource, landing_root: Folder, start: datetime | None, clock: datetime
) -> DropResult:
    """Extract the accounts created from ``start`` up to ``clock`` into a directory named after ``clock``."""
    result = drops.write_drop(
        select_in_scope_accounts(source.created_between(start, clock)),
        landing_root,
        get_extract_dir_name(clock),
    )
    log.info(
        "extracted %d accounts created from %s to %s",
        result.row_count,
        start or "the beginning",
        clock,
    )
    return result


def _extract_and_log_run(
    source: AccountSource, warehouse: Warehouse, start: datetime | None, clock: datetime
) -> DropResult:
    """Extract a window, then log the run to the control table, whether it succeeded or failed."""
    started_at = utc_now()

    def log_run(status: str, output_path: str | None) -> None:
        run_id = int(f"{started_at:%y%m%d%H%M%S%f}")
        finished_at = clock + (utc_now() - started_at)
        run_record = (
            run_id,
            "scheduled",
            clock,
            finished_at,
            start or datetime.min,
            clock,
            status,
            output_path,
        )
        warehouse.table(EXTRACT_RUNS).append_records([run_record])

    try:
        result = extract_window(source, warehouse.drops, start, clock)
    except Exception:
        log_run(FAILED, None)
        raise
    log_run(SUCCEEDED, LANDING_PREFIX + get_extract_dir_name(clock))
    return result


def extract_last_day(
    source: AccountSource, warehouse: Warehouse, clock: datetime
) -> DropResult:
    """Extract the accounts created in the 24 hours before ``clock``, and log the run."""
    return _extract_and_log_run(source, warehouse, clock - WINDOW, clock)


def extract_from_last_success(
    source: AccountSource, warehouse: Warehouse, clock: datetime
) -> DropResult:
    """Extract the accounts created since the high watermark of successful runs, so that an outage leaves no gap.

    The run is logged only after it finishes, and advances the watermark only if it succeeded.
    """
    watermark = high_watermark(
        filter_successful_runs(warehouse.table(EXTRACT_RUNS).read()), "window_end"
    )
    if watermark is not None and watermark >= clock:
        return DropResult(warehouse.drops / get_extract_dir_name(clock), 0)
    return _extract_and_log_run(source, warehouse, watermark, clock)


def backfill(
    source: AccountSource, warehouse: Warehouse, until: datetime
) -> list[Folder]:
    """Extract all accounts created before ``until`` into one directory per sign-up month, and return the directories.

    Each directory contains its own completion marker, so one rename commits both data and marker, and an interrupted
    backfill can be resumed by rerunning it. If an earlier ``until`` left a month incomplete, the remaining accounts
    are written to a subdirectory.
    """
    sign_up_month = trunc(col("created_date").cast("date"), "month").alias("month")

    def get_month_dir(month: date) -> Folder:
        return warehouse.drops / f"backfill_{month.isoformat()[:7]}"

    def get_window_end(month: date) -> datetime:
        return min(
            until,
            datetime.combine((month + timedelta(days=31)).replace(day=1), time.min),
        )

    def read_watermark(month: date) -> datetime:
        markers = (
            name.removeprefix("_")
            for name in get_month_dir(month).names()
            if name.startswith(("_until", "until"))
        )
        return max(
            (datetime.strptime(marker, _UNTIL_FORMAT) for marker in markers),
            default=until,
        )

    def write_batch(start: datetime, months: Sequence[date]) -> None:
        accounts = select_in_scope_accounts(
            source.created_between(start, get_window_end(months[-1]))
        )
        by_month = accounts.select("*", sign_up_month).filter(
            col("month").isin(*months)
        )
        staging_dir = drops.new_staging_folder(warehouse.drops)
        marker = until.strftime(_UNTIL_FORMAT)
        drops.csv_writer(by_month).partitionBy("month").save(staging_dir.path)
        for month in months:
            if (partition_dir := staging_dir / f"month={month}").exists():
                (partition_dir / f"_{marker}").write_bytes(b"")
                partition_dir.move_to(
                    get_month_dir(month) / marker
                    if get_month_dir(month).exists()
                    else get_month_dir(month)
                )

    # Only one row per calendar month is collected to the driver.
    distinct_months = (
        select_in_scope_accounts(source.created_between(None, until))
        .select(sign_up_month)
        .distinct()
    )
    months = sorted(row.month for row in distinct_months.collect())
    watermarks = {
        month: read_watermark(month)
        for month in months
        if get_month_dir(month).exists()
    }
    for month, watermark in watermarks.items():
        if watermark < get_window_end(month):
            write_batch(watermark, [month])
    for batch in batched(
        (month for month in months if month not in watermarks), MONTHS_PER_PASS
    ):
        write_batch(datetime.combine(batch[0], time.min), batch)
    return [get_month_dir(month) for month in months]


def extract_users_to_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    source: AccountSource | None = None,
) -> DataFrame:
    """Write the accounts created in the last 24 hours to a timestamped CSV extract, and return the extracted rows."""
    source = source or ExportedAccounts(spark, data_dir)
    landing_root = Warehouse(spark, root).drops
    return extract_window(source, landing_root, clock - WINDOW, clock).read()


def extract_since_last_success(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    source: AccountSource | None = None,
) -> DataFrame:
    """Seed ``extract_runs``, extract from the high watermark of its successful runs, and return the extracted rows."""
    warehouse = Warehouse(spark, root)
    warehouse.table(EXTRACT_RUNS).seed(read_input(spark, data_dir, "extract_runs"))
    return extract_from_last_success(
        source or ExportedAccounts(spark, data_dir), warehouse, clock
    ).read()


def extract_full_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    source: AccountSource | None = None,
) -> DataFrame:
    """Run a resumable backfill of all accounts, partitioned by month, and return a summary of each month's files."""
    month_dirs = backfill(
        source or ExportedAccounts(spark, data_dir), Warehouse(spark, root), clock
    )
    created_date = col("created_date")
    return (
        drops.read_drops(spark, month_dirs)
        .groupBy(trunc(created_date.cast("date"), "month").alias("month_start"))
        .agg(
            count("*").alias("accounts"),
            count_if(col("currency") == "USD").alias("usd_accounts"),
            F.min(created_date).alias("first_created"),
            F.max(created_date).alias("last_created"),
        )
    )
