"""Re-extract accounts updated since their last extract, which incremental extracts on sign-up time miss."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rosterlake import layers, schemas
from rosterlake.functions.paths import (
    LANDING_PREFIX,
    get_extract_dir_name,
    format_path_timestamp,
)
from rosterlake.functions.rules import matching_condition_names
from rosterlake.functions.text import empty_to_null
from rosterlake.plans import models
from rosterlake.plans.build import build_models
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.daily import LOAD_LAG
from rosterlake.plans.extract import select_in_scope_accounts
from rosterlake.sources.drops import write_drop
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming.ingest import load_new_files

log = logging.getLogger(__name__)

CHANGED_ACCOUNTS = TableSpec(layers.AUDIT, "changed_accounts")


@dataclass(frozen=True)
class ResyncResult:
    """The ``changed`` accounts, and how many are ``still_stale`` in staging because another load takes precedence."""

    changed: DataFrame
    still_stale: int


def changed_accounts(accounts: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return accounts that differ from their latest load, with sorted ``changed_columns`` and ``old_status_code``.

    Empty strings are treated as null, as in a CSV drop. Accounts that were never loaded are excluded.
    """

    def normalize_column(table_alias: str, name: str) -> Column:
        column = col(f"{table_alias}.{name}")
        return (
            empty_to_null(column)
            if schemas.EXTRACT[name].dataType == schemas.TEXT
            else column
        )

    latest_df = models.cast_to_bronze(models.latest_loads(raw_df)).withColumn(
        "old_status_code", models.status_code()
    )
    joined_df = (
        accounts.filter("id != ''")
        .alias("theirs")
        .join(latest_df.alias("ours"), expr("theirs.id = ours.id"))
    )
    column_names = sorted(schemas.BUSINESS_COLUMNS)
    change_conditions = {
        name: ~normalize_column("theirs", name).eqNullSafe(
            normalize_column("ours", name)
        )
        for name in column_names
    }
    diff_df = joined_df.select(
        "theirs.*",
        matching_condition_names(change_conditions).alias("changed_columns"),
        "old_status_code",
    )
    return diff_df.filter("size(changed_columns) > 0")


def resync_accounts(
    warehouse: Warehouse,
    accounts: DataFrame,
    clock: datetime,
    loaded_at: datetime | None = None,
) -> ResyncResult:
    """Write the in-scope ``accounts`` that changed as a single drop, ingest it, and rebuild the models.

    The changes are persisted first, versioned by ``clock``, so an interrupted run resumes with the same drop.
    """
    landing_table = warehouse.table(layers.LANDING)
    drop_name = f"{get_extract_dir_name(clock)}_resync"
    changed_df = warehouse.table(CHANGED_ACCOUNTS).replace(
        changed_accounts(accounts, landing_table.read()), format_path_timestamp(clock)
    )
    if not (warehouse.drops / drop_name).exists():
        write_drop(changed_df.to(schemas.EXTRACT), warehouse.drops, drop_name)
    load_new_files(warehouse, loaded_at)
    build_models(warehouse, landing_table.read(), clock)

    is_from_other_drop = ~col("_file_name").startswith(f"{LANDING_PREFIX}{drop_name}/")
    stale_df = (
        warehouse.table(layers.STAGING)
        .read()
        .filter(is_from_other_drop)
        .join(changed_df, expr("player_id = id"), "semi")
    )
    result = ResyncResult(changed_df, stale_df.count())
    log.info(
        "staging still holds %d changed accounts with old values", result.still_stale
    )
    return result


def resync_changed_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
) -> DataFrame:
    """Seed the landing table, reload the accounts that changed in the source, and report each one's resulting state."""
    warehouse = Warehouse(spark, root)
    warehouse.table(layers.LANDING).seed(read_input(spark, data_dir, "player_raw"))
    accounts = select_in_scope_accounts(read_input(spark, data_dir, "source_users"))
    changed_df = resync_accounts(warehouse, accounts, clock, clock + LOAD_LAG).changed
    report = changed_df.selectExpr(
        "id AS player_id", "changed_columns", "old_status_code"
    )
    for spec, select_expr in [
        (layers.STAGING, "status_code AS new_status_code"),
        (layers.DIMENSION, "true AS in_dimension"),
        (layers.EXCEPTIONS, "true AS in_exceptions"),
    ]:
        report = report.join(
            warehouse.table(spec).read().selectExpr("player_id", select_expr),
            "player_id",
            "left",
        )
    return report.fillna(False)
