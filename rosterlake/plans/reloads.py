"""Audit and deduplicate the player reloads caused by overlapping extracts and replayed files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from rosterlake import layers, schemas
from rosterlake.functions.paths import parse_extract_dir_name, parent_folder
from rosterlake.functions.text import fingerprint, is_blank, lacks_at_sign
from rosterlake.operators.sequences import (
    NextValue,
    Ordering,
    PreviousValue,
    count_copies,
    apply_per_sequence,
    scan,
)
from rosterlake.plans import models
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COMPACTED_LANDING = TableSpec("raw", "player_data_compacted", schemas.LANDING)


def compute_redundancy_by_drop(raw_df: DataFrame) -> DataFrame:
    """Count each drop's new, changed, unchanged and null-key rows, comparing against the player's previous load.

    Values are compared after casting, so a reformatted date is not a change. Only a hash of the values is shuffled.
    """
    row_hash = col("content")
    previous_hash = col("before")

    def add_previous_hash(df: DataFrame, ordering: Ordering) -> DataFrame:
        return scan(df, ordering, before=PreviousValue(row_hash))

    keyed_df = models.cast_to_bronze(raw_df.filter("id IS NOT NULL"))
    hashed_df = keyed_df.select(
        "id",
        *schemas.PROVENANCE_COLUMNS,
        fingerprint(schemas.BUSINESS_COLUMNS).alias("content")
    )
    lagged_df = apply_per_sequence(
        hashed_df, "id", models.load_order_columns(), add_previous_hash, count_copies
    )
    null_key_counts = raw_df.filter("id IS NULL").groupBy("_file_name").count()
    return (
        lagged_df.unionByName(null_key_counts, allowMissingColumns=True)
        .groupBy(parent_folder("_file_name").alias("drop_path"))
        .agg(
            F.sum("count").alias("total_rows"),
            count_if(row_hash.isNotNull() & previous_hash.isNull()).alias("new_rows"),
            count_if(row_hash != previous_hash).alias("changed_rows"),
            F.sum(when(row_hash.isNull(), col("count")).otherwise(0)).alias(
                "keyless_rows"
            ),
        )
        .withColumn(
            "unchanged_rows",
            expr("total_rows - new_rows - changed_rows - keyless_rows"),
        )
        .select(
            "drop_path",
            "total_rows",
            "new_rows",
            "changed_rows",
            "unchanged_rows",
            "keyless_rows",
        )
    )


def remove_redundant_reloads(raw_df: DataFrame) -> DataFrame:
    """Keep each id's first and last row, every row whose raw values differ from the previous row, and null-key rows.

    Exact duplicates are removed. The result produces the same staging model as the input.
    """
    business_values = struct(*schemas.BUSINESS_COLUMNS)

    def keep_changed_or_last(df: DataFrame, ordering: Ordering) -> DataFrame:
        lag_lead_df = scan(
            df,
            ordering,
            before=PreviousValue(business_values),
            after=NextValue(col("_file_row")),
        )
        return lag_lead_df.filter(
            ~business_values.eqNullSafe(col("before")) | col("after").isNull()
        ).select(*raw_df.columns)

    keyed_df = raw_df.filter("id IS NOT NULL")
    deduplicated_df = apply_per_sequence(
        keyed_df,
        "id",
        models.load_order_columns(),
        keep_changed_or_last,
        lambda df: df.distinct(),
    )
    return deduplicated_df.unionByName(raw_df.filter("id IS NULL").distinct())


def find_stale_latest_loads(raw_df: DataFrame) -> DataFrame:
    """Return players whose most recently loaded row is not from their most recent extract."""
    timestamped_df = raw_df.filter(models.has_id_and_time()).withColumn(
        "stamp", parse_extract_dir_name("_file_name")
    )
    load_columns = ["_loaded_at", "_file_name", "_file_row", "regulatory_status"]
    return (
        timestamped_df.filter("stamp IS NOT NULL")
        .groupBy("id")
        .agg(
            F.max(struct(*load_columns, "stamp")).alias("winner"),
            F.max(struct("stamp", *load_columns)).alias("freshest"),
        )
        .filter("winner.stamp < freshest.stamp")
        .selectExpr(
            "id AS player_id",
            "winner._file_name AS winner_file",
            "winner.regulatory_status AS winner_status",
            "freshest._file_name AS freshest_file",
            "freshest.regulatory_status AS freshest_status",
            "winner.regulatory_status IS DISTINCT FROM freshest.regulatory_status AS status_differs",
        )
    )


def find_lost_values(raw_df: DataFrame) -> DataFrame:
    """Find inputs to the data quality flags that are invalid in a player's latest row but valid in an earlier one.

    Returns one row per player and column, with the latest raw value, the last valid value and the load it came from.
    """
    validity_checks = {
        name: models.PARSERS[name](name).isNotNull()
        for name in ("birth_date", "created_date")
    }
    validity_checks |= {
        "email": ~lacks_at_sign(col("email")),
        "national_id": ~is_blank("national_id"),
    }

    def get_latest_value(name: str, condition: Column) -> Column:
        return F.max(
            when(
                condition,
                struct(models.load_order().alias("load"), col(name).alias("text")),
            )
        )

    column_structs = (
        struct(
            lit(name).alias("column_name"),
            get_latest_value(name, lit(True)).alias("now"),
            get_latest_value(name, is_valid).alias("good"),
        )
        for name, is_valid in validity_checks.items()
    )
    players = (
        raw_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(array(*column_structs).alias("cells"))
    )
    return (
        players.select("id", inline("cells"))
        .filter("good.load < now.load")
        .selectExpr(
            "id AS player_id",
            "column_name",
            "now.text AS current_value",
            "good.text AS good_value",
            "good.load._file_name AS good_file",
            "good.load._loaded_at AS good_loaded_at",
        )
    )


def redundant_rows_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged rows in each drop."""
    return compute_redundancy_by_drop(read_input(spark, data_dir, "player_raw"))


def stale_replay_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the players whose current row comes from an old extract that was loaded after a newer one."""
    return find_stale_latest_loads(read_input(spark, data_dir, "player_raw"))


def values_lost_by_reload(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """List the dates, emails and national ids that a later load blanked or corrupted, with the value to restore."""
    lost_values = find_lost_values(read_input(spark, data_dir, "player_raw"))
    return Warehouse(spark, root).store(
        layers.AUDIT, "values_lost_by_reload", lost_values
    )


def compact_raw_reloads(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write and return a copy of the landing table without redundant reloads. The input is not modified."""
    raw_df = read_input(spark, data_dir, "player_raw")
    compacted_df = (
        Warehouse(spark, root)
        .table(COMPACTED_LANDING)
        .replace(remove_redundant_reloads(raw_df))
    )
    log.info(
        "compacted the landing table from %d rows to %d",
        raw_df.count(),
        compacted_df.count(),
    )
    return compacted_df
