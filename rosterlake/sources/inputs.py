"""Readers that load job input tables with their declared schemas."""

import math

from pyspark.sql import DataFrame, SparkSession

from rosterlake import layers, schemas
from rosterlake.sources.files import MAX_FILES_PER_BATCH, Folder
from rosterlake.sources.tables import Table
from rosterlake.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    "source_users": schemas.SOURCE_USERS,
    "extract_runs": schemas.EXTRACT_RUNS,
    "landing_lines": schemas.LANDING_LINES,
    "file_notices": schemas.FILE_NOTICES,
    "player_raw": schemas.LANDING,
    "player_stored": schemas.STORED_PLAYERS,
    "status_history": schemas.STATUS_HISTORY,
    "check_rules": schemas.CHECK_RULES,
    "file_manifest": schemas.FILE_MANIFEST,
}

# Inputs backed by warehouse-managed tables.
_WAREHOUSE_TABLE_SPECS = {
    "extract_runs": layers.EXTRACT_RUNS,
    "player_raw": layers.LANDING,
    "player_stored": layers.INCREMENTAL,
    "status_history": layers.HISTORY,
}


def _find_warehouse_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    table = (
        Warehouse(spark, data_dir).table(_WAREHOUSE_TABLE_SPECS[name])
        if name in _WAREHOUSE_TABLE_SPECS
        else None
    )
    return table if table and table.exists() else None


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder of files.

    If ``data_dir`` is the root of a warehouse that contains this table, read the table's current snapshot instead.
    """
    if table := _find_warehouse_table(spark, data_dir, name):
        return table.read()
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def resolve_input_location(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the file or folder that ``read_input`` reads."""
    table = _find_warehouse_table(spark, data_dir, name)
    return table.folder if table else Folder(spark, data_dir) / f"{name}.parquet"


def stream_input(
    spark: SparkSession, data_dir: str, name: str, num_batches: int
) -> DataFrame:
    """Stream an append-only folder in place, splitting its existing files into about ``num_batches`` micro-batches."""
    if table := _find_warehouse_table(spark, data_dir, name):
        return table.read_stream()
    folder = resolve_input_location(spark, data_dir, name)
    num_files = sum(not entry.startswith(("_", ".")) for entry in folder.names())
    reader = spark.readStream.option(
        "maxFilesPerTrigger",
        min(math.ceil(num_files / num_batches) or 1, MAX_FILES_PER_BATCH),
    )
    return reader.schema(INPUT_SCHEMAS[name]).parquet(folder.path)
