"""Compaction and version expiration that bound warehouse storage without changing current data."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from rosterlake import layers
from rosterlake.functions.paths import PATH_TIMESTAMP_FORMAT, format_path_timestamp
from rosterlake.functions.times import instant
from rosterlake.plans import models
from rosterlake.plans.clocks import PERIODIC_RUNS
from rosterlake.sources.catalog import get_published_views
from rosterlake.sources.files import FolderSize
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import Table
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class MaintenanceReport:
    """Total table size before and after maintenance, and the ``expired_paths`` left for the operator to delete."""

    before: FolderSize
    after: FolderSize
    expired_paths: list[str]


def expire_versions(warehouse: Warehouse, table: Table, keep_builds: int) -> list[str]:
    """Expire versions not needed by the table's current state, retained builds, published view or streams.

    Only versions written by the current run are deleted. Return the paths of the other expired versions.
    """
    if keep_builds < 1:
        raise ValueError("at least the current build must be kept")
    view_sql = " ".join(
        view.query
        for view in get_published_views(warehouse)
        if view.model == table.spec.name
    )
    unreferenced = [
        version
        for version in table.log.expired(keep_builds)
        if version.name not in view_sql
    ]
    return [
        version.folder.path for version in unreferenced if not version.discard_if_own()
    ]


def maintain(warehouse: Warehouse, keep_builds: int = 2) -> MaintenanceReport:
    """Compact each table's small appends, then expire the replaced versions and all but the latest builds.

    Compaction is a single commit that precedes any deletion, so an interruption leaves every table consistent.
    Maintenance is idempotent.
    """
    tables = warehouse.tables()

    def get_total_size() -> FolderSize:
        sizes = [table.folder.size() for table in tables]
        return FolderSize(
            sum(size.files for size in sizes), sum(size.bytes for size in sizes)
        )

    size_before, expired_paths = get_total_size(), []
    for table in tables:
        table.merge_small_files(SMALL_FILE_BYTES)
        expired_paths += expire_versions(warehouse, table, keep_builds)
    report = MaintenanceReport(size_before, get_total_size(), expired_paths)
    log.info(
        "maintenance: %s before, %s after, %d expired folders left",
        report.before,
        report.after,
        len(expired_paths),
    )
    return report


def maintain_warehouse_storage(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clocks: Sequence[datetime] = PERIODIC_RUNS,
    maintained: Collection[datetime] = PERIODIC_RUNS[2::2],
    keep_builds: int = 2,
) -> DataFrame:
    """Append to landing and rebuild bronze at each run time, with maintenance after the runs in ``maintained``.

    Return row and player counts for the retained data, by layer, run time and source file.
    """
    warehouse = Warehouse(spark, root)
    loads = read_input(spark, data_dir, "player_raw")
    landing = warehouse.table(layers.LANDING)
    bronze = warehouse.table(layers.BRONZE)
    for period, clock in enumerate(clocks):
        landing.append(
            loads.filter(models.load_period(clocks) == period),
            format_path_timestamp(clock),
        )
        bronze.replace(
            models.cast_to_bronze(landing.read()), format_path_timestamp(clock)
        )
        if clock in maintained:
            maintain(warehouse, keep_builds)

    snapshots = [(landing, clocks[-1], landing.read())]
    snapshots += [
        (bronze, label and datetime.strptime(label, PATH_TIMESTAMP_FORMAT), df)
        for label, df in bronze.builds()
    ]
    tagged_snapshots = (
        df.select(
            lit(table.spec.layer).alias("layer"),
            instant(clock).alias("run_clock"),
            "_file_name",
            "id",
        )
        for table, clock, df in snapshots
    )
    grouped_by_file = reduce(DataFrame.union, tagged_snapshots).groupBy(
        "layer", "run_clock", "_file_name"
    )
    return grouped_by_file.agg(
        count("*").alias("row_count"), count_distinct("id").alias("players")
    )
