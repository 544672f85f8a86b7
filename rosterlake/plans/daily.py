"""Daily pipeline: extract, load, verify the load is visible, build, test, and snapshot only if the tests pass.

Every step is idempotent and persists its state in the warehouse, so a run interrupted at any point can be resumed by
rerunning it with the same ``clock``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from rosterlake import layers
from rosterlake.functions.paths import get_extract_dir_name
from rosterlake.functions.times import instant
from rosterlake.operators import scd2
from rosterlake.operators.checks import CheckReport
from rosterlake.operators.merge import high_watermark
from rosterlake.plans import models
from rosterlake.plans.arrivals import drop_is_loaded, gate_is_open
from rosterlake.plans.build import build_models
from rosterlake.plans.clocks import AS_OF, DAILY_RUNS, PERIODIC_RUNS, RELEASES
from rosterlake.plans.extract import extract_from_last_success, extract_last_day
from rosterlake.plans.history import take_snapshot
from rosterlake.plans.model_checks import check_models
from rosterlake.plans.steps import Run, run_concurrently
from rosterlake.schemas import TIME, TRACKED_COLUMNS, build_schema
from rosterlake.sources.accounts import AccountSource, ExportedAccounts
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import TableSpec
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming.ingest import load_new_files

log = logging.getLogger(__name__)

# Simulated delay between the run timestamp and the load timestamp when replaying a day.
LOAD_LAG = timedelta(minutes=5)

RELEASE_LOG = TableSpec(
    layers.CONTROL, "releases", build_schema(["run_clock"], run_clock=TIME)
)


@dataclass(frozen=True)
class RunOutcome:
    """Result of a pipeline run.

    ``tests`` is None if the run stopped at the load gate, which is not a failure on a day without data.
    """

    tests: CheckReport | None
    failed: bool

    @property
    def snapshot_ran(self) -> bool:
        """Whether the history table was updated."""
        return self.tests is not None and self.tests.passed


def extract_and_load(
    run: Run,
    source: AccountSource,
    loaded_at: datetime | None = None,
    *,
    catch_up: bool = False,
) -> bool:
    """Write the run's extract if it is missing, load all new files, and return whether the extract exists."""
    extract_dir = run.warehouse.drops / get_extract_dir_name(run.clock)
    if not extract_dir.exists():
        extract_fn = extract_from_last_success if catch_up else extract_last_day
        run.step("extract", lambda: extract_fn(source, run.warehouse, run.clock))
    run.step("load", lambda: load_new_files(run.warehouse, loaded_at))
    return extract_dir.exists()


def build_and_test(run: Run, landing: DataFrame) -> CheckReport:
    """Publish all models, then run the data tests. A test failure is reported but does not roll back the models."""
    run.step("build", lambda: build_models(run.warehouse, landing, run.clock))
    test_report = run.step("test", lambda: check_models(run.warehouse))
    log.info("data tests %s", test_report.verdict)
    if not test_report.passed:
        run.report_failure("test", test_report.verdict)
    return test_report


def transform(run: Run, landing: DataFrame) -> RunOutcome:
    """Build, test, and update the history only if no error-level test failed, since history cannot be rebuilt later."""
    test_report = build_and_test(run, landing)
    if test_report.passed:
        history = run.warehouse.table(layers.HISTORY)
        staging = run.warehouse.table(layers.STAGING)
        run.step("snapshot", lambda: take_snapshot(history, staging.read(), run.clock))
    return RunOutcome(test_report, failed=not test_report.passed)


def run_daily_pipeline(
    run: Run,
    source: AccountSource,
    loaded_at: datetime | None = None,
    *,
    catch_up: bool = False,
) -> RunOutcome:
    """Run the full pipeline. Rows are stamped with the actual load time unless ``loaded_at`` is given.

    Extracts the last 24 hours, or everything since the last successful extract if ``catch_up`` is set. A run with an
    extract continues once it is visible in the landing table; a run without one continues only if other data was
    loaded recently.
    """
    has_extract = extract_and_load(run, source, loaded_at, catch_up=catch_up)
    landing = run.warehouse.table(layers.LANDING).read()
    check_load = drop_is_loaded if has_extract else gate_is_open
    if run.step("gate", lambda: check_load(landing, run.clock)):
        return transform(run, landing)
    if has_extract:
        run.report_failure(
            "gate",
            f"{get_extract_dir_name(run.clock)} was written, but no row of it was loaded",
        )
    return RunOutcome(None, failed=has_extract)


def release(dev_run: Run, prod_run: Run, landing: DataFrame) -> bool:
    """Build and test in dev; if that passes, build, test and snapshot in prod. Return whether both succeeded."""
    passed = (
        build_and_test(dev_run, landing).passed
        and transform(prod_run, landing).snapshot_ran
    )
    if passed:
        prod_run.warehouse.table(RELEASE_LOG).append_records([(prod_run.clock,)])
    return passed


def daily_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clock: datetime = AS_OF,
    source: AccountSource | None = None,
) -> DataFrame:
    """Seed the landing, incremental and history tables, run the daily pipeline once, and return the published mart."""
    warehouse = Warehouse(spark, root)
    seeds = {
        "player_raw": layers.LANDING,
        "player_stored": layers.INCREMENTAL,
        "status_history": layers.HISTORY,
    }
    tasks = (
        partial(warehouse.table(spec).seed, read_input(spark, data_dir, name))
        for name, spec in seeds.items()
    )
    run_concurrently(spark, *tasks)
    outcome = run_daily_pipeline(
        Run(warehouse, clock),
        source or ExportedAccounts(spark, data_dir),
        clock + LOAD_LAG,
    )
    mart = (
        warehouse.table(layers.CITY_MART).read().filter(lit(outcome.tests is not None))
    )
    return mart.withColumn("snapshot_ran", lit(outcome.snapshot_ran))


def daily_runs_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clocks: Sequence[datetime] = DAILY_RUNS,
    interrupted: datetime | None = DAILY_RUNS[2],
) -> DataFrame:
    """Run the pipeline at each timestamp, starting from an empty warehouse, and return the resulting history.

    The run at ``interrupted`` stops after its load step and is restarted, which must not change the result.
    """
    warehouse = Warehouse(spark, root)
    source = ExportedAccounts(spark, data_dir)
    for clock in clocks:
        if clock == interrupted:
            extract_and_load(Run(warehouse, clock), source, loaded_at=clock)
        run_daily_pipeline(Run(warehouse, clock), source, loaded_at=clock)
    return (
        warehouse.table(layers.HISTORY)
        .read()
        .select("player_id", *TRACKED_COLUMNS, "valid_from", "valid_to")
    )


def gated_snapshot_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clocks: Sequence[datetime] = PERIODIC_RUNS,
) -> DataFrame:
    """Publish and test at each timestamp, snapshot if the tests pass, and return one summary row per run."""
    warehouse = Warehouse(spark, root)
    loads = read_input(spark, data_dir, "player_raw")

    def run_and_summarize(clock: datetime) -> DataFrame:
        outcome = transform(
            Run(warehouse, clock),
            models.filter_loaded_before(loads, clock, untimed=False),
        )
        players = (
            warehouse.table(layers.DIMENSION)
            .read()
            .select(lit(None).cast("boolean").alias("is_open"))
        )
        versions = warehouse.table(layers.HISTORY).read().select(scd2.is_open())
        return players.union(versions).agg(
            instant(clock).alias("run_clock"),
            lit(len(outcome.tests.errors)).alias("error_tests"),
            lit(len(outcome.tests.warnings)).alias("warn_tests"),
            lit(outcome.snapshot_ran).alias("snapshot_ran"),
            count_if(col("is_open").isNull()).alias("dimension_rows"),
            count("is_open").alias("history_rows"),
            count_if("is_open").alias("open_versions"),
        )

    return reduce(DataFrame.unionByName, [run_and_summarize(clock) for clock in clocks])


def validate_then_promote(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    clocks: Sequence[datetime] = RELEASES,
) -> DataFrame:
    """Run a release through ``dev`` to ``prod`` at each timestamp, and return the final production mart."""
    warehouse = Warehouse(spark, root)
    loads = read_input(spark, data_dir, "player_raw")
    dev = warehouse.environment("dev")
    prod = warehouse.environment("prod")
    for clock in clocks:
        release(
            Run(dev, clock),
            Run(prod, clock),
            models.filter_loaded_before(loads, clock, untimed=False),
        )
    published_at = high_watermark(prod.table(RELEASE_LOG).read(), "run_clock")
    return (
        prod.table(layers.CITY_MART)
        .read()
        .withColumn("published_clock", instant(published_at))
    )
