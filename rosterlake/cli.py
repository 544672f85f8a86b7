"""Run the player warehouse. The exit status is 1 if a data test or the freshness gate stopped a run."""

import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from rosterlake import layers
from rosterlake.functions.times import utc_now
from rosterlake.jobs import JOBS
from rosterlake.plans import arrivals, daily, extract, maintenance
from rosterlake.plans.build import build_models
from rosterlake.plans.history import take_snapshot
from rosterlake.plans.model_checks import (
    TEST_RESULTS,
    check_models,
    check_models_by_rules,
)
from rosterlake.plans.steps import FAILURE_NOTICES, FailurePolicy, Run
from rosterlake.schemas import MODEL_RULES
from rosterlake.session import session_builder
from rosterlake.sources import accounts, catalog
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming import gold, ingest, loads, players

log = logging.getLogger(__name__)

EXTRACT_MODES = {
    "last-day": extract.extract_last_day,
    "since-last-success": extract.extract_from_last_success,
    "everything": extract.backfill,
}
STREAMS = {
    "staging": players.follow_staging,
    "history": players.follow_history,
    "mart": players.follow_mart,
    "alerts": players.follow_alerts,
    "load-windows": loads.follow_load_windows,
    "distinct-records": loads.follow_distinct_records,
    "bursts": loads.follow_bursts,
}
TABLES = {
    spec.name: spec
    for spec in (
        *layers.CORE_TABLES,
        TEST_RESULTS,
        FAILURE_NOTICES,
        ingest.REJECTED_RECORDS,
    )
}


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _create_run(options: Namespace, root: str | None = None) -> Run:
    policy = (
        FailurePolicy(delay=options.retry_delay)
        if "retry_delay" in options
        else FailurePolicy()
    )
    return Run(Warehouse(_spark(), root or options.root), options.clock, policy)


def _create_account_source(options: Namespace) -> accounts.AccountSource:
    if options.jdbc_url:
        layout = (options.table, options.connections, options.id_column)
        return accounts.DatabaseAccounts(_spark(), options.jdbc_url, *layout)
    return accounts.ExportedAccounts(_spark(), options.data)


def _accepts_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _extract(options: Namespace) -> None:
    """Land accounts from the operational table as CSV files."""
    run = _create_run(options)
    EXTRACT_MODES[options.span](
        _create_account_source(options), run.warehouse, run.clock
    )


def _load(options: Namespace) -> None:
    """Append the new CSV files to the landing table."""
    ingest.start_landing_ingest(
        Warehouse(_spark(), options.root), every=options.every
    ).awaitTermination()


def _gate(options: Namespace) -> bool:
    """Tell whether any row was loaded in the ten minutes before the clock, or since."""
    gate = arrivals.drop_is_loaded if options.own_drop else arrivals.gate_is_open
    return gate(
        _create_run(options).warehouse.table(layers.LANDING).read(), options.clock
    )


def _build(options: Namespace) -> None:
    """Build all models from the landing table."""
    run = _create_run(options)
    build_models(run.warehouse, run.warehouse.table(layers.LANDING).read(), run.clock)


def _test(options: Namespace) -> bool:
    """Run the data tests on the published models."""
    warehouse = Warehouse(_spark(), options.root)
    if options.rules:
        report = check_models_by_rules(
            warehouse, _spark().read.json(options.rules, MODEL_RULES, mode="FAILFAST")
        )
    else:
        report = check_models(warehouse)
    report.rows.show(truncate=False)
    log.info("data tests %s", report.verdict)
    return report.passed


def _snapshot(options: Namespace) -> None:
    """Apply the published staging model to the status history."""
    run = _create_run(options)
    take_snapshot(
        run.warehouse.table(layers.HISTORY),
        run.warehouse.table(layers.STAGING).read(),
        run.clock,
    )


def _daily(options: Namespace) -> bool:
    """Extract, load, build, test and snapshot. Give a stopped run's clock again to resume it."""
    return not daily.run_daily_pipeline(
        _create_run(options), _create_account_source(options), catch_up=options.catch_up
    ).failed


def _release(options: Namespace) -> bool:
    """Build and test in a development warehouse, and in this one only after a pass."""
    prod = _create_run(options)
    return daily.release(
        _create_run(options, options.dev_root),
        prod,
        prod.warehouse.table(layers.LANDING).read(),
    )


def _follow(options: Namespace) -> None:
    """Keep a live table current from the rows that reach the landing table."""
    warehouse = Warehouse(_spark(), options.root)
    follow = STREAMS[options.stream]
    clock = {"clock": options.clock} if _accepts_parameter(follow, "clock") else {}
    follow(
        warehouse,
        warehouse.table(layers.LANDING).read_stream(),
        every=options.every,
        **clock,
    ).awaitTermination()


def _refresh(options: Namespace) -> None:
    """Publish staging and gold from the newly loaded rows alone, with tenure and flags as of now."""
    warehouse = Warehouse(_spark(), options.root)
    while True:
        gold.refresh_gold(warehouse, warehouse.table(layers.LANDING).read_stream())
        if options.every is None:
            return
        for spec in gold.PUBLISHED_TABLES:
            maintenance.expire_versions(
                warehouse, warehouse.table(spec), options.keep_builds
            )
        time.sleep(options.every.total_seconds())


def _publish(options: Namespace) -> None:
    """Give the models SQL names such as prod_gold.dim_players, which later builds keep current."""
    warehouse = Warehouse(_spark(), options.root)
    names = (
        catalog.publish_views(warehouse, options.name)
        if options.name
        else catalog.restore_views(warehouse)
    )
    print(*names, sep="\n")


def _maintain(options: Namespace) -> None:
    """Merge small appends, and print the folders that no table, name or stream needs any more."""
    for path in maintenance.maintain(
        Warehouse(_spark(), options.root), options.keep_builds
    ).expired_paths:
        print(path)


def _show(options: Namespace) -> None:
    """Print the size and the first rows of a table."""
    rows = Warehouse(_spark(), options.root).table(TABLES[options.table]).read()
    rows.show(truncate=60)
    print(f"{rows.count()} rows")


def _jobs(options: Namespace) -> None:
    """List the jobs that run on a folder of input tables."""
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _job(options: Namespace) -> bool:
    """Run one job on a folder of input tables or on a warehouse, and print or write its result."""
    job = JOBS[options.name]
    given = {
        name: value for name in ("root", "clock") if (value := getattr(options, name))
    }
    if unknown := [f"--{name}" for name in given if not _accepts_parameter(job, name)]:
        raise SystemExit(f"{options.name} takes no {' or '.join(unknown)}")
    reports = []
    if _accepts_parameter(job, "on_verdict"):
        given["on_verdict"] = reports.append
    result = job(_spark(), options.data, **given)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)
    return all(report.passed for report in reports)


def _clock(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    root, clock, source, retries, every, keep = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    root.add_argument(
        "--root",
        required=True,
        help="the warehouse's folder, on any Hadoop file system",
    )
    now = utc_now().replace(microsecond=0)
    clock.add_argument(
        "--clock", type=_clock, default=now, help="the run's UTC time (default: now)"
    )
    origin = source.add_mutually_exclusive_group(required=True)
    login = f"{accounts.USER_ENV_VAR} and {accounts.PASSWORD_ENV_VAR}"
    origin.add_argument(
        "--jdbc-url", help=f"the database; its login is read from {login}"
    )
    origin.add_argument(
        "--data", help="a folder with source_users.parquet, in place of a database"
    )
    source.add_argument(
        "--table", default="users", help="the account table or view (default: users)"
    )
    source.add_argument(
        "--id-column",
        default="user_id",
        help="its account number column (default: user_id)",
    )
    source.add_argument(
        "--connections", type=int, default=8, help="parallel queries (default: 8)"
    )
    retries.add_argument(
        "--retry-delay",
        type=_seconds,
        default="120",
        metavar="SECONDS",
        help="pause before a retry",
    )
    every.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, and look for input this often",
    )
    keep.add_argument(
        "--keep-builds",
        type=int,
        default=2,
        metavar="N",
        help="builds to keep of a table (default: 2)",
    )

    parser = ArgumentParser(prog="rosterlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], bool | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(action=action)
        return added

    command(_daily, root, clock, source, retries).add_argument(
        "--catch-up",
        action="store_true",
        help="extract since the last success instead of the last 24 hours",
    )
    command(_extract, root, clock, source).add_argument(
        "--span", choices=EXTRACT_MODES, default="last-day"
    )
    command(_load, root, every)
    command(_gate, root, clock).add_argument(
        "--own-drop",
        action="store_true",
        help="ask instead whether the drop of this clock was loaded",
    )
    command(_build, root, clock)
    command(_test, root).add_argument(
        "--rules", help="a JSON Lines file of rules to run instead of the twelve tests"
    )
    command(_snapshot, root, clock)
    command(_release, root, clock, retries).add_argument("--dev-root", required=True)
    follow = command(_follow, root, every)
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--clock",
        type=_clock,
        help="a fixed UTC time (default: the time of each batch)",
    )
    command(_refresh, root, every, keep)
    command(_publish, root).add_argument(
        "--name", help="the environment's name (default: restore the published names)"
    )
    command(_maintain, root, keep)
    command(_show, root).add_argument("table", choices=TABLES)
    command(_jobs)
    job = command(_job)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--data",
        required=True,
        help="a folder of input tables, or the root of a warehouse",
    )
    job.add_argument(
        "--root", help="the warehouse to write to (default: a scratch folder)"
    )
    job.add_argument("--clock", type=_clock, help="the time as of which to report")
    job.add_argument("--output", help="a new folder to write the result to, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command line and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return 1 if options.action(options) is False else 0
