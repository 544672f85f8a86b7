from datetime import timedelta

import pytest

from rosterlake import layers
from rosterlake.plans import daily
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.steps import FAILURE_NOTICES, FailurePolicy, Run
from rosterlake.sources.accounts import ExportedAccounts
from tests.support import (
    make_account_row,
    assert_rows_equal,
    at,
    list_files_with_mtime,
    landing_rows,
    load,
    write_inputs,
)

NO_DELAY_POLICY = FailurePolicy(delay=timedelta(0))


@pytest.fixture
def source(spark, tmp_path) -> ExportedAccounts:
    accounts = [
        make_account_row("old", "2025-06-20"),
        make_account_row("in outage", "2025-06-25"),
        make_account_row("new", "2025-06-30 12:00"),
    ]
    return ExportedAccounts(
        spark, write_inputs(tmp_path / "inputs", source_users=accounts)
    )


def test_failing_step_retries_twice_then_notifies_once(warehouse):
    notices = []
    divisors = iter([0, 0, 1, 0, 0, 0, 1])
    run = Run(
        warehouse, AS_OF, FailurePolicy(delay=timedelta(0), notify=notices.append)
    )
    assert run.step("flaky", lambda: 1 // next(divisors)) == 1 and not notices
    with pytest.raises(ZeroDivisionError):
        run.step("broken", lambda: 1 // next(divisors))
    (notice,) = notices
    assert (notice.step, notice.run_clock) == (
        "broken",
        AS_OF,
    ) and "ZeroDivisionError" in notice.error
    assert_rows_equal(warehouse.table(FAILURE_NOTICES).read(), notices)


def test_run_resumes_after_snapshot_failure_without_duplicate_loads(
    warehouse, source, monkeypatch
):
    run = Run(warehouse, AS_OF, NO_DELAY_POLICY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "take_snapshot", lambda *_: 1 // 0)
        daily.run_daily_pipeline(run, source)
    assert not warehouse.table(layers.HISTORY).exists()

    assert daily.run_daily_pipeline(run, source).snapshot_ran
    for spec in (layers.LANDING, layers.INCREMENTAL, layers.HISTORY, layers.CITY_MART):
        assert warehouse.table(spec).read().count() == 1


def test_day_without_accounts_skips_build_and_succeeds(warehouse, source):
    outcome = daily.run_daily_pipeline(Run(warehouse, at("2025-01-01")), source)
    assert outcome == daily.RunOutcome(None, failed=False)
    assert (
        warehouse.root.names() == ["checkpoints", "control", "landing"]
        and not warehouse.drops.names()
    )


def test_gate_fails_for_unloaded_drop_despite_other_recent_loads(
    spark, warehouse, source, monkeypatch
):
    warehouse.table(layers.LANDING).append(
        landing_rows(spark, load("other", "2025-07-01"))
    )
    monkeypatch.setattr(daily, "load_new_files", lambda *_: None)
    assert daily.run_daily_pipeline(Run(warehouse, AS_OF), source).failed
    assert_rows_equal(
        warehouse.table(FAILURE_NOTICES).read().select("step"), [("gate",)]
    )
    assert not warehouse.table(layers.BRONZE).exists()


def test_catch_up_after_outage_loads_each_account_once(warehouse, source):
    daily.extract_and_load(Run(warehouse, at("2025-06-21")), source)
    for _ in range(2):
        daily.extract_and_load(Run(warehouse, AS_OF), source, catch_up=True)
    assert_rows_equal(
        warehouse.table(layers.LANDING).read().select("id"),
        [("old",), ("in outage",), ("new",)],
    )


def test_release_to_prod_allows_warnings_and_blocks_on_errors(spark, warehouse):
    dev = warehouse.environment("dev")
    prod = warehouse.environment("prod")
    warning_row = load("1", email="a@bxcom")
    first_run_time = at("2025-06-02")
    assert daily.release(
        Run(dev, first_run_time),
        Run(prod, first_run_time),
        landing_rows(spark, warning_row),
    )
    assert prod.table(layers.HISTORY).read().count() == 1

    published_files = list_files_with_mtime(prod.root)
    assert not daily.release(
        Run(dev, AS_OF), Run(prod, AS_OF), landing_rows(spark, warning_row, load(None))
    )
    assert list_files_with_mtime(prod.root) == published_files
    assert (
        dev.table(layers.DIMENSION).read().count() == 2
        and not dev.table(layers.HISTORY).exists()
    )
    ((step, run_time, error),) = dev.table(FAILURE_NOTICES).read().collect()
    assert (step, run_time) == (
        "test",
        AS_OF,
    ) and "not_null(staging.player_id)" in error
