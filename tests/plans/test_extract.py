from dataclasses import dataclass
from datetime import datetime

import pytest

from rosterlake import layers
from rosterlake.plans import extract
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.extract_audit import drop_completeness, recover_missed_accounts
from rosterlake.sources.accounts import AccountSource, ExportedAccounts
from rosterlake.sources.drops import read_drops
from rosterlake.streaming.ingest import load_new_files
from tests.support import (
    make_account_row,
    assert_rows_equal,
    at,
    failing_rename,
    list_files_with_mtime,
    load,
    write_inputs,
)

ACCOUNTS = [
    make_account_row("march", "2025-03-31 23:59:59.999999"),
    make_account_row("april", "2025-04-01"),
    make_account_row("just before", "2025-06-29 23:59:59.999999"),
    make_account_row("at start", "2025-06-30", currency="USD"),
    make_account_row("at end", "2025-07-01"),
    make_account_row("undated", None),
    make_account_row("other tenant", "2025-06-30 12:00", company="oli"),
    make_account_row("other currency", "2025-06-30 12:00", currency=None),
]


@pytest.fixture
def source(spark, tmp_path) -> ExportedAccounts:
    return ExportedAccounts(
        spark, write_inputs(tmp_path / "inputs", source_users=ACCOUNTS)
    )


@dataclass
class FailingSource:
    """An account source that raises ``ConnectionError`` for windows starting at or after ``since``."""

    source: AccountSource
    since: datetime

    def created_between(self, start, end):
        if start and start >= self.since:
            raise ConnectionError
        return self.source.created_between(start, end)


def test_rerun_overwrites_drop_for_same_run_time(warehouse, source):
    for _ in range(2):
        drop = extract.extract_last_day(source, warehouse, AS_OF)
    assert (
        drop.folder.path.endswith("landing/players/dwh_player_20250701_000000")
        and drop.row_count == 1
    )
    assert_rows_equal(drop.read().select("id"), [("at start",)])


def test_empty_window_writes_nothing(warehouse, source):
    drop = extract.extract_window(source, warehouse.drops, None, at("2025-01-01"))
    assert drop.row_count == 0 and drop.read().isEmpty() and not warehouse.root.exists()


def test_watermark_advances_only_on_success(warehouse, source):
    april = at("2025-04-01")
    assert extract.extract_from_last_success(source, warehouse, april).row_count == 1
    with pytest.raises(ConnectionError):
        extract.extract_from_last_success(
            FailingSource(source, april), warehouse, at("2025-06-30")
        )
    assert extract.extract_from_last_success(source, warehouse, AS_OF).row_count == 3
    assert extract.extract_from_last_success(source, warehouse, AS_OF).row_count == 0
    runs_df = (
        warehouse.table(layers.EXTRACT_RUNS)
        .read()
        .orderBy("run_id")
        .select("run_status", "window_start")
    )
    assert runs_df.collect() == [
        ("SUCCEEDED", datetime.min),
        ("FAILED", april),
        ("SUCCEEDED", april),
    ]


def test_backfill_resumes_without_rewriting_completed_months(
    spark, warehouse, source, monkeypatch
):
    monkeypatch.setattr(extract, "MONTHS_PER_PASS", 2)
    with pytest.raises(ConnectionError):
        extract.backfill(FailingSource(source, at("2025-06-01")), warehouse, AS_OF)
    completed_files = list_files_with_mtime(warehouse.drops)

    folders = extract.backfill(source, warehouse, AS_OF)
    assert [folder.path[-7:] for folder in folders] == ["2025-03", "2025-04", "2025-06"]
    assert completed_files and completed_files < list_files_with_mtime(warehouse.drops)
    assert_rows_equal(
        read_drops(spark, folders).select("id"),
        zip(["march", "april", "just before", "at start"]),
    )


def test_backfill_completes_partial_month_from_previous_run(spark, warehouse, source):
    for until in (at("2025-06-30"), AS_OF, AS_OF):
        folders = extract.backfill(source, warehouse, until)
        load_new_files(warehouse)
    assert (
        read_drops(spark, folders).count()
        == warehouse.table(layers.LANDING).read().count()
        == 4
    )


@pytest.mark.parametrize("failing_month", ["2025-04", "2025-06"])
def test_interrupted_backfill_loads_each_account_once(
    warehouse, source, monkeypatch, failing_month
):
    with failing_rename(f"backfill_{failing_month}"):
        extract.backfill(source, warehouse, AS_OF)
    load_new_files(warehouse)
    extract.backfill(source, warehouse, AS_OF)
    load_new_files(warehouse)
    assert_rows_equal(
        warehouse.table(layers.LANDING).read().select("id"),
        zip(["march", "april", "just before", "at start"]),
    )


@pytest.mark.parametrize(
    ("loaded", "missed"), [("march", ["april"]), ("april march", [])]
)
def test_recovery_writes_drop_only_for_missed_accounts(
    spark, warehouse, tmp_path, loaded, missed
):
    inputs = write_inputs(
        tmp_path / "inputs",
        source_users=ACCOUNTS[:2],
        player_raw=map(load, loaded.split()),
    )
    recover_missed_accounts(spark, inputs, root=warehouse.root.path)
    folders = [warehouse.drops / name for name in warehouse.drops.names()]
    assert len(folders) == len(missed)
    assert_rows_equal(read_drops(spark, folders).select("id"), zip(missed))


def test_completeness_reports_partial_load_despite_later_complete_drop(spark, tmp_path):
    window = {
        "window_start": at("2025-03-01"),
        "window_end": at("2025-05-01"),
        "run_status": "SUCCEEDED",
    }
    runs = [
        window | {"run_id": run_id, "output_path": path}
        for run_id, path in enumerate(["cut", "whole", None])
    ]
    loads = [
        load(id, _file_name=f"{drop}/a.csv")
        for drop in ("cut", "whole")
        for id in ("march", "march", "stranger")
    ]
    loads.append(load("april", _file_name="whole/b.csv"))
    inputs = write_inputs(
        tmp_path, source_users=ACCOUNTS, extract_runs=runs, player_raw=loads
    )
    assert_rows_equal(
        drop_completeness(spark, inputs),
        [(0, "cut", 2, 1, 1), (1, "whole", 2, 2, 0), (2, None, 2, 0, 2)],
    )
