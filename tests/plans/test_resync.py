import pytest

from rosterlake import layers, schemas
from rosterlake.plans import resync
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.extract import select_in_scope_accounts
from tests.support import (
    make_account_row,
    assert_rows_equal,
    create_df,
    landing_rows,
    load,
)


def source(spark, **overrides_by_id: dict):
    accounts = [
        make_account_row(id, "2025-01-01 10:00", verified=True, **overrides)
        for id, overrides in overrides_by_id.items()
    ]
    return select_in_scope_accounts(create_df(spark, schemas.SOURCE_USERS, accounts))


def test_resync_propagates_status_change_to_gold_once_after_build_failure(
    spark, warehouse, monkeypatch
):
    landing = warehouse.table(layers.LANDING)
    blocked_fields = {"regulatory_status": "BLOQUEADO", "city": None}
    landing.append(
        landing_rows(spark, load("same"), load("blocked"), load("by_hand", None))
    )
    accounts_df = source(
        spark,
        same={"alias": ""},
        blocked=blocked_fields,
        by_hand=blocked_fields,
        never_loaded={},
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(resync, "build_models", lambda *_: 1 // 0)
        resync.resync_accounts(warehouse, accounts_df, AS_OF)

    outcome = resync.resync_accounts(warehouse, accounts_df, AS_OF)
    expected = [(id, ["city", "regulatory_status"], 2) for id in ("blocked", "by_hand")]
    assert_rows_equal(
        outcome.changed.select("id", "changed_columns", "old_status_code"), expected
    )
    assert outcome.still_stale == 1 and landing.read().count() == 5
    statuses_df = (
        warehouse.table(layers.DIMENSION).read().select("player_id", "status_code")
    )
    assert_rows_equal(statuses_df, [("same", 2), ("blocked", 4), ("by_hand", 2)])


def test_resync_without_changes_writes_no_drop(spark, warehouse):
    warehouse.table(layers.LANDING).append(landing_rows(spark, load("same")))
    assert resync.resync_accounts(
        warehouse, source(spark, same={}), AS_OF
    ).changed.isEmpty()
    assert not warehouse.drops.names()
