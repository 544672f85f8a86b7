import pytest

from rosterlake import layers, schemas
from rosterlake.functions.paths import format_path_timestamp
from rosterlake.operators import scd2
from rosterlake.plans import history, models
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.history_reports import (
    FIRST_DAY,
    LAST_DAY,
    compute_daily_population,
    find_integrity_issues,
)
from rosterlake.plans.reloads import remove_redundant_reloads
from rosterlake.sources.scratch import materialize
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_account_row,
    assert_rows_equal,
    at,
    create_df,
    landing_rows,
    load,
    write_inputs,
)

MAY, JUNE = at("2025-05-01"), at("2025-06-01")


def make_version_row(
    player_id: str | None, valid_from: str | None, valid_to: str | None = None
) -> dict:
    return {
        "player_id": player_id,
        "scd_id": "stored",
        "valid_from": at(valid_from),
        "valid_to": at(valid_to),
    }


@pytest.fixture
def snapshots(warehouse):
    return warehouse.table(layers.HISTORY)


def test_snapshot_versions_reloads_ignores_reruns_and_keeps_absent_players_open(
    spark, snapshots
):
    may_df = models.build_current_players(
        landing_rows(
            spark, load("reloaded", "2025-05-01"), load("absent", "2025-05-01")
        )
    )
    june_df = models.build_current_players(
        landing_rows(spark, load("reloaded", "2025-06-01"))
    )
    for staging_df, run_time in [
        (may_df, MAY),
        (june_df, JUNE),
        (june_df, JUNE),
        (june_df, AS_OF),
        (may_df, at("2025-08-01")),
    ]:
        history.take_snapshot(snapshots, staging_df, run_time)
    intervals = [
        ("reloaded", MAY, JUNE),
        ("reloaded", JUNE, None),
        ("absent", MAY, None),
    ]
    assert_rows_equal(
        snapshots.read().select("player_id", "valid_from", "valid_to"), intervals
    )
    assert find_integrity_issues(snapshots.read()).isEmpty()


def test_snapshot_with_same_run_time_records_only_newer_loads(spark, snapshots):
    initial_loads = [load("1", "2025-05-01"), load(None, "2025-05-01")]
    all_loads = [
        *initial_loads,
        load("1", "2025-06-01", regulatory_status="BLOQUEADO"),
        load("2", "2025-06-01"),
    ]
    for loads in (initial_loads, all_loads, all_loads):
        history.take_snapshot(
            snapshots, models.build_current_players(landing_rows(spark, *loads)), AS_OF
        )
    intervals = [
        ("1", MAY, JUNE),
        ("1", JUNE, None),
        ("2", JUNE, None),
        (None, MAY, None),
    ]
    assert_rows_equal(
        snapshots.read().select("player_id", "valid_from", "valid_to"), intervals
    )


def test_snapshot_does_not_rewrite_closed_versions(spark, snapshots):
    closed_versions = [
        make_version_row("1", f"2025-04-{day:02}", f"2025-04-{day + 1:02}")
        for day in range(1, 30)
    ]
    snapshots.seed(
        create_df(
            spark,
            schemas.STATUS_HISTORY,
            [*closed_versions, make_version_row("1", "2025-05-01")],
        )
    )
    history.take_snapshot(
        snapshots,
        models.build_current_players(landing_rows(spark, load("1", "2025-06-01"))),
        AS_OF,
    )
    assert_rows_equal(
        snapshots.written_as(format_path_timestamp(AS_OF)).select(
            "valid_from", "valid_to"
        ),
        [(MAY, JUNE), (JUNE, None)],
    )
    assert snapshots.read().count() == len(closed_versions) + 2


def test_scd_ids_distinguish_null_empty_and_null_string_keys(spark):
    loads_df = landing_rows(
        spark,
        *(
            load(id, loaded_at)
            for id in (None, "", "null")
            for loaded_at in (None, "2025-06-01")
        ),
    )
    assert (
        scd2.new_versions(loads_df, "id", "_loaded_at")
        .select("scd_id")
        .dropna()
        .distinct()
        .count()
        == 6
    )


def test_deleted_accounts_are_closed_once(spark, warehouse, snapshots, tmp_path):
    versions = [make_version_row(id, "2025-05-01") for id in ("kept", "gone", None)] + [
        make_version_row("gone", "2025-07-01")
    ]
    inputs = write_inputs(
        tmp_path / "inputs",
        status_history=versions,
        source_users=[make_account_row("kept", None)],
    )
    for expected in ([("gone", MAY, AS_OF)], []):
        result_df = history.history_close_deleted(
            spark, inputs, root=warehouse.root.path
        )
        assert_rows_equal(
            result_df.filter("closed_now").select(
                "player_id", "valid_from", "valid_to"
            ),
            expected,
        )
        assert_rows_equal(result_df.drop("closed_now"), snapshots.read())


def test_history_backfill_is_idempotent(spark):
    history_df = create_df(
        spark,
        schemas.STATUS_HISTORY,
        [make_version_row("1", "2025-05-01"), make_version_row("1", "2025-07-01")],
    )
    loads_df = landing_rows(spark, load("1", "2025-05-01"), load("1", "2025-06-01"))
    backfilled_df = history.backfill_history(history_df, loads_df)
    expected = [(MAY, JUNE, "stored"), (JUNE, AS_OF, "added"), (AS_OF, None, "stored")]
    assert_rows_equal(
        backfilled_df.select("valid_from", "valid_to", "origin"), expected
    )
    assert_rows_equal(
        history.backfill_history(backfilled_df, loads_df).drop("origin"),
        backfilled_df.drop("origin"),
    )


def test_merging_unchanged_versions_preserves_daily_population(spark):
    history_df = create_df(
        spark, schemas.STATUS_HISTORY, generate_edge_case_tables()["status_history"]
    ).filter(scd2.has_key_and_start("player_id"))
    merged_df = materialize(
        scd2.merge_unchanged(history_df, "player_id", schemas.TRACKED_COLUMNS)
    )
    assert merged_df.count() < history_df.distinct().count()
    assert_rows_equal(
        compute_daily_population(merged_df, FIRST_DAY, LAST_DAY),
        compute_daily_population(history_df, FIRST_DAY, LAST_DAY),
    )


def test_removing_redundant_reloads_preserves_staging_and_is_idempotent(spark):
    loads_df = create_df(
        spark, schemas.LANDING, generate_edge_case_tables()["player_raw"]
    )
    compacted_df = materialize(remove_redundant_reloads(loads_df))
    assert_rows_equal(
        models.build_current_players(compacted_df),
        models.build_current_players(loads_df),
    )
    assert_rows_equal(remove_redundant_reloads(compacted_df), compacted_df)
