from rosterlake import layers
from rosterlake.plans import merges
from rosterlake.plans.monitoring import estimate_distinct_players, update_daily_sketches
from tests.support import assert_rows_equal, landing_rows, load


def test_watermark_merge_excludes_boundary_and_is_idempotent(spark, warehouse):
    target = warehouse.table(layers.INCREMENTAL)
    initial_loads = [load("1", "2025-06-01"), load(None, "2025-06-01")]
    new_loads = [
        load("1", "2025-06-02", city=None),
        load(None, "2025-06-02"),
        load("tied", "2025-06-01"),
        load("x", None),
    ]
    merges.merge_since_watermark(target, landing_rows(spark, *initial_loads))
    for _ in range(2):
        merges.merge_since_watermark(
            target, landing_rows(spark, *initial_loads, *new_loads)
        )
        assert_rows_equal(
            target.read().select("player_id", "city"),
            [("1", None), (None, "Alba"), (None, "Alba")],
        )
    skipped_df = merges.find_loads_skipped_by_watermark(
        landing_rows(spark, *initial_loads, *new_loads), target.read()
    )
    assert_rows_equal(
        skipped_df.select("player_id", "loss_kind", "healed_later"),
        [("tied", "missing", False)],
    )


def test_merge_if_newer_handles_out_of_order_and_replayed_batches(spark, warehouse):
    old_batch = [
        load("1", "2025-06-01", city="old", _file_name="z"),
        load("2", "2025-06-01", _file_name="z"),
        load(None),
    ]
    new_batch = [
        load("1", "2025-06-02", city="new", _file_name="a"),
        load("1", None, _file_name="a"),
    ]
    for scenario, batches in {
        "in order": [old_batch, new_batch],
        "late and replayed": [new_batch, old_batch, new_batch],
    }.items():
        environment = warehouse.environment(scenario)
        for batch in batches:
            merges.merge_if_newer(environment, landing_rows(spark, *batch))
        target_df = (
            environment.table(merges.LATEST_PLAYERS)
            .read()
            .select("player_id", "city", "merge_action")
        )
        assert_rows_equal(
            target_df, [("1", "new", "inserted"), ("2", "Alba", "inserted")]
        )
        assert_rows_equal(
            environment.table(merges.UNMERGEABLE_LOADS).read().select("id"),
            [(None,), ("1",)],
        )


def test_daily_sketches_update_incrementally(spark, warehouse):
    update_daily_sketches(
        warehouse, landing_rows(spark, load("1", "2025-06-01"), load("", "2025-06-02"))
    )
    sketches_df = update_daily_sketches(
        warehouse, landing_rows(spark, load("", "2025-06-08"), load("3", "2025-06-08"))
    )
    assert_rows_equal(
        estimate_distinct_players(sketches_df).drop("load_date"),
        [(1, 1, 1, 1), (1, 1, 2, 2), (2, 2, 2, 3)],
    )
