"""Stream recovery tests: an initial batch, then late data, with a crash between the write and the checkpoint commit."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import expr, format_string, input_file_name
from pyspark.sql.streaming import DataStreamWriter

from rosterlake import layers, schemas
from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.live_mart import LIVE_MART, MART_CONTRIBUTIONS
from rosterlake.sources.tables import TableSpec
from rosterlake.streaming import gold, loads, players
from tests.support import (
    assert_rows_equal,
    at,
    failing_after_write,
    create_df,
    landing_rows,
    load,
    count_scanned_rows,
)


@pytest.fixture
def survive(spark, warehouse):
    def run_with_recovery(
        follow, spec: TableSpec, initial_rows: list[dict], late_rows: list[dict]
    ):
        landing = warehouse.table(layers.LANDING)
        landing.append(landing_rows(spark, *initial_rows))
        follow(warehouse, landing.read_stream()).awaitTermination()
        landing.append(landing_rows(spark, *late_rows))
        with failing_after_write(spec):
            follow(warehouse, landing.read_stream()).awaitTermination()
        follow(warehouse, landing.read_stream()).awaitTermination()
        return warehouse.table(spec).read()

    return run_with_recovery


def test_staging_ignores_older_rows_and_deduplicates_null_ids(survive):
    initial = [load("1", "2025-06-02", city="kept"), load(None, "2025-06-01")]
    late = [load("1", "2025-06-01"), load(None, None, city="by hand")]
    staging = survive(players.follow_staging, players.LIVE_STAGING, initial, late)
    assert_rows_equal(
        staging.select("player_id", "city"), [("1", "kept"), (None, "by hand")]
    )


def test_history_inserts_late_rows_in_chronological_order(survive):
    initial = [
        load("1", "2025-06-02", city="b"),
        load("1", "2025-06-04", city="replaced"),
    ]
    late = [
        load("1", f"2025-06-0{day}", city=city)
        for day, city in [(1, "a"), (3, "c"), (4, "d")]
    ]
    history = survive(players.follow_history, players.LIVE_HISTORY, initial, late)
    assert_rows_equal(
        history.selectExpr("city", "day(valid_from)", "day(valid_to)"),
        [("a", 1, 2), ("b", 2, 3), ("c", 3, 4), ("d", 4, None)],
    )


def test_mart_retracts_previous_contribution_of_updated_player(warehouse, survive):
    initial = [load("moves", city="Ica"), load("leaves"), load("stays", "2025-06-03")]
    late = [
        load("moves", "2025-06-02", verified="no"),
        load("leaves", None, email=None),
        load("stays", city="Ica"),
    ]
    survive(
        partial(players.follow_mart, clock=AS_OF), MART_CONTRIBUTIONS, initial, late
    )
    assert_rows_equal(
        warehouse.table(LIVE_MART).read().to(schemas.CITY_MART),
        [("Alba", 14, 2, 1, 181.0)],
    )


def test_alerts_are_not_duplicated_or_retracted(survive):
    initial = [load("1", national_id=None, _file_name="first")]
    late = [
        load("1", national_id="", birth_date="2015-01-01", _file_name="second"),
        load("1", "2025-06-30"),
    ]
    alerts = survive(players.follow_alerts, players.ALERTS, initial, late)
    assert_rows_equal(
        alerts.select("reason", "_file_name"),
        [("no_document", "first"), ("minor", "second")],
    )


def test_windows_include_rows_arriving_months_late(survive):
    initial = [load("1", "2025-03-09 02:30"), load("1", "2025-06-01 00:14")]
    late = [load(None, "2025-03-09 02:29:59")]
    windows = survive(loads.follow_load_windows, loads.LOAD_WINDOWS, initial, late)
    assert_rows_equal(
        windows.selectExpr("minute(window_start)", "loaded_rows", "null_id_rows"),
        [(20, 1, 1), (25, 2, 1), (30, 1, 0), (5, 1, 0), (10, 1, 0)],
    )


def test_replayed_records_are_deduplicated(survive):
    original = load(None, "2025-04-01", _file_row=1)
    late = [
        original | {"_loaded_at": None},
        original | {"_file_row": 2},
        original | {"alias": ""},
    ]
    deduped_df = survive(
        loads.follow_distinct_records, loads.DISTINCT_RECORDS, [original], late
    )
    assert_rows_equal(
        deduped_df.select("_file_row", "alias"), [(1, None), (2, None), (1, "")]
    )


def test_large_batch_is_split_across_more_tasks(survive, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(loads, "RECORDS_PER_TASK", 50)
    records = [load("1", _file_row=row_number) for row_number in range(400)]
    deduped_df = survive(
        loads.follow_distinct_records,
        loads.DISTINCT_RECORDS,
        records[:200] * 2,
        records,
    )
    assert_rows_equal(deduped_df.select("_file_row"), zip(range(400)))
    rows_per_file = (
        deduped_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(row_count for _, row_count in rows_per_file.collect()) < 75


def test_late_row_merges_two_bursts(survive):
    initial = [
        load("1", f"2025-06-01 {time}")
        for time in ("00:00", "12:00", "18:00:00.000001")
    ]
    bursts = survive(
        loads.follow_bursts, loads.LOAD_BURSTS, initial, [load("1", "2025-06-01 06:00")]
    )
    spans = bursts.selectExpr(
        "hour(first_loaded_at)", "hour(last_loaded_at)", "loaded_rows"
    )
    assert_rows_equal(spans, [(0, 12, 3), (18, 18, 1)])


def test_late_rows_loaded_within_deadline_clear_overdue_notice(
    spark, warehouse, survive
):
    notices = warehouse.table(TableSpec("raw", "notices", schemas.FILE_NOTICES))
    file = load("1")["_file_name"]
    notice = {
        "notice_id": 1,
        "event_time": at("2025-06-01"),
        "event_name": "ObjectCreated:Put",
        "object_key": file,
    }
    notices.append(create_df(spark, schemas.FILE_NOTICES, [notice, notice]))

    def follow(warehouse, rows):
        return loads.follow_notices(warehouse, notices.read_stream(), rows)

    past_deadline = [load("1", "2025-06-01 00:10:01")]
    within_deadline = [load("1", "2025-06-01 00:10")] * 2
    survive(follow, loads.FILE_LOADS, past_deadline, within_deadline)
    outcomes = warehouse.table(loads.NOTICE_OUTCOMES).read()
    assert_rows_equal(
        outcomes.select("rows_in_time", "first_loaded_at", "overdue"),
        [(2, at("2025-06-01 00:10"), False)],
    )


def test_running_stream_processes_new_rows(spark, warehouse):
    landing = warehouse.table(layers.LANDING)
    query = players.follow_alerts(
        warehouse, landing.read_stream(), every=timedelta(milliseconds=200)
    )
    try:
        for player_id in "12":
            landing.append(landing_rows(spark, load(player_id, national_id=None)))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        warehouse.table(players.ALERTS).read().select("player_id"), [("1",), ("2",)]
    )


@pytest.mark.parametrize("follow", [loads.follow_load_windows, players.follow_staging])
def test_starting_stream_does_not_modify_shared_session_config(
    spark, warehouse, follow, monkeypatch
):
    original_conf = spark.conf.getAll
    captured_confs = []
    original_start = DataStreamWriter.start

    def spy_start(*args, **kwargs):
        captured_confs.append(spark.conf.getAll)
        return original_start(*args, **kwargs)

    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    follow(warehouse, warehouse.table(layers.LANDING).read_stream()).awaitTermination()
    assert captured_confs == [original_conf] == [spark.conf.getAll]


def test_running_stream_uses_current_time_for_each_batch(spark, warehouse, monkeypatch):
    landing = warehouse.table(layers.LANDING)
    trigger_interval = timedelta(milliseconds=200)
    query_factories = (players.follow_staging, players.follow_mart)
    queries = [
        follow(warehouse, landing.read_stream(), every=trigger_interval)
        for follow in query_factories
    ]
    try:
        for player_id, day in [("1", "2031-01-01"), ("2", "2031-01-11")]:
            monkeypatch.setattr(players, "utc_now", partial(at, f"{day} 12:00"))
            landing.append(
                landing_rows(spark, load(player_id, created_date=f"{day} 10:00:00"))
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(
        warehouse.table(players.LIVE_STAGING).read().select("flag_fecha_futura"),
        [(False,), (False,)],
    )
    assert_rows_equal(
        warehouse.table(LIVE_MART).read().select("promedio_dias_como_jugador"), [(5.0,)]
    )


def test_refresh_without_new_rows_updates_all_published_tables(spark, warehouse):
    landing = warehouse.table(layers.LANDING)
    landing.append(
        landing_rows(
            spark,
            load("1", created_date="2025-06-20 10:00:00", national_id=None),
            load("2"),
        )
    )
    for clock in (at("2025-06-10"), AS_OF):
        gold.refresh_gold(warehouse, landing.read_stream(), clock)
        staging = models.build_current_players(landing.read(), clock)
        dimension = models.dimension(staging, clock)
        expected_dfs = [
            staging,
            dimension,
            models.compliance_exceptions(staging),
            models.city_mart(dimension),
        ]
        for spec, expected_df in zip(gold.PUBLISHED_TABLES, expected_dfs, strict=True):
            assert_rows_equal(warehouse.table(spec).read(), expected_df)


def follow_notices_of_loads(warehouse, rows):
    notice_exprs = [
        "_file_row AS notice_id",
        "_loaded_at AS event_time",
        "_file_name AS object_key",
    ]
    return loads.follow_notices(
        warehouse,
        rows.selectExpr(*notice_exprs, "'ObjectCreated:Put' AS event_name"),
        rows,
    )


@pytest.mark.parametrize(
    "follow",
    [players.follow_history, players.follow_mart, players.follow_alerts]
    + [loads.follow_bursts, loads.follow_distinct_records, follow_notices_of_loads],
)
def test_batch_with_existing_and_new_player_scans_small_fraction_of_state(
    spark, warehouse, follow, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    landing = warehouse.table(layers.LANDING)
    state_size = 200_000

    def ingest_ids(ids_expr: str) -> None:
        df = landing_rows(spark, load("", national_id=None)).withColumn(
            "_file_row", expr(f"explode({ids_expr})")
        )
        formats = {"id": "%07d", "_file_name": "landing/players/%07d.csv"}
        landing.append(
            df.withColumns(
                {name: format_string(fmt, "_file_row") for name, fmt in formats.items()}
            )
        )
        follow(warehouse, landing.read_stream()).awaitTermination()

    ingest_ids(f"sequence(1L, {state_size})")
    assert (
        0
        < count_scanned_rows(spark, lambda: ingest_ids(f"array(7L, {state_size + 1})"))
        < state_size / 10
    )
