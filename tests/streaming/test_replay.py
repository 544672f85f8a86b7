from pathlib import Path

import pytest

from rosterlake import cross_checks, layers
from rosterlake.jobs import JOBS
from rosterlake.plans.maintenance import maintain
from rosterlake.sources.inputs import read_input
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    failing_rename,
    landing_rows,
    load,
    run_sql,
    write_inputs,
)


@pytest.mark.parametrize("job", ["stream_city_mart", "stream_notice_load_match"])
def test_multi_file_table_is_streamed_in_batches_without_copying(
    spark, warehouse, tmp_path, job
):
    single_file_dir = write_inputs(tmp_path / "single", **generate_edge_case_tables())
    multi_file_dir = str(tmp_path / "several")
    read_input(spark, single_file_dir, "player_raw").repartition(6).write.parquet(
        f"{multi_file_dir}/player_raw.parquet"
    )
    read_input(spark, single_file_dir, "file_notices").write.parquet(
        f"{multi_file_dir}/file_notices.parquet"
    )

    result_df = JOBS[job](spark, multi_file_dir, root=warehouse.root.path)
    assert_rows_equal(
        result_df, run_sql(single_file_dir, cross_checks.load_statement(job))[1]
    )
    assert not list(tmp_path.glob("warehouse/replay/*/player_raw"))
    assert len(list(tmp_path.glob("warehouse/checkpoints/*/commits/[0-9]*"))) >= 3


def test_replay_is_idempotent(spark, warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs", player_raw=[load(str(i)) for i in range(20)]
    )
    for _ in range(2):
        windows_df = JOBS["stream_load_windows"](
            spark, input_dir, root=warehouse.root.path
        )
        assert_rows_equal(windows_df.select("loaded_rows"), [(20,), (20,)])


def test_streaming_job_reads_warehouse_incrementally(spark, warehouse):
    for expected_count in (1, 2):
        warehouse.table(layers.LANDING).append(landing_rows(spark, load("1")))
        windows_df = JOBS["stream_load_windows"](
            spark, warehouse.root.path, root=warehouse.root.path
        )
        assert_rows_equal(
            windows_df.select("loaded_rows"), [(expected_count,), (expected_count,)]
        )


def run_stream_load(spark, data_dir: str, warehouse) -> int:
    return (
        JOBS["stream_load_windows"](spark, data_dir, root=warehouse.root.path)
        .first()
        .loaded_rows
    )


def test_counts_all_rows_as_input_files_are_added(spark, warehouse, tmp_path):
    for num_new_files, expected_count in [(1, 10), (1, 20), (2, 40)]:
        df = landing_rows(spark, *(load(str(i)) for i in range(10 * num_new_files)))
        df.repartition(num_new_files).write.parquet(
            f"{tmp_path}/inputs/player_raw.parquet", mode="append"
        )
        assert run_stream_load(spark, f"{tmp_path}/inputs", warehouse) == expected_count


def test_rewritten_single_file_input_raises(spark, warehouse, tmp_path):
    assert (
        run_stream_load(
            spark, write_inputs(tmp_path / "inputs", player_raw=[load("1")]), warehouse
        )
        == 1
    )
    with pytest.raises(ValueError, match="has changed"):
        run_stream_load(
            spark,
            write_inputs(tmp_path / "inputs", player_raw=[load("1"), load("2")]),
            warehouse,
        )


def test_uncommitted_append_is_not_visible_to_streams(spark, warehouse, monkeypatch):
    landing = warehouse.table(layers.LANDING)
    df = landing_rows(spark, load("1"))
    with failing_rename("-added-"):
        landing.append(df, "batch")
    writer_without_marker = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(
        (landing.folder / "table_version=00000002-added-batch").path
    )
    assert (
        len(list(Path(landing.folder.path).glob("*/*.parquet"))) == 2
        and not landing.exists()
    )

    landing.append(df, "batch")
    assert (
        run_stream_load(spark, warehouse.root.path, warehouse)
        == landing.read().count()
        == 1
    )


def test_existing_and_new_streams_read_rows_exactly_once_after_compaction_and_expiry(
    spark, warehouse
):
    for expected_count in (2, 4):
        for id in "12":
            warehouse.table(layers.LANDING).append(landing_rows(spark, load(id)))
        maintain(warehouse)
        assert run_stream_load(spark, warehouse.root.path, warehouse) == expected_count
    assert (
        run_stream_load(spark, warehouse.root.path, warehouse.environment("later")) == 4
    )
