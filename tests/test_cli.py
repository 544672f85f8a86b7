import json
from pathlib import Path

import pytest

from rosterlake import layers
from rosterlake.cli import main
from rosterlake.jobs import JOBS
from rosterlake.streaming.players import ALERTS
from tests.support import (
    make_account_row,
    assert_rows_equal,
    landing_rows,
    load,
    write_inputs,
)


def test_daily_pipeline_steps_run_individually(warehouse, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "inputs",
        source_users=[make_account_row("1", "2025-06-30 20:00", national_id=None)],
    )
    root_args = ["--root", warehouse.root.path]
    clock_args = ["--clock", "2025-06-30T19:00-05:00"]
    assert main(["extract", *root_args, *clock_args, "--data", input_dir]) == 0
    assert warehouse.drops.names() == ["dwh_player_20250701_000000"]
    gate_commands = [["gate"], ["gate", "--own-drop", *clock_args]]
    assert [main([*gate_command, *root_args]) for gate_command in gate_commands] == [
        1,
        1,
    ]
    for command in (
        ["load"],
        *gate_commands,
        ["build", *clock_args],
        ["test"],
        ["snapshot", *clock_args],
        ["follow", "alerts"],
    ):
        assert main([*command, *root_args]) == 0
    assert main(["show", layers.HISTORY.name, *root_args]) == 0
    assert capsys.readouterr().out.endswith("1 rows\n")
    assert warehouse.table(ALERTS).read().count() == 1

    arrivals_df = JOBS["file_arrival_check"](warehouse.spark, warehouse.root.path)
    assert_rows_equal(
        arrivals_df.select("files_loaded", "rows_loaded", "arrived"), [(1, 1, True)]
    )
    assert JOBS["history_integrity_audit"](
        warehouse.spark, warehouse.root.path
    ).isEmpty()


def test_failed_data_test_returns_exit_code_one(spark, warehouse, tmp_path):
    warehouse.table(layers.LANDING).append(
        landing_rows(spark, load(None, "2025-07-01"))
    )
    input_dir = write_inputs(tmp_path / "inputs")
    assert (
        main(
            [
                "daily",
                "--root",
                warehouse.root.path,
                "--clock",
                "2025-07-01",
                "--data",
                input_dir,
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        "run_declared_checks",
        "run_declared_model_checks",
        "run_data_tests",
        "check_no_minor_in_dimension",
    ],
)
def test_validation_job_exit_code_reflects_result(spark, tmp_path, job):
    rules = [{"rule_id": 1, "rule_kind": "not_null", "column_name": "id"}]
    passing_rows = [load("1", "2025-05-01", email="only@warning")]
    for exit_code, raw_rows in enumerate(
        [passing_rows, [*passing_rows, load(None), load("1", birth_date="2015-01-01")]]
    ):
        input_dir = write_inputs(
            tmp_path / str(exit_code), player_raw=raw_rows, check_rules=rules
        )
        assert main(["job", job, "--data", input_dir]) == exit_code


def test_live_tables_support_refresh_publish_custom_rules_and_maintenance(
    spark, warehouse, tmp_path, capsys
):
    root_args = ["--root", warehouse.root.path]
    rules_path = tmp_path / "rules.json"
    rule = {
        "model": "mart",
        "column_name": "total_jugadores",
        "rule_kind": "accepted_range",
        "max_value": 1,
    }
    rules_path.write_text(json.dumps(rule))
    for exit_code, id in enumerate("12"):
        warehouse.table(layers.LANDING).append(landing_rows(spark, load(id)))
        main(["refresh", *root_args])
        main(["publish", *root_args, *([] if exit_code else ["--name", "live"])])
        assert main(["test", *root_args, "--rules", str(rules_path)]) == exit_code
    assert main(["maintain", *root_args, "--keep-builds", "1"]) == 0
    assert (
        "live_gold.dim_players" in capsys.readouterr().out
        and spark.table("live_gold.dim_players").count() == 2
    )


def test_jobs_can_be_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    input_dir = write_inputs(tmp_path / "inputs", player_raw=[load("1", "2025-06-01")])
    output_dir = str(tmp_path / "result")
    main(
        [
            "job",
            "load_freshness_gate",
            "--data",
            input_dir,
            "--clock",
            "2025-06-01T00:09",
            "--output",
            output_dir,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_dir).select("gate_open"), [(True,)])
    with pytest.raises(SystemExit, match="takes no --root"):
        main(["job", "load_freshness_gate", "--data", input_dir, "--root", output_dir])


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}`" not in job_docs] == []


def test_release_goes_through_dev_warehouse(spark, warehouse):
    dev_warehouse = warehouse.environment("dev")
    warehouse.table(layers.LANDING).append(landing_rows(spark, load("1")))
    assert (
        main(
            [
                "release",
                "--root",
                warehouse.root.path,
                "--dev-root",
                dev_warehouse.root.path,
            ]
        )
        == 0
    )
    assert [
        environment.table(layers.DIMENSION).read().count()
        for environment in (dev_warehouse, warehouse)
    ] == [1, 1]
    assert [
        environment.table(layers.HISTORY).exists()
        for environment in (dev_warehouse, warehouse)
    ] == [False, True]
