"""Check the physical plans of the core jobs for scalability regressions."""

import re

import pytest

from rosterlake.plans import arrivals, extract, history, models
from rosterlake.plans.clocks import AS_OF
from rosterlake.sources.accounts import ExportedAccounts
from rosterlake.sources.inputs import read_input
from tests.support import load, get_physical_plan, write_inputs


@pytest.fixture
def inputs(tmp_path) -> str:
    return write_inputs(tmp_path, player_raw=[load("1")])


def get_plan_operators(plan: str) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


def test_bronze_cast_uses_no_shuffle_or_python_udf(spark, inputs):
    plan = get_physical_plan(
        models.cast_to_bronze(read_input(spark, inputs, "player_raw"))
    )
    assert set(get_plan_operators(plan)) == {"Scan", "ColumnarToRow", "Project"}


def test_staging_applies_window_group_limit_before_single_shuffle(spark, inputs):
    operators = get_plan_operators(
        get_physical_plan(models.read_players(spark, inputs))
    )
    assert operators.count("Exchange") == 1 and operators.index(
        "WindowGroupLimit"
    ) < operators.index("Exchange")


def test_city_mart_prunes_unused_columns(spark, inputs):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(models.city_mart(models.read_dimension(spark, inputs))),
    )[1]
    expected_columns = "id birth_date email city created_date currency verified _file_name _loaded_at _file_row"
    assert re.findall(r"(\w+):", read_schema) == expected_columns.split()


def test_extract_pushes_down_filters(spark, inputs):
    accounts_df = ExportedAccounts(spark, inputs).created_between(
        AS_OF - extract.WINDOW, AS_OF
    )
    pushed_filters = re.search(
        r"PushedFilters: .*",
        get_physical_plan(extract.select_in_scope_accounts(accounts_df)),
    )[0]
    for condition in (
        "GreaterThanOrEqual(created_date",
        "LessThan(created_date",
        "EqualTo(company",
        "In(currency",
    ):
        assert condition in pushed_filters


def test_history_window_functions_share_one_shuffle(spark, inputs):
    history_df = history.build_change_only_history(
        read_input(spark, inputs, "player_raw")
    )
    assert get_plan_operators(get_physical_plan(history_df)).count("Exchange") == 1


def test_freshness_gate_audit_uses_equi_joins(spark, inputs):
    operators = get_plan_operators(
        get_physical_plan(arrivals.freshness_gate_audit(spark, inputs))
    )
    assert not {"BroadcastNestedLoopJoin", "CartesianProduct"} & set(operators)
