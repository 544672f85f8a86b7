from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from rosterlake import layers, schemas
from rosterlake.plans.build import MODELS, BuildError, build_models
from rosterlake.plans.clocks import AS_OF
from rosterlake.plans.input_checks import run_rule_checks
from rosterlake.plans.model_checks import check_models, check_models_by_rules
from tests.support import assert_rows_equal, create_df, landing_rows, load


def test_model_failure_skips_only_downstream_models_and_preserves_existing_rows(
    spark, warehouse
):
    def fail(rows, clock):
        raise ValueError("made to fail")

    build_models(warehouse, landing_rows(spark, load("1")), AS_OF)
    patched_models = [
        replace(m, derive=fail) if m.spec is layers.DIMENSION else m for m in MODELS
    ]
    loads_df = landing_rows(
        spark, load("1"), load("2", "2025-06-02", city="Ica", national_id=None)
    )
    with pytest.raises(BuildError) as excinfo:
        build_models(warehouse, loads_df, AS_OF, patched_models)

    assert list(excinfo.value.failed) == [
        layers.DIMENSION.name
    ] and excinfo.value.skipped == [layers.CITY_MART.name]
    assert [warehouse.table(model.spec).read().count() for model in MODELS] == [
        2,
        2,
        2,
        1,
        1,
        1,
    ]
    assert spark.sql("SELECT * FROM warehouse_silver_stg_player_data").count() == 2
    assert warehouse.root.names() == ["bronze", "gold", "silver"]


def test_all_twelve_data_tests_detect_invalid_data(spark, warehouse):
    codes = dict.fromkeys(["national_id_type_code", "currency_code", "gender_code"], 9)
    flags = {"flag_email_invalido": False, "flag_menor_de_edad": True}
    invalid_row = (
        {"player_id": "1", "email": "a@bxcom", "edad_al_registro": -1} | codes | flags
    )
    table_data = [
        (layers.STAGING, [invalid_row, invalid_row, {}]),
        (layers.DIMENSION, [invalid_row, invalid_row, invalid_row, {}]),
        (layers.EXCEPTIONS, [{}]),
        (layers.CITY_MART, [{"total_jugadores": -1}]),
    ]
    for spec, rows in table_data:
        warehouse.table(spec).replace(create_df(spark, spec.schema, rows))

    report = check_models(warehouse)
    assert not report.passed and (len(report.errors), len(report.warnings)) == (10, 2)
    result_df = report.rows.filter("failures != 1").select(
        "test_kind", "failures", "status"
    )
    assert_rows_equal(
        result_df,
        [
            ("match_regex", 2, "warn"),
            ("accepted_range", 2, "warn"),
            ("no_minors", 3, "error"),
        ],
    )


@pytest.mark.parametrize("pattern", ["[a-", "a)(b", "*"])
def test_invalid_regex_does_not_affect_other_rules(spark, warehouse, pattern):
    rules = [
        {
            "rule_id": 1,
            "rule_kind": "match_regex",
            "column_name": "id",
            "pattern": pattern,
        },
        {
            "rule_id": 2,
            "rule_kind": "not_null",
            "column_name": "id",
            "severity": "warn",
        },
    ]
    rules_df = create_df(spark, schemas.CHECK_RULES, rules)
    loads_df = landing_rows(spark, load(None), load("1"))
    report = run_rule_checks(warehouse, loads_df, rules_df)
    assert_rows_equal(
        report.rows, [(1, "error", None, None, "invalid"), (2, "warn", 2, 1, "warn")]
    )
    assert report.passed
    assert run_rule_checks(
        warehouse, loads_df, rules_df.withColumn("severity", lit("error"))
    ).errors == ["rule 2"]


def test_large_rule_set_returns_one_result_per_rule(spark, warehouse):
    rules = [
        {"rule_id": n, "rule_kind": "not_null", "column_name": ["id", "alias"][n % 2]}
        for n in range(2500)
    ]
    report = run_rule_checks(
        warehouse,
        landing_rows(spark, load("1")),
        create_df(spark, schemas.CHECK_RULES, rules),
    )
    assert_rows_equal(
        report.rows.select("rule_id", "failures"), [(n, n % 2) for n in range(2500)]
    )


def test_rules_compare_typed_columns_by_value_or_as_strings(spark, warehouse):
    players = [
        load("1", created_date="2025-07-04 00:00:00"),
        load("2", verified="no", currency="USD"),
    ]
    build_models(warehouse, landing_rows(spark, *players), AS_OF)
    cases = [
        ("dimension", "dias_como_jugador", "accepted_range", {"min_value": -3}, 2, 0),
        ("dimension", "dias_como_jugador", "accepted_range", {"min_value": -2}, 2, 1),
        (
            "mart",
            "promedio_dias_como_jugador",
            "accepted_range",
            {"max_value": 180},
            2,
            1,
        ),
        (
            "staging",
            "currency_code",
            "accepted_values",
            {"accepted": ["14", "04", "four"]},
            2,
            1,
        ),
        ("staging", "birth_date", "match_regex", {"pattern": "1990-05-12"}, 2, 0),
        (
            "staging",
            "alias",
            "not_null",
            {"where_column": "verified", "where_value": "false"},
            1,
            1,
        ),
        ("exceptions", "player_id", "unique", {}, 0, 0),
        ("mart", "player_id", "unique", {}, None, None),
        ("bronze", "id", "unique", {}, None, None),
    ]
    rules = [
        {"rule_id": rule_id, "model": model, "column_name": column, "rule_kind": kind}
        | params
        for rule_id, (model, column, kind, params, *_) in enumerate(cases)
    ]
    report = check_models_by_rules(
        warehouse, create_df(spark, schemas.MODEL_RULES, rules)
    )
    expected = [(rule_id, *case[-2:]) for rule_id, case in enumerate(cases)]
    assert_rows_equal(
        report.rows.select("rule_id", "rows_checked", "failures"), expected
    )
    assert report.errors == ["rule 1", "rule 2", "rule 3", "rule 5"]
