"""Tests for the business rules, using hand-written rows and manually computed expected results."""

from rosterlake.plans import models
from rosterlake.plans.clocks import AS_OF
from tests.support import assert_rows_equal, landing_rows, load


def test_deduplication_orders_by_load_time_file_and_row_with_null_time_as_latest(spark):
    loads_df = landing_rows(
        spark,
        load("time", "2025-06-02", alias="wins", _file_name="a"),
        load("time", "2025-06-01", _file_name="b"),
        load("file", alias="wins", _file_name="é", _file_row=1),
        load("file", _file_name="z", _file_row=2),
        load("row", alias="wins", _file_name="c", _file_row=10),
        load("row", _file_name="c", _file_row=9),
        load("by hand", None, alias="wins"),
        load("by hand", "2030-01-01"),
        load(None, "2025-06-02", alias="wins"),
        load(None, "2025-06-01"),
        load("row ", alias="wins"),
    )
    expected = [(id, "wins") for id in ("time", "file", "row", "by hand", None, "row ")]
    assert_rows_equal(
        models.build_current_players(loads_df).select("player_id", "alias"), expected
    )


def test_open_account_status_code_depends_on_verification(spark):
    expected = [("ABIERTO", True, 2), ("ABIERTO", False, 5), ("ABIERTO", None, 1)]
    expected += [("abierto", True, 1), (None, True, 1)]
    expected += [
        ("SUSPENDIDO", None, 7),
        ("BLOQUEADO", True, 4),
        ("CERRADO", False, 3),
        ("NO_ACTIVADO", True, 1),
    ]
    loads = (
        load(str(i), regulatory_status=status, verified=str(verified))
        for i, (status, verified, _) in enumerate(expected)
    )
    staging_df = models.build_current_players(landing_rows(spark, *loads))
    assert_rows_equal(
        staging_df.select("regulatory_status", "verified", "status_code"), expected
    )


def test_unknown_categories_map_to_default_codes(spark):
    loads_df = landing_rows(
        spark,
        load("1", national_id_type="EXTRANJERIA", currency="USD", gender="MALE"),
        load("2", national_id_type="DNI", currency="PEN", gender="FEMALE"),
        load("3", national_id_type=None, currency="usd", gender="MALE "),
    )
    codes_df = models.build_current_players(loads_df).select(
        "national_id_type_code", "currency_code", "gender_code"
    )
    assert_rows_equal(codes_df, [(2, 4, 1), (3, 14, 2), (1, 14, 3)])


def test_dimension_and_compliance_exceptions_filter_players_independently(spark):
    loads_df = landing_rows(
        spark,
        load("clean"),
        load("18 by calendar year", birth_date="2006-12-31", created_date="2024-01-01"),
        load("unknown sign-up", birth_date="9999-01-01", created_date="soon"),
        load("no document", national_id="  "),
        load("minor", birth_date="2008-01-01"),
        load("unknown age", birth_date="1990"),
        load("unknown age, no document", birth_date=None, national_id=None),
        load("no email", email="none"),
        load("corrected", "2025-05-01", birth_date="2015-01-01"),
        load("corrected", "2025-05-02"),
    )
    staging_df = models.build_current_players(loads_df)
    expected_ids = [
        "clean",
        "18 by calendar year",
        "unknown sign-up",
        "no document",
        "corrected",
    ]
    assert_rows_equal(
        models.dimension(staging_df, AS_OF).select("player_id"), zip(expected_ids)
    )
    assert_rows_equal(
        models.compliance_exceptions(staging_df).select(
            "player_id", "flag_menor_de_edad"
        ),
        [("no document", False), ("minor", True), ("unknown age, no document", None)],
    )


def test_future_date_flag_is_set_only_for_signups_after_as_of(spark):
    expected = {
        "2025-07-01 00:00:00": False,
        "2025-07-01 00:00:00.000001": True,
        "unreadable": False,
    }
    staging_df = models.build_current_players(
        landing_rows(
            spark, *(load(raw_date, created_date=raw_date) for raw_date in expected)
        )
    )
    assert_rows_equal(
        staging_df.select("player_id", "flag_fecha_futura"), expected.items()
    )


def test_city_mart_averages_calendar_days_and_groups_case_sensitively(spark):
    loads_df = landing_rows(
        spark,
        load("1", created_date="2025-06-30 23:59:59"),
        load("2", created_date="2025-07-05", verified=None),
        load("3", created_date=None, verified="no"),
        load("4", created_date="2025-06-21", city="alba"),
        load("5", created_date=None, city=None, currency="USD"),
    )
    mart_df = models.city_mart(
        models.dimension(models.build_current_players(loads_df), AS_OF)
    )
    assert_rows_equal(
        mart_df,
        [("Alba", 14, 3, 1, -1.5), ("alba", 14, 1, 1, 10.0), (None, 4, 1, 1, None)],
    )
