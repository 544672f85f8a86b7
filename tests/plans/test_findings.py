"""Tests for the audit jobs, with manually computed expected findings."""

from rosterlake.plans import identity, models, reloads
from tests.support import assert_rows_equal, at, landing_rows, load


def test_value_is_lost_only_if_previously_valid_and_now_missing_or_invalid(spark):
    loads_df = landing_rows(
        spark,
        load("garbled", "2025-05-01", email="old@mail.example", _file_name="first"),
        load(
            "garbled",
            "2025-05-02",
            email="new@mail.example",
            birth_date="soon",
            _file_name="second",
        ),
        load("garbled", None, email="none", birth_date=None),
        *(
            load("healed", f"2025-05-0{day}", national_id=value)
            for day, value in [(1, "123"), (2, " "), (3, "456")]
        ),
        *(load("never usable", f"2025-05-0{day}", created_date="?") for day in (1, 2)),
        load(None, "2025-05-01"),
        load(None, "2025-05-02", email=None),
    )
    assert_rows_equal(
        reloads.find_lost_values(loads_df),
        [
            (
                "garbled",
                "email",
                "none",
                "new@mail.example",
                "second",
                at("2025-05-02"),
            ),
            ("garbled", "birth_date", None, "1990-05-12", "first", at("2025-05-01")),
        ],
    )


def test_shared_documents_match_on_normalized_id_excluding_placeholders_and_former_holders(
    spark,
):
    documents = {
        "1": "ab-12",
        "2": " AB 12",
        "moved on": "AB12",
        None: "AB12",
        "5": "0000",
        "6": "0000",
        "7": "99",
    }
    loads = [load(id, national_id=document) for id, document in documents.items()]
    loads.append(load("moved on", "2025-06-02", national_id="77"))
    loads.append(load("3", national_id="aB12", regulatory_status="CERRADO"))
    holders_df = identity.find_shared_document_holders(
        models.build_current_players(landing_rows(spark, *loads))
    )
    statuses = {"1": "ABIERTO", "2": "ABIERTO", "3": "CERRADO"}
    assert_rows_equal(
        holders_df, [("AB12", id, status, 3, 2) for id, status in statuses.items()]
    )
