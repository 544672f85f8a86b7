from itertools import product

import pytest

from rosterlake.functions import text
from rosterlake.functions.paths import extraction_time, is_loadable, parent_folder
from rosterlake.functions.rules import map_codes
from tests.support import at, evaluate_column_function, table


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.is_blank, {None: True, "": True, "  ": True, "\t": False, "0": False}),
        (text.folded, {" ÑaNdÚ ": "ñandú", "\tA\n": "\ta\n", None: None}),
        (text.composed, {"n\u0303": "ñ", "ñ": "ñ", None: None}),
        (text.lacks_at_sign, {None: True, "a.example": True, "@": False}),
        (
            text.document_key,
            {" ab-012 ": "AB012", "000-0": None, "ABC": None, "ñ1": "1", None: None},
        ),
        (text.phone_key, {"+999 (01) 2": "999012", "000": None, "٣": None, None: None}),
        (text.email_key, {" A@B.example": "a@b.example", "none": None, None: None}),
        (parent_folder, {"a/b/c.csv": "a/b", "a\n/c.csv": "a\n", "c.csv": ""}),
        (
            is_loadable,
            {
                "landing/players/a.csv": True,
                "landing/players/a.CSV": False,
                "landing/players2/a.csv": False,
            },
        ),
        (
            extraction_time,
            {"a/dwh_player_20250309_023000/b": at("2025-03-09 02:30"), "a.csv": None},
        ),
        (extraction_time, {"dwh_player_20251301_000000": None}),
    ],
)
def test_text_functions(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == expected


def test_map_codes_returns_default_without_exact_match(spark):
    expected = {"USD": 4, "usd": 0, "USD ": 0, None: 0}
    assert (
        evaluate_column_function(
            spark, lambda value: map_codes(value, {"USD": 4}, 0), expected
        )
        == expected
    )


def test_anchor_pattern_anchors_all_alternatives_and_rejects_trailing_newline(spark):
    expected = {"a": True, "b": True, "ab": False, "a\n": False}
    assert (
        evaluate_column_function(
            spark, lambda value: value.rlike(text.anchor_pattern("a|b")), expected
        )
        == expected
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_shifted_values(spark):
    rows = list(product([None, "", "a", "aa"], repeat=3))
    duplicated_df = table(spark, "x string, y string, z string", rows * 2)
    assert duplicated_df.select(text.fingerprint("xyz")).distinct().count() == len(rows)
