from datetime import datetime

import pytest

from rosterlake.functions.lenient import (
    lenient_boolean,
    lenient_date,
    lenient_timestamp,
)
from tests.support import evaluate_column_function

VALID_TIMESTAMPS = {
    "1990-05-12": datetime(1990, 5, 12),
    "  1990-05-12 ": datetime(1990, 5, 12),
    "05/12/1990": datetime(1990, 5, 12),
    "12-MAY-1990": datetime(1990, 5, 12),
    "01-dEc-1990": datetime(1990, 12, 1),
    "2024-02-29": datetime(2024, 2, 29),
    "0001-01-01": datetime(1, 1, 1),
    "1582-10-10": datetime(1582, 10, 10),
    "9999-12-31 23:59:59.999999": datetime.max,
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500_000),
    "2025-03-09T23:30:00-05:00": datetime(2025, 3, 9, 23, 30),
    "2025-03-09 00:30:00.123+09:30": datetime(2025, 3, 9, 0, 30, 0, 123_000),
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        " ",
        "soon",
        "2024",
        "2024-05",
        "20240512",
        "1715472000",
        "1990-5-12",
        "5/12/1990",
        "١٩٩٠-٠٥-١٢",
    ),
    *(
        "0000-00-00",
        "0000-01-01",
        "01/01/0000",
        "01-JAN-0000",
        "2023-02-29",
        "31/12/1990",
    ),
    *("12-MAI-1990", "31-APR-1990", "12-MAY-90", "12-MARCH-1990"),
    *(
        "1990-05-12\n",
        "\t1990-05-12",
        "1990-05-12Z",
        "1990-05-12T",
        "1990-05-12 10:00",
        "1990-05-12t10:00:00",
    ),
    *(
        "1990-05-12 24:00:00",
        "1990-05-12 23:59:60",
        "1990-05-12 10:00:00.",
        "1990-05-12 10:00:00.1234567",
    ),
    *(
        "1990-05-12 10:00:00+05",
        "1990-05-12 10:00:00 UTC",
        "1990-05-12 10:00:00Z+05:00",
        "05/12/1990 10:00:00",
    ),
]


@pytest.mark.parametrize("ansi", [True, False])
def test_lenient_timestamp_parses_only_supported_formats(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert evaluate_column_function(spark, lenient_timestamp, expected) == expected


def test_lenient_date_ignores_timezone_offset(spark):
    assert evaluate_column_function(spark, lenient_date, VALID_TIMESTAMPS) == {
        text: ts.date() for text, ts in VALID_TIMESTAMPS.items()
    }


def test_lenient_boolean_ignores_case_and_surrounding_spaces(spark):
    expected = (
        dict.fromkeys(["true", "T", "yes", "Y", "On", "1", " TRUE "], True)
        | dict.fromkeys(["false", "F", "no", "N", "oFF", "0"], False)
        | dict.fromkeys([None, "", "si", "2", "1.0", "true\t"])
    )
    assert evaluate_column_function(spark, lenient_boolean, expected) == expected
