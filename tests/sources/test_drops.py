from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from rosterlake import layers, schemas
from rosterlake.plans import models
from rosterlake.sources.drops import write_drop
from rosterlake.streaming.ingest import load_new_files
from tests.support import assert_rows_equal, create_df

# Synthetic strings covering every character that CSV readers and writers treat specially.
SPECIAL_CHAR_STRINGS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('a,"\\\n\r\t #ñ😀\0', repeat=length)
]
SPECIAL_CHAR_STRINGS += ["null", "NULL", "\\N", "\ufeffa", "x" * 100_000]


def test_edge_case_values_round_trip_through_drop_and_load(warehouse):
    dates = [date.min, date(1582, 10, 10), date.max, None]
    timestamps = [datetime(2025, 3, 9, 2, 30), datetime.max, None]
    accounts = [
        dict.fromkeys(["db", "address", "national_id_type"], text)
        | {
            "birth_date": dates[i % 4],
            "created_date": timestamps[i % 3],
            "verified": [True, False, None][i % 3],
        }
        for i, text in enumerate([*SPECIAL_CHAR_STRINGS, None])
    ]
    extracted_df = create_df(warehouse.spark, schemas.EXTRACT, [*accounts, {}])
    drop = write_drop(extracted_df, warehouse.drops, "drop")
    load_new_files(warehouse)
    assert drop.row_count == len(accounts) + 1
    assert_rows_equal(drop.read(), extracted_df)
    assert_rows_equal(
        models.cast_to_bronze(warehouse.table(layers.LANDING).read()).select(
            *schemas.BUSINESS_COLUMNS
        ),
        extracted_df,
    )


def test_csv_files_have_header_and_empty_strings_read_as_null(warehouse):
    drop = write_drop(
        create_df(warehouse.spark, schemas.EXTRACT, [{"id": "1", "city": ""}]),
        warehouse.drops,
        "drop",
    )
    assert_rows_equal(drop.read().select("id", "city"), [("1", None)])
    headers = {
        path.read_text().partition("\n")[0]
        for path in Path(drop.folder.path).glob("*.csv")
    }
    assert headers == {",".join(schemas.BUSINESS_COLUMNS)}


def test_partially_written_drop_is_not_loaded(warehouse):
    accounts_df = create_df(
        warehouse.spark, schemas.EXTRACT, [{"id": "1"}, {"id": "2"}]
    ).repartition(2, "id")
    with pytest.raises(Exception, match="lost"):
        write_drop(
            accounts_df.withColumn(
                "db", expr("if(id = '1', 'a', raise_error('lost'))")
            ),
            warehouse.drops,
            "drop",
        )
    load_new_files(warehouse)
    assert (
        not (warehouse.drops / "drop").exists()
        and not warehouse.table(layers.LANDING).exists()
    )
