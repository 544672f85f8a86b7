import pytest

from rosterlake import schemas
from rosterlake.plans import arrivals
from rosterlake.plans.clocks import AS_OF
from tests.support import assert_rows_equal, at, create_df, landing_rows, load


@pytest.mark.parametrize(
    ("loaded_at", "is_open"),
    [
        ("2025-06-30 23:50", False),
        ("2025-06-30 23:50:00.000001", True),
        ("2030-01-01", True),
        (None, False),
    ],
)
def test_freshness_gate_opens_for_any_load_after_lookback_cutoff(
    spark, loaded_at, is_open
):
    loads_df = landing_rows(spark, load("1", loaded_at))
    assert arrivals.gate_is_open(loads_df, AS_OF) is is_open
    assert arrivals.check_freshness(loads_df, AS_OF).first().gate_open is is_open


def test_distinct_line_count_is_exact_for_any_row_numbers(spark):
    row_numbers = [*range(-70, 200), 2**40, 2**63 - 1, -(2**63)]
    loads_df = landing_rows(
        spark, *(load("1", _file_row=row_number) for row_number in [*row_numbers, 63])
    )
    files_df = arrivals.reconcile_files(
        create_df(spark, schemas.FILE_NOTICES, []), loads_df
    )
    assert_rows_equal(
        files_df.select("loaded_rows", "distinct_lines"),
        [(len(row_numbers) + 1, len(row_numbers))],
    )


def test_file_is_complete_when_combined_loads_cover_latest_manifest_count(spark):
    counts = [
        ("halves", 128),
        ("same half", 128),
        ("hole", 200),
        ("lost", 3),
        ("empty", 0),
        ("recounted", 9),
    ]
    counts += [("recounted", 2), ("recounted", None), ("strays", 2)]
    manifest_entries = [
        {
            "entry_id": entry_id,
            "file_name": name,
            "written_at": AS_OF,
            "record_count": count,
        }
        for entry_id, (name, count) in enumerate(counts)
    ]
    rows = {
        "halves": range(1, 129),
        "same half": [*range(1, 65)] * 2,
        "hole": [*range(1, 128), *range(129, 201)],
        "recounted": [1, 2, 3],
        "strays": [-(2**63), 0, 3],
        "unlisted": [2],
    }
    loads_df = landing_rows(
        spark,
        *(
            load(None, _file_name=name, _file_row=row)
            for name in rows
            for row in rows[name]
        ),
    )
    assert_rows_equal(
        arrivals.find_incomplete_files(
            create_df(spark, schemas.FILE_MANIFEST, manifest_entries), loads_df
        ),
        [
            ("same half", 128, 64, 64, 65, at("2025-06-01"), "partial"),
            ("hole", 200, 199, 1, 128, at("2025-06-01"), "partial"),
            ("lost", 3, 0, 3, 1, None, "never_loaded"),
            ("strays", 2, 0, 2, 1, None, "never_loaded"),
        ],
    )


def test_latency_is_measured_from_filename_timestamp_to_first_load(spark):
    prefix = "landing/players/dwh_player_20250601_235500"
    times = [
        ("a", "2025-06-02 00:05"),
        ("a", "2025-06-20"),
        ("untimed", None),
        *[("b", "2025-06-02 00:05:02")] * 3,
    ]
    loads = [load("1", ts, _file_name=f"{prefix}/{name}.csv") for name, ts in times] + [
        load("1", _file_name="x.csv")
    ]
    latency_df = arrivals.compute_daily_latency(landing_rows(spark, *loads))
    assert_rows_equal(latency_df, [(at("2025-06-01").date(), 2, 1, 3, 601.0, 602.0)])
