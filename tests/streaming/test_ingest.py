"""The malformed files in these tests are synthetic."""

import csv
import io
import os
import time
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from rosterlake import layers
from rosterlake.sources import landing
from rosterlake.streaming.ingest import (
    REJECTED_RECORDS,
    start_landing_ingest,
    ingest_csv_to_raw,
    load_new_files,
)
from tests.support import (
    assert_rows_equal,
    at,
    failing_after_write,
    table,
    write_inputs,
)

HEADER = "the header is skipped, whatever it says\n"


def record(id: str, last_field: str = "") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(["", id, *[""] * 21, last_field])
    return buffer.getvalue()


def deliver(warehouse, name: str, content: str) -> Path:
    path = Path(warehouse.root.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


def read_landing_table(warehouse, *columns: str):
    return warehouse.table(layers.LANDING).read().select(*columns)


def test_loads_each_matching_file_once_with_its_load_timestamp(warehouse):
    first_load_time = at("2025-03-09 02:30")
    second_load_time = at("2025-07-01")
    deliver(
        warehouse,
        "landing/players/day=1/a b+%41[ñ].csv",
        HEADER + record("1") + record("1"),
    )
    for ignored_path in (
        "landing/players/a.CSV",
        "landing/players/a.csv.tmp",
        "landing/players_old/a.csv",
    ):
        deliver(warehouse, ignored_path, HEADER + record("ignored"))
    load_new_files(warehouse, first_load_time)
    os.utime(
        deliver(warehouse, "landing/players/years old.csv", HEADER + record("2")),
        (1, 1),
    )
    load_new_files(warehouse, second_load_time)
    load_new_files(warehouse)
    assert_rows_equal(
        read_landing_table(warehouse, "id", "_file_name", "_file_row", "_loaded_at"),
        [
            ("1", "landing/players/day=1/a b+%41[ñ].csv", file_row, first_load_time)
            for file_row in (1, 2)
        ]
        + [("2", "landing/players/years old.csv", 1, second_load_time)],
    )


def test_handles_crlf_byte_order_marks_and_empty_files(warehouse):
    windows_csv = (
        "\ufeff"
        + (HEADER + record("1", "DNI")).replace("\n", "\r\n")
        + record("2", "a\r\nb").removesuffix("\n")
    )
    for name, content in {
        "windows": windows_csv,
        "empty": "",
        "only a header": HEADER,
    }.items():
        deliver(warehouse, f"landing/players/{name}.csv", content)
    load_new_files(warehouse)
    assert_rows_equal(
        read_landing_table(warehouse, "id", "national_id_type"),
        [("1", "DNI"), ("2", "a\r\nb")],
    )
    assert warehouse.table(REJECTED_RECORDS).read().isEmpty()


@pytest.mark.parametrize(
    "whole_file_bytes",
    [landing.DEFAULT_WHOLE_FILE_BYTES, 1000],
    ids=["whole", "in blocks"],
)
def test_preserves_multiline_records_and_rejects_only_malformed_ones(
    warehouse, configure, whole_file_bytes
):
    configure(landing.WHOLE_FILE_BYTES_SETTING, whole_file_bytes)
    configure("spark.sql.files.maxPartitionBytes", 1500)
    candidate_values = [
        "plain",
        "a\nb",
        '"\n"',
        '\n",\n',
        "\n" + record("not a record") * 70,
    ]
    values = Random(9).choices(candidate_values, weights=[8, 8, 8, 8, 1], k=150)
    malformed_lines = ["too,few\n", 'stray"quote\n', "," * 24 + "\n"]
    body = "".join(
        record(str(i), value) + malformed_lines[i % 3] for i, value in enumerate(values)
    )
    deliver(
        warehouse, "landing/players/large.csv", HEADER + body + "," * 23 + '"cut\noff\n'
    )
    deliver(warehouse, "landing/players/small.csv", HEADER + record("small", "x"))
    load_new_files(warehouse)

    expected = [(str(i), value, 2 * i + 1) for i, value in enumerate(values)]
    assert_rows_equal(
        read_landing_table(warehouse, "id", "national_id_type", "_file_row"),
        [*expected, ("small", "x", 1)],
    )
    reason_counts_df = (
        warehouse.table(REJECTED_RECORDS).read().groupBy("reason").count()
    )
    trailing_rejects = (
        [(landing.AFTER_UNCLOSED_QUOTE, 1)] if whole_file_bytes == 1000 else []
    )
    assert_rows_equal(
        reason_counts_df,
        [
            ("too_few_fields", 50),
            ("bad_quoting", 51),
            ("too_many_fields", 50),
            *trailing_rejects,
        ],
    )


def test_unclosed_quote_in_large_file_rejects_remaining_lines_individually(
    warehouse, configure
):
    configure(landing.WHOLE_FILE_BYTES_SETTING, 1000)
    configure("spark.sql.files.maxPartitionBytes", 3000)
    deliver(
        warehouse,
        "landing/players/large.csv",
        HEADER + record("1") + ',"never closed\n' + record("lost") * 500,
    )
    load_new_files(warehouse)
    assert_rows_equal(read_landing_table(warehouse, "id"), [("1",)])
    rejected_df = (
        warehouse.table(REJECTED_RECORDS)
        .read()
        .groupBy("line_no", "reason", "line_text")
        .count()
    )
    trailing_rejects = (3, landing.AFTER_UNCLOSED_QUOTE, record("lost").rstrip(), 500)
    assert_rows_equal(
        rejected_df, [(3, "bad_quoting", ',"never closed', 1), trailing_rejects]
    )


@pytest.mark.parametrize(
    "whole_file_bytes",
    [landing.DEFAULT_WHOLE_FILE_BYTES, 10],
    ids=["whole", "in blocks"],
)
def test_strips_one_trailing_carriage_return_only_when_header_uses_crlf(
    warehouse, configure, whole_file_bytes
):
    configure(landing.WHOLE_FILE_BYTES_SETTING, whole_file_bytes)
    for name, line_ending in {"unix": "\n", "windows": "\r\n"}.items():
        deliver(
            warehouse,
            f"landing/players/{name}.csv",
            f"header{line_ending}{',' * 23}x\r{line_ending}",
        )
    load_new_files(warehouse)
    assert_rows_equal(
        read_landing_table(warehouse, "national_id_type"), [("x\r",), ("x\r",)]
    )


def test_files_spark_cannot_list_or_open_are_loaded_once_with_original_names(warehouse):
    names = "_manual _fix/b .c export_10:30 10:30/a _day=1/a _metadata a._COPYING_/b _%5F+ñ %5Fmanual plain".split()
    names = [f"landing/players/{name}.csv" for name in [*names, ""]]
    files = [deliver(warehouse, name, HEADER + record(name)) for name in names]
    for _ in range(2):
        load_new_files(warehouse)
    assert_rows_equal(
        read_landing_table(warehouse, "id", "_file_name"), zip(names, names)
    )
    assert all(file.exists() for file in files)


def test_running_ingest_detects_hidden_file(warehouse):
    query = start_landing_ingest(warehouse, every=timedelta(milliseconds=300))
    deadline = time.monotonic() + 120
    try:
        deliver(warehouse, "draft", HEADER + record("1")).rename(
            f"{warehouse.drops.path}/_late.csv"
        )
        while (
            not warehouse.table(layers.LANDING).exists() and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        read_landing_table(warehouse, "_file_name"), [("landing/players/_late.csv",)]
    )


def test_crash_after_write_does_not_duplicate_rows(warehouse):
    deliver(warehouse, "landing/players/a.csv", HEADER + record("1") + "too,few\n")
    with failing_after_write(layers.LANDING):
        load_new_files(warehouse)
    deliver(warehouse, "landing/players/b.csv", HEADER + record("2"))
    load_new_files(warehouse)
    assert_rows_equal(read_landing_table(warehouse, "id"), [("1",), ("2",)])
    assert warehouse.table(REJECTED_RECORDS).read().count() == 1


def test_restore_files_skips_existing_files_and_rejects_path_traversal(
    spark, warehouse
):
    def restore(*lines: tuple) -> None:
        landing.restore_files(
            table(spark, "file_name string, line_no long, line_text string", lines),
            warehouse.root,
        )

    existing_file = deliver(warehouse, "kept.csv", "as it was")
    restore(
        ("new/a.csv", 10, "two\nlines"),
        ("new/a.csv", 9, "ñ"),
        ("kept.csv", 1, "changed"),
    )
    assert (
        existing_file.parent / "new/a.csv"
    ).read_bytes() == "ñ\ntwo\nlines\n".encode()
    assert existing_file.read_text() == "as it was"
    with pytest.raises(Exception, match="outside the landing area"):
        restore(("../a.csv", 1, "text"))


def test_file_names_are_relative_to_root_uri_with_special_characters(spark, tmp_path):
    lines = [
        {"file_name": "landing/players/a.csv", "line_no": n, "line_text": "," * 23}
        for n in (1, 2)
    ]
    input_dir = write_inputs(tmp_path / "inputs", landing_lines=lines)
    root = f"file://{tmp_path}/_año 1+😀/"
    assert_rows_equal(
        ingest_csv_to_raw(spark, input_dir, root=root).select("_file_name"),
        [("landing/players/a.csv",)],
    )
