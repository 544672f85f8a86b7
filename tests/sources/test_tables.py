from dataclasses import replace
from pathlib import Path

import pytest

from rosterlake.schemas import INT, build_schema
from rosterlake.sources import tables
from rosterlake.sources.files import Folder
from rosterlake.sources.tables import TableSpec
from tests.support import assert_rows_equal, table

SPEC = TableSpec(
    "silver", "things", build_schema(["key", "value"], value=INT), key=("key",)
)


@pytest.fixture
def rows(spark):
    return lambda *records: table(spark, "key string, value int", records).coalesce(1)


def test_table_is_empty_before_first_write_and_exists_after_empty_write(
    warehouse, rows
):
    target = warehouse.table(SPEC)
    assert not target.exists() and target.read().isEmpty()
    target.replace(rows())
    assert target.exists() and target.read().schema == SPEC.schema


def test_reads_have_snapshot_isolation(warehouse, rows):
    target = warehouse.table(SPEC).seed(rows(("a", 1)))
    snapshot_df = target.read()
    target.replace(rows(("b", 2)))
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(target.seed(rows(("c", 3))).read(), [("b", 2)])


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged_and_label_reusable(warehouse, rows, write):
    target = warehouse.table(SPEC).seed(rows(("a", 1)))
    failing_df = warehouse.spark.range(0, 2, 1, 2).selectExpr(
        "'a' AS key", "if(id = 0, 2, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        getattr(target, write)(failing_df, "run")
    assert_rows_equal(target.read(), [("a", 1)])
    assert_rows_equal(getattr(target, write)(rows(("b", 3)), "run"), [("b", 3)])


def test_version_without_success_marker_is_ignored(warehouse, rows):
    target = warehouse.table(SPEC).seed(rows(("a", 1)))
    writer_without_marker = rows(("b", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet((target.folder / "table_version=00000002-full").path)
    assert_rows_equal(target.read(), [("a", 1)])


def test_append_is_idempotent_per_label(warehouse, rows):
    target = warehouse.table(SPEC)
    target.append(rows(("a", 1)), "batch_1")
    assert_rows_equal(target.append(rows(("a", 2)), "batch_1"), [("a", 1)])
    assert_rows_equal(target.read(), [("a", 1)])
    with pytest.raises(ValueError, match="label"):
        target.append(rows(), "../elsewhere")


@pytest.mark.parametrize(
    ("nulls_match", "null_rows"), [(False, [(None, 1), (None, 2)]), (True, [(None, 2)])]
)
def test_upsert_replaces_all_rows_with_matching_keys(
    warehouse, rows, nulls_match, null_rows
):
    target = warehouse.table(replace(SPEC, nulls_match=nulls_match))
    target.upsert(rows(("a", 1), ("a", 1), ("b", 1), ("", 1), (None, 1)))
    target.upsert(rows(("a", 2), ("c", 2), (None, 2)))
    target.append(rows(("a", 3), ("c", 3)))
    target.upsert(rows(("c", 4), ("c", 4)))
    assert_rows_equal(
        target.read(),
        [("a", 2), ("a", 3), ("b", 1), ("", 1), ("c", 4), ("c", 4), *null_rows],
    )
    assert_rows_equal(warehouse.spark.sql(target.as_sql()), target.read())


def test_upsert_preserves_non_replaceable_rows(warehouse, rows):
    target = warehouse.table(replace(SPEC, replaceable="value > 0")).seed(
        rows(("a", -1), ("a", 1), ("b", 1))
    )
    target.upsert(rows(("a", -2), ("a", 2)))
    target.upsert(rows(("a", 3)))
    assert_rows_equal(target.read(), [("a", -1), ("a", -2), ("a", 3), ("b", 1)])
    assert_rows_equal(target.read_replaceable(), [("a", 3), ("b", 1)])


def test_upserts_are_compacted_into_full_version_without_deleting_files(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_VERSIONS", 2)
    target = warehouse.table(SPEC)
    for i in range(4):
        target.upsert(rows(("a", i), (str(i), i)))
    assert_rows_equal(target.read(), [("a", 3), ("0", 0), ("1", 1), ("2", 2), ("3", 3)])
    assert [Path(version.folder.path).is_dir() for version in target.log.expired()] == [
        True
    ] * 3


def test_compaction_rewrites_non_replaceable_rows_only_once(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_VERSIONS", 1)
    target = warehouse.table(replace(SPEC, replaceable="value > 0"))
    for i in range(1, 5):
        target.upsert(rows(("a", -i), ("a", i)))
    assert_rows_equal(target.read(), [("a", value) for value in (-1, -2, -3, -4, 4)])
    assert_rows_equal(warehouse.spark.sql(target.as_sql()), target.read())
    assert_rows_equal(
        warehouse.spark.read.parquet(f"{target.folder.path}/*-settled").select("value"),
        zip([-1, -2, -3]),
    )


def test_appends_are_compacted_and_read_without_directory_listing(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "APPENDS_PER_MERGE", 3)
    target = warehouse.table(SPEC)
    target.append(rows(("a", 0)), "batch_0")
    monkeypatch.delattr(Folder, "names")
    for batch_id in [*range(10), 0, 4]:
        target.append(rows(("a", batch_id)), f"batch_{batch_id}")
    assert [version.writes for version in target.log.current()] == [9, 1]
    assert_rows_equal(target.read(), [("a", batch_id) for batch_id in range(10)])


def test_table_without_manifest_resumes_from_existing_versions(warehouse, rows):
    target = warehouse.table(SPEC)
    for version_name, record in {
        "1-full": ("gone", 0),
        "2-full": ("a", 1),
        "3-added-run": ("b", 1),
    }.items():
        rows(record).write.parquet(
            (target.folder / f"table_version=0000000{version_name}").path
        )
    target.append(rows(("again", 1)), "run")
    target.upsert(rows(("a", 2)))
    assert_rows_equal(target.read(), [("a", 2), ("b", 1)])
