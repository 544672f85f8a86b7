from pathlib import Path

import pytest

from rosterlake import layers
from rosterlake.plans import models
from rosterlake.plans.maintenance import maintain
from rosterlake.sources import versions
from rosterlake.sources.versions import Version, VersionLog
from tests.support import assert_rows_equal, list_files_with_mtime, landing_rows, load


@pytest.fixture
def grown(spark, warehouse):
    landing = warehouse.table(layers.LANDING)
    bronze = warehouse.table(layers.BRONZE)
    for label in "abc":
        landing.append(landing_rows(spark, *[load(None)] * 2), label)
        bronze.replace(models.cast_to_bronze(landing.read()), label)
    return landing, bronze


def test_maintenance_reduces_storage_preserves_rows_and_is_idempotent(
    spark, warehouse, grown
):
    landing, bronze = grown
    rows_before = landing.read().collect()
    report = maintain(warehouse, keep_builds=2)
    assert report.after.bytes < report.before.bytes and not report.expired_paths
    assert len(list(Path(landing.folder.path).glob("*/*.parquet"))) == 1
    assert [(label, build_df.count()) for label, build_df in bronze.builds()] == [
        ("b", 4),
        ("c", 6),
    ]

    compacted_files = list_files_with_mtime(warehouse.root)
    landing.append(landing_rows(spark, load("again")), "a")
    bronze.replace(bronze.read().limit(0), "a")
    maintain(warehouse, keep_builds=2)
    assert list_files_with_mtime(warehouse.root) == compacted_files
    assert_rows_equal(landing.read(), rows_before)


@pytest.mark.parametrize(
    ("owner", "step"), [(VersionLog, "commit"), (Version, "discard_if_own")]
)
def test_interrupted_maintenance_leaves_tables_intact(
    warehouse, grown, monkeypatch, owner, step
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(owner, step, lambda *_: 1 // 0)
        maintain(warehouse)
    assert [table.read().count() for table in grown] == [6, 6]
    maintain(warehouse)
    assert (
        grown[0].read().count() == 6
        and len(list(Path(grown[0].folder.path).glob("*/*.parquet"))) == 1
    )


def test_expired_versions_from_previous_runs_are_reported_but_not_deleted(
    warehouse, grown, monkeypatch
):
    monkeypatch.setattr(versions, "_written_by_this_run", {})
    files_before = list_files_with_mtime(warehouse.root)
    report = maintain(warehouse, keep_builds=1)
    assert files_before < list_files_with_mtime(warehouse.root)
    assert [path.partition("=0000000")[2] for path in report.expired_paths] == (
        ["1-added-a", "2-added-b", "3-added-c", "1-full-a", "2-full-b"]
    )
