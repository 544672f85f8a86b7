from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from rosterlake.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    release,
    scratch_scope,
    get_checkpoint_folder,
    materialize_once,
)


def exists(df) -> bool:
    return all(Path(urlsplit(path).path).exists() for path in df.inputFiles())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scope_removes_only_its_own_scratch_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_df = materialize(outer_df)
        assert exists(inner_df)
    assert exists(outer_df) and not exists(inner_df) and exists(materialize(outer_df))


def test_cleanup_removes_intermediates_and_keeps_result_until_released(spark):
    intermediate_dfs = []
    result_df = materialize_with_cleanup(
        lambda: intermediate_dfs.append(materialize(spark.range(3)))
        or intermediate_dfs[0].filter("id > 0")
    )
    assert not exists(intermediate_dfs[0]) and result_df.count() == 2
    release(result_df)
    assert not exists(result_df)
    with pytest.raises(KeyError):
        release(spark.range(1))


def test_materialize_once_reuses_result(spark):
    memoized_transform = materialize_once(lambda df: df.selectExpr("uuid() AS id"))
    assert (
        memoized_transform(spark.range(1)).collect()
        == memoized_transform(spark.range(1)).collect()
    )
