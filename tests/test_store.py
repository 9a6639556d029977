"""Tests for the table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reviewmart.operators import merging
from reviewmart.operators.merging import MergedTable
from reviewmart.schemas import SchemaError
from reviewmart.session import run_concurrently
from reviewmart.sources.publishing import publishing
from reviewmart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_all,
    scratch_scope,
    get_checkpoint_dir,
)
from reviewmart.sources.store import Layout, TableStore
from tests.comparing import collect_sorted_rows


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path))


def test_multi_table_commit_is_atomic(spark, reopen):
    store = reopen()
    store.replace_all({"a": spark.range(1), "b": spark.range(1)})
    store.commit()
    store.replace("a", spark.range(5))
    store.append("b", spark.range(5))
    assert [reopen().read(table).count() for table in "ab"] == [1, 1]
    store.commit()
    assert [reopen().read(table).count() for table in "ab"] == [5, 6]
    assert reopen().read("b", since=1).count() == 5


def test_second_concurrent_commit_fails(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append("a", spark.range(1))
    second_writer.append("a", spark.range(9))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert reopen().read("a").count() == 1


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, reopen):
    store = reopen()
    store.append("t", spark.sql("SELECT 1 AS a, 'x' AS b"))
    original_dirs = store.folders("t")
    store.append("t", spark.sql("SELECT 'y' AS b, true AS c, 2 AS a"))
    assert collect_sorted_rows(store.read("t")) == [(1, "x", None), (2, "y", True)]
    assert store.folders("t")[:1] == original_dirs
    with pytest.raises(SchemaError, match=r"t\.a"):
        store.append("t", spark.sql("SELECT 'text' AS a"))


def test_merge_defers_base_rewrite_until_compaction_threshold(
    spark, reopen, monkeypatch
):
    store = reopen()
    table = MergedTable("t", ["year", "key"])
    schema = "year int, key string, total bigint"
    table.merge(
        store,
        spark.createDataFrame([(2019, "a", 1), (2020, "a", 1), (2020, "b", 1)], schema),
    )
    base_dirs = store.folders("t_base")
    changes = spark.createDataFrame([(2020, "a", 5), (2021, "c", 2)], schema)
    table.merge(store, changes)
    assert collect_sorted_rows(table.read(store)) == [
        (2019, "a", 1),
        (2020, "a", 6),
        (2020, "b", 1),
        (2021, "c", 2),
    ]
    assert store.folders("t_base") == base_dirs and store.read("t_changes").count() == 2

    monkeypatch.setattr(merging, "LEAST_FOLD_BYTES", 0)
    table.merge(store, changes)
    assert store.tables() == ["t_base"]
    assert collect_sorted_rows(table.read(store)) == [
        (2019, "a", 1),
        (2020, "a", 11),
        (2020, "b", 1),
        (2021, "c", 4),
    ]


@pytest.mark.parametrize(
    "layout", [Layout(), Layout("odd", ["id"])], ids=["plain", "partitioned"]
)
def test_compaction_preserves_row_versions(spark, reopen, layout):
    store, versions = reopen(), []
    for start in range(4):
        versions.append(store.version)
        store.append(
            "t", spark.range(start, start + 1).selectExpr("id", "id % 2 AS odd"), layout
        )
        store.commit()
        store.compact()
        store.commit()
    assert len(store.folders("t")) <= 2
    assert [
        store.read("t", since=version).count() for version in [*versions, store.version]
    ] == [4, 3, 2, 1, 0]


def test_publishing_is_atomic_and_does_not_overwrite_unmanaged_directories(
    spark, tmp_path
):
    with publishing(spark, str(tmp_path), "result") as output_dir:
        spark.range(1).write.parquet(output_dir)
    with pytest.raises(InterruptedError), publishing(
        spark, str(tmp_path), "result"
    ) as output_dir:
        spark.range(5).write.parquet(output_dir)
        raise InterruptedError
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
    (tmp_path / "mine").mkdir()
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path), "mine"):
        pass


def test_compaction_preserves_rows_and_superseded_files(spark, reopen):
    store = reopen()
    for start in range(3):
        store.append("t", spark.range(start, start + 1))
        store.commit()
    original_dirs = store.folders("t")
    store.compact()
    store.commit()
    reopen().append("t", spark.range(1))
    assert len(reopen().folders("t")) == 1
    assert collect_sorted_rows(reopen().read("t")) == [(0,), (1,), (2,)]
    assert reopen().superseded_folders() == original_dirs
    assert all(Path(directory).exists() for directory in original_dirs)


def test_only_latest_batch_can_be_replayed(reopen):
    reopen().commit(batch_id=4)
    assert reopen().has_batch(4) and not reopen().has_batch(5)
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        reopen().has_batch(0)


def test_missing_table_error_includes_table_name(reopen):
    with pytest.raises(LookupError, match="no table ghost"):
        reopen().read("ghost")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = materialize_all(spark.range(1), spark.range(2))
        assert all(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(unscoped_df) and not any(map(exists_on_disk, scoped_dfs))


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_concurrent_jobs_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, {"a": lambda: sc.getLocalProperty("spark.jobGroup.id")}
        ) == {"a": "nightly"}
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
