"""Tests for atomic commits, partition rewrites and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimloom.schema import TABLES
from claimloom.sources.scratch import (
    Workspace,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from claimloom.sources.store import (
    PARTITION_BYTES_CONF,
    Change,
    StaleStoreError,
    TableStore,
)
from claimloom.sources.warehouse import Warehouse, init_warehouse, read_table
from tests.support import settings


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a störe 100%"))


def ids(df):
    return sorted(row.id for row in df.collect())


def make_range_df(spark, start, stop):
    return spark.range(start, stop, numPartitions=1)


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.apply(
        Change("a", make_range_df(spark, 0, 2)), Change("b", make_range_df(spark, 0, 2))
    )
    failing_df = make_range_df(spark, 0, 1).select(
        F.raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full|TASK_WRITE_FAILED"):
        store.apply(Change("a", make_range_df(spark, 5, 9)), Change("b", failing_df))
    assert [ids(read_table(spark, store.root, name)) for name in "ab"] == [
        [0, 1],
        [0, 1],
    ]


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(spark, store):
    store.save("a", make_range_df(spark, 0, 2))
    stale_store = TableStore(spark, store.root)
    store.save("a", make_range_df(spark, 7, 8))
    assert ids(stale_store.read("a")) == [0, 1]
    with pytest.raises(StaleStoreError):
        stale_store.save("a", make_range_df(spark, 3, 4))
    assert ids(read_table(spark, store.root, "a")) == [7]


@pytest.mark.parametrize("broadcast_limit", ["-1", "100", "10m"])
def test_small_change_reads_and_rewrites_only_affected_partition(
    spark, store, broadcast_limit
):
    def delete(row_id):
        located = store.locate("a", make_range_df(spark, row_id, row_id + 1))
        store.apply(located.replaced_by(located.rows.filter(F.col("id") != row_id)))
        return located

    store.save("a", make_range_df(spark, 0, 5000))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        PARTITION_BYTES_CONF: "3000",
    }
    with settings(spark, conf):
        delete(7)
        paths_before = store.snapshots["a"].paths
        located = delete(11)
    reopened = TableStore(spark, store.root)
    (rewritten_path,) = set(paths_before) - set(reopened.snapshots["a"].paths)
    assert len(paths_before) > 4
    assert len(located.rows.inputFiles()) == 1
    assert (ids(located.rows) == [11]) == (broadcast_limit == "100")
    assert ids(reopened.read("a")) == sorted(set(range(5000)) - {7, 11})
    assert (
        rewritten_path in reopened.unused_folders()
        and len(reopened.unused_folders()) == 2
    )


def test_manifest_does_not_grow_with_every_file_or_append(spark, store):
    for start in range(0, 18 * 4, 4):
        store.apply(
            store.appending("log", spark.range(start, start + 4, numPartitions=4))
        )
    assert len(TableStore(spark, store.root).snapshots["log"].paths) == 3
    assert ids(store.read("log")) == list(range(18 * 4))


def test_scratch_files_are_deleted_on_context_exit(spark):
    with Workspace(spark, "test") as workspace, short_lived_scratch(spark):
        scratch_dfs = [
            workspace.keep(make_range_df(spark, 0, 3)),
            materialize(make_range_df(spark, 0, 3), "test"),
        ]
        files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in scratch_dfs]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_copied_store_reads_own_files_without_old_manifests(spark, store, tmp_path):
    store.commit({})
    store.save("a", make_range_df(spark, 0, 2))
    ignore_first_manifest = shutil.ignore_patterns("*1.json")
    shutil.copytree(
        store.root.removeprefix("file:"),
        tmp_path / "copy",
        ignore=ignore_first_manifest,
    )
    copied_df = read_table(spark, str(tmp_path / "copy"), "a")
    assert ids(copied_df) == [0, 1]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_init_warehouse_creates_empty_tables_with_expected_schemas(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path))
    init_warehouse(spark, str(tmp_path))
    tables = init_warehouse(spark, str(tmp_path)).tables()
    for table in TABLES.values():
        assert tables[table].dtypes == [
            (field.name, field.type) for field in table.fields
        ]
        assert tables[table].isEmpty()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (path,) = materialize(make_range_df(spark, 0, 3), "test").inputFiles()
    assert Path(path.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
