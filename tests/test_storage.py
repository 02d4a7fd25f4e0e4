"""Tests for committed tables and the shared workspace."""

from pathlib import Path
from unittest import mock

import pytest

from tests.compare import collect_sorted_rows
from tests.faults import stop_at_commit
from tillscope.sources import committed_table
from tillscope.sources.committed_table import Batch, CommittedTable, AutoCompactingTable
from tillscope.sources.filesystem import TemporaryFolder
from tillscope.workspace import Workspace, materialize, scratch_scope, shared_folder

SCHEMA = "id long, part string"


@pytest.fixture
def table(spark, tmp_path):
    return CommittedTable(spark, str(tmp_path / "my table"), SCHEMA, ["part"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_append_is_idempotent_per_batch(table, rows):
    assert collect_sorted_rows(table.read()) == []
    table.append(rows((1, "007")), Batch("file"))
    table.append(rows((2, "a")), Batch("file"))
    for batch_id in (0, 1, 1, 0):
        table.append(rows((batch_id, None)), Batch("stream", batch_id))
    assert collect_sorted_rows(table.read()) == [(0, None), (1, "007"), (1, None)]
    assert collect_sorted_rows(table.last_written()) == [(1, None)]


def test_failure_before_commit_leaves_table_unchanged(table, rows):
    table.replace(rows((1, "a")))
    with stop_at_commit(1), pytest.raises(OSError):
        table.replace(rows((2, "a")), Batch("file"))
    assert collect_sorted_rows(table.read()) == [(1, "a")]

    table.replace(rows((2, "a")), Batch("file"))
    assert collect_sorted_rows(table.read()) == [(2, "a")]
    assert len(table.unused_folders()) == 2


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 1 AS id", "part"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "a")],
        [(2, "a")],
    )


def test_overwrites_or_clears_only_listed_partitions(table, rows):
    table.replace_partitions(
        rows((1, "a/b=c"), (2, "b"), (3, None)), ["a/b=c", "b", None]
    )
    table.replace_partitions(rows((4, "b")), ["b", None])
    assert collect_sorted_rows(table.read()) == [(1, "a/b=c"), (4, "b")]

    table.compact()
    table.replace_partitions(rows((5, "b")), ["b"])
    assert collect_sorted_rows(table.read()) == [(1, "a/b=c"), (5, "b")]


def test_compaction_keeps_rows_and_applied_batches(table, rows):
    for batch_id in range(3):
        table.append(rows((batch_id, "a")), Batch("stream", batch_id))
    table.compact()
    assert collect_sorted_rows(table.read()) == [(0, "a"), (1, "a"), (2, "a")]
    assert table.has_applied(Batch("stream", 2))
    assert len(table.unused_folders()) == 3


def test_read_by_partition_key_prunes_segments(table, rows):
    table.append(rows((1, "a"), (2, None)).coalesce(1))
    table.append(rows((3, "b")))
    assert collect_sorted_rows(table.on([None])) == [(2, None)]
    assert len(table.on(["b"]).inputFiles()) == 1


def test_expire_deletes_only_unused_folders_from_same_instance(
    spark, table, rows, tmp_path
):
    table.append(rows((1, "a")))
    reopened_table = CommittedTable(spark, str(tmp_path / "my table"), SCHEMA, ["part"])
    reopened_table.replace(rows((2, "a")))
    preexisting_folders = reopened_table.unused_folders()
    reopened_table.replace(rows((3, "a/b"), (4, "c"), (5, None)))
    reopened_table.replace_partitions(rows((6, "a/b")), ["a/b", None])
    assert len(reopened_table.unused_folders()) == 4

    reopened_table.expire()
    assert reopened_table.unused_folders() == preexisting_folders
    assert collect_sorted_rows(reopened_table.read()) == [(4, "c"), (6, "a/b")]


def test_auto_compaction_limits_segment_count(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(committed_table, "SEGMENTS_PER_MERGE", 3)
    monkeypatch.setattr(committed_table, "RETENTION_SECONDS", 0)
    table = AutoCompactingTable(
        spark, str(tmp_path), SCHEMA, fold=lambda df: df.distinct()
    )
    for batch_id in range(20):
        table.append(
            rows((batch_id, "a"), (-1, "again")).coalesce(1), Batch("stream", batch_id)
        )
        assert len(list(tmp_path.glob("data/*"))) <= 7
    table.append(rows((19, "a")), Batch("stream", 19))
    assert collect_sorted_rows(table.last_written()) == [(-1, "again"), (19, "a")]
    assert collect_sorted_rows(table.read(), "id") == [
        (n,) for n in (-1, -1, -1, -1, *range(20))
    ]


def test_workspace_uses_shared_folder_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "other").touch()
    with mock.patch("tillscope.workspace.shared_folder", return_value=str(tmp_path)):
        with Workspace(spark, "test") as workspace:
            assert workspace.save(spark.range(3)).count() == 3
            assert list(tmp_path.rglob("*.parquet"))
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "other")]


def test_scratch_scope_cleans_up_materialized_data(spark, tmp_path):
    with mock.patch("tillscope.workspace.shared_folder", return_value=str(tmp_path)):
        with scratch_scope(spark):
            assert materialize(spark.range(3)).count() == 3
        assert not list(tmp_path.iterdir())
        assert materialize(spark.range(3)).count() == 3


def test_temporary_folders_have_unique_paths(spark, tmp_path):
    first, second = (TemporaryFolder(spark, str(tmp_path), "same") for _ in range(2))
    first.discard()
    assert not first.exists() and second.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(conf={})
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "local[2]"
    assert shared_folder(session).startswith("file:")

    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert shared_folder(session) == "hdfs:///checkpoints"
