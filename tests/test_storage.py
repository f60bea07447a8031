"""Tests for shared temporary storage and versioned tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kitchenclock.sources import versioned
from kitchenclock.sources.inputs import read_table
from kitchenclock.sources.storage import materialize, get_shared_dir
from kitchenclock.sources.versioned import VersionedTable
from tests.builders import make_df
from tests.comparing import assert_same_rows, settings

SCHEMA = "key string, value int"


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_configured_checkpoint_dir_is_used_and_not_overridden():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, None))


def test_local_session_falls_back_to_temp_dir():
    session = make_mock_session("local[2]", None)
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert_same_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "my table"), SCHEMA, keys=["key"])


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, records).coalesce(1)


def test_replace_and_append(table, rows):
    assert_same_rows(table.read(), [])
    first_commit = table.append(rows(("a", 1)), "first")
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    table.append(rows(("b", 3)), "second")
    assert_same_rows(table.read(), [("b", 2), ("b", 3)])
    assert_same_rows(snapshot_df, [("a", 1)])
    assert table.has("second") and not table.has("third")
    assert table.obsolete_folders() == [table.folder(first_commit)]


def test_upsert_replaces_all_rows_for_a_key(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.upsert(rows(("a", 5), (None, 6), ("c", 7)), "one")
    table.upsert(rows(("c", 8), ("c", 9)), "two")
    table.upsert(rows(), "three")
    assert_same_rows(table.read(), [("a", 5), ("b", 3), (None, 6), ("c", 8), ("c", 9)])
    assert_same_rows(table.read_written("two"), [("c", 8), ("c", 9)])


def test_batch_reads_and_compacts_only_affected_bucket(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "COMMITS_PER_MERGE", 3)
    first_commit = table.replace(rows(*((f"key {i}", i) for i in range(100))))
    for step in range(4):
        table.upsert(rows(("key 7", -step)), f"step-{step}")

    updated_df = table.read_keys(rows(("key 7", None)))
    assert_same_rows(updated_df, [("key 7", -3)])
    (bucket,) = {Path(file).parent.name for file in updated_df.inputFiles()}
    commits_by_bucket = dict(table.head().parts)
    assert [commit.kind for commit in commits_by_bucket.pop(bucket)] == [
        "merge1",
        "upsert",
        "upsert",
    ]
    assert (
        list(commits_by_bucket.values())
        == [[first_commit]] * len(commits_by_bucket)
        != []
    )
    assert_same_rows(
        table.read(), [(f"key {i}", -3 if i == 7 else i) for i in range(100)]
    )
    assert_same_rows(table.read_written("step-1"), [("key 7", -1)])


def test_appends_are_compacted_without_listing_full_commit_history(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "COMMITS_PER_MERGE", 3)
    for step in range(11):
        VersionedTable(spark, str(tmp_path), SCHEMA).append(
            rows(("a", step)), f"step-{step}"
        )

    glob_spy = Mock(wraps=versioned.glob)
    monkeypatch.setattr(versioned, "glob", glob_spy)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert [commit.kind for commit in table.head().parts[""]] == [
        "merge2",
        "append",
        "append",
    ]
    assert glob_spy.call_count < table.head().number
    glob_spy.reset_mock()
    assert table.has("step-10")
    table.append(rows(("a", 11)), "step-11")
    assert_same_rows(table.read(), [("a", step) for step in range(12)])
    assert glob_spy.call_count < 10 and all(
        f"{tmp_path}/commit=*" not in call.args[1] for call in glob_spy.mock_calls
    )


def test_bucketing_is_preserved_when_shuffle_partitions_change(spark, table, rows):
    table.replace(rows(*((key, 1) for key in "abcdef")))
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        VersionedTable(spark, table.path, SCHEMA, keys=["key"]).upsert(
            rows(*((key, 2) for key in "abcde")), "later"
        )
    assert_same_rows(
        table.read_keys(rows(*((key, 0) for key in "def"))),
        [("d", 2), ("e", 2), ("f", 1)],
    )


def test_read_table_supports_catalog_tables(spark, rows):
    rows(("a", 1)).createOrReplaceGlobalTempView("kitchens")
    assert_same_rows(read_table(spark, "table:global_temp", "kitchens"), [("a", 1)])


def test_uncommitted_writes_are_not_visible(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            rows(("b", 2)).withColumn(
                "value", F.raise_error("made to fail").cast("int")
            ),
            "failed",
        )
    # Simulate a crash during commit, which leaves data files without a _SUCCESS marker.
    uncommitted_dir = table.folder(table.replace(rows(("c", 3)), "killed"))
    Path(uncommitted_dir, "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 1)])
    assert not table.has("failed") and not table.has("killed")
    assert table.obsolete_folders() == []
    table.append(rows(("d", 4)), "killed")
    assert_same_rows(table.read(), [("a", 1), ("d", 4)])
    assert uncommitted_dir in table.obsolete_folders()


def test_rejects_table_path_with_glob_characters(spark):
    with pytest.raises(ValueError, match="pattern"):
        VersionedTable(spark, "/out/report [1]", SCHEMA)


def test_rejects_tag_with_path_traversal(table, rows):
    with pytest.raises(ValueError, match="tag"):
        table.append(rows(), "../elsewhere")
