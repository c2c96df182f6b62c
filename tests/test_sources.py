"""Check that table writes are atomic, idempotent per commit marker, and durable once committed."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from shelfrank.sources.namespace import Namespace
from shelfrank.sources.scratch import Workspace, materialize, get_shared_folder
from shelfrank.sources.tables import KeyedTable, CommitMarker, Table
from tests.comparison import get_physical_plan
from tests.helpers import collect_sorted, table


def test_failed_write_preserves_previous_version(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    first_version_df = target_table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        target_table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('broken')) AS id")
        )
    assert target_table.read().count() == 3
    assert target_table.replace(spark.range(5)).count() == 5
    assert first_version_df.count() == 3
    assert target_table.superseded_folders() and not set(
        target_table.superseded_folders()
    ) & set(target_table.folders())


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table has been written"):
        Table(spark, str(tmp_path / "nothing")).read()


def test_append_is_idempotent_per_commit_marker(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    for marker in (
        CommitMarker("a", 0),
        CommitMarker("a", 1),
        CommitMarker("a", 0),
        CommitMarker("b", 0),
    ):
        target_table.append(spark.range(1), marker)
    assert target_table.read().count() == 3


def test_only_specified_partitions_are_replaced(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    schema = "day string, value int"
    target_table.replace_partitions(
        table(spark, schema, [("a", 1), ("b", 1), ("c", 1)]),
        col("day"),
        ["a", "b", "c"],
    )
    target_table.replace_partitions(
        table(spark, schema, [("b", 2)]), col("day"), ["b", "c"]
    )
    assert collect_sorted(target_table.read()) == [("a", 1), ("b", 2)]


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "PARTS_PER_MERGE", 2)
    target_table = KeyedTable(spark, str(tmp_path), ["key"], newest_by="version")
    for batch_id, version in enumerate([1, 3, 2, 3, 0]):
        target_table.upsert(
            table(
                spark,
                "key int, version int, write int",
                [(0, version, batch_id), (batch_id + 1, 0, batch_id)],
            )
        )
    assert collect_sorted(target_table.read()) == [
        (0, 3, 3),
        *((batch_id + 1, 0, batch_id) for batch_id in range(5)),
    ]
    assert collect_sorted(
        target_table.read(among=table(spark, "key int", [(0,), (0,), (9,)]))
    ) == [(0, 3, 3)]
    assert len(target_table.folders()) == 2


def test_reopened_namespace_registers_existing_tables(spark, tmp_path):
    namespace_dir = str(tmp_path / "with space")
    Namespace(spark, "written", namespace_dir).open().store("numbers", spark.range(4))
    Namespace(spark, "reopened", namespace_dir).open()
    assert spark.sql("SELECT sum(id) FROM reopened.numbers").first()[0] == 6


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_workspace_deletes_only_its_own_unretained_files(spark):
    def input_files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    external_df = materialize(spark.range(1))
    with Workspace(spark) as workspace:
        released_df, temp_df, retained_df = (
            workspace.store(external_df) for _ in range(3)
        )
        workspace.keep(retained_df)
        workspace.release(released_df, external_df)
        assert list(map(input_files_exist, (released_df, temp_df))) == [False, True]
    assert list(map(input_files_exist, (temp_df, retained_df, external_df))) == [
        False,
        True,
        True,
    ]


def test_partitioned_appends_read_as_one_table_with_partition_pruning(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    schema = "day date, value int"
    batches = [
        [(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)],
        [],
        [(date(2024, 1, 2), 3)],
        [(None, 4)],
    ]
    for rows in batches:
        target_table.append(table(spark, schema, rows), by="day")
    assert collect_sorted(target_table.read()) == [
        row for rows in batches for row in rows
    ]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        target_table.read().filter("day = '2024-01-02'")
    )
    assert collect_sorted(target_table.written_since(2), "value") == [
        (3,),
        (4,),
    ] and target_table.only_grew_since(2)
    target_table.replace(target_table.read())
    assert not target_table.only_grew_since(2)
