"""Tests for output targets, incremental tables, the run lock and scratch storage."""

import logging
import os
import random
import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pestle import storage
from pestle.errors import NotPublishedError, RunActiveError
from pestle.operators.components import connected_components
from pestle.sinks.incremental import AppendOnlyTable, KeyedTable
from pestle.sinks.lock import run_lock
from pestle.sinks.targets import PartitionedTarget, Target, publish
from tests.support import (
    configured,
    make_df,
    collect_rows,
    collect_sorted_rows,
    read_csv_lines,
    read_parquet_rows,
)


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(F.raise_error(F.lit("made to fail")).isNull())


class TestTarget:
    def test_publish_replaces_previous_version(self, spark, output_dir):
        target = Target(spark, output_dir)
        publish(spark.range(5), target)
        publish(spark.range(2), target)
        assert collect_sorted_rows(target.read()) == [(0,), (1,)]
        assert target.versions.superseded() == [f"{output_dir}/v000001"]

    def test_existing_reader_is_isolated_from_new_version(self, spark, output_dir):
        target = Target(spark, output_dir)
        previous_df = publish(spark.range(5), target)
        publish(spark.range(2), target)
        assert previous_df.count() == 5

    def test_failed_publish_preserves_current_version_and_allows_retry(
        self, spark, output_dir
    ):
        target = Target(spark, output_dir)
        publish(spark.range(1), target)
        with pytest.raises(Exception, match="made to fail"):
            publish(make_failing_df(spark.range(5)), target)
        assert target.read().count() == 1
        assert publish(spark.range(3), target).count() == 3

    def test_no_target_is_committed_if_any_write_fails(self, spark, tmp_path):
        table = Target(spark, str(tmp_path / "table"))
        export = Target(spark, str(tmp_path / "csv"), "csv")
        publish(spark.range(1), table, export)
        with pytest.raises(Exception, match="UNSUPPORTED_DATA_TYPE"):
            publish(spark.range(5).select(F.array("id").alias("ids")), table, export)
        assert collect_rows(table.read()) == collect_rows(export.read()) == [(0,)]

    def test_all_targets_receive_same_rows_in_order(self, spark, tmp_path, caplog):
        table = Target(spark, str(tmp_path / "table"))
        export = Target(spark, str(tmp_path / "csv"), "csv")
        random_uuid = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
        with caplog.at_level(logging.INFO, "pestle"):
            publish(
                spark.range(50).select(random_uuid.alias("token")).orderBy("token"),
                table,
                export,
            )
        tokens = read_parquet_rows(table.current_folder())["token"].to_pylist()
        assert (
            tokens
            == sorted(tokens)
            == [
                line
                for line in read_csv_lines(export.current_folder())
                if line != "token"
            ]
        )
        assert caplog.messages == [
            f"published 50 rows to {target.current_folder()}"
            for target in (table, export)
        ]

    @pytest.mark.parametrize("file_format", ["parquet", "csv"])
    def test_multi_file_output_can_be_read_in_order(
        self, spark, output_dir, file_format
    ):
        target = Target(spark, output_dir, file_format)
        # Later files are larger, so Spark would read them first by default.
        df = spark.range(3000, 0, -1, numPartitions=12).withColumn(
            "pad", F.repeat(F.lit("x"), 3001 - F.col("id"))
        )
        publish(df, target)
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
            assert (
                collect_rows(target.read_in_order())
                == collect_rows(df)
                != collect_rows(target.read())
            )

    def test_small_output_writes_one_file_per_target(self, spark, tmp_path):
        targets = [Target(spark, str(tmp_path / name)) for name in "ab"]
        publish(spark.range(1000).orderBy(F.desc("id")), *targets)
        assert [len(target.read().inputFiles()) for target in targets] == [1, 1]

    def test_empty_csv_export_includes_header(self, spark, output_dir):
        export = Target(spark, output_dir, "csv")
        assert publish(spark.range(0), export).isEmpty()
        assert read_csv_lines(export.current_folder()) == ["id"]

    def test_duplicate_targets_are_rejected(self, spark, output_dir):
        with pytest.raises(ValueError, match="different targets"):
            publish(
                spark.range(1), Target(spark, output_dir), Target(spark, output_dir)
            )

    def test_read_before_first_publish_raises(self, spark, output_dir):
        with pytest.raises(NotPublishedError):
            Target(spark, output_dir).read()


class TestPartitionedTarget:
    def test_overwrites_only_specified_partitions(self, spark, output_dir):
        target = PartitionedTarget(spark, output_dir, "part")
        target.replace(
            make_df(spark, "part int, run int", (1, 1), (2, 1), (3, 1), (None, 1))
        )
        target.replace(
            make_df(spark, "part int, run int", (1, 2), (2, 2), (3, 2)), [1, 2]
        )
        target.replace(make_df(spark, "part int, run int", (4, 3)), [2, 4])
        assert collect_sorted_rows(target.read()) == [(1, 2), (3, 1), (4, 3), (None, 1)]

    def test_partition_overwrite_supersedes_previous_version(self, spark, output_dir):
        target = PartitionedTarget(spark, output_dir, "part")
        for run, partitions in enumerate([None, [1], [1]]):
            target.replace(make_df(spark, "part int, run int", (1, run)), partitions)
        assert target.versions.superseded() == [f"{output_dir}/v000002"]


class TestKeyedTable:
    def test_upserts_and_deletes_match_dict_across_compactions(self, spark, output_dir):
        table = KeyedTable(spark, output_dir, ["key"], max_change_layers=2)
        expected = dict.fromkeys([None, *range(39)], 0)
        table.replace(make_df(spark, "key int, value int", *expected.items()), 0)
        rng, snapshots = random.Random(0), set()
        for position in range(1, 9):
            changes = [
                (key, position, rng.random() < 0.4)
                for key in rng.sample([None, *range(30, 45)], 4)
            ]
            table.upsert(
                make_df(spark, "key int, value int, gone boolean", *changes),
                position,
                delete_if="gone",
            )
            for key, value, is_deleted in changes:
                expected[key] = value
                if is_deleted:
                    del expected[key]
            assert sorted(collect_rows(table.read()), key=str) == sorted(
                expected.items(), key=str
            )
            layers = table.versions.current().layers
            assert len(layers) <= 3
            snapshots.add(layers[0].name)
        assert (
            len(snapshots) == 2
        ), "small changes are merged with each other, large ones into the snapshot"

    def test_upsert_writes_only_incoming_rows(self, spark, output_dir):
        table = KeyedTable(spark, output_dir, ["id"])
        table.upsert(spark.range(1000), 1)
        table.upsert(spark.range(999, 1001), 2)
        assert [layer.row_count for layer in table.versions.current().layers] == [
            1000,
            2,
        ]

    def test_writes_are_idempotent_per_position(self, spark, output_dir):
        table = KeyedTable(spark, output_dir, ["key"])
        for position in (1, 2, 2, 1):
            table.merge(
                make_df(spark, "key int, total bigint", (1, 10)),
                position,
                [F.sum("total").alias("total")],
            )
        table.replace(make_df(spark, "key int, total bigint"), 2)
        assert (collect_rows(table.read()), table.position) == ([(1, 20)], 2)

    def test_failed_write_can_be_retried(self, spark, output_dir):
        table = KeyedTable(spark, output_dir, ["id"])
        table.upsert(spark.range(1), 1)
        with pytest.raises(Exception, match="made to fail"):
            table.upsert(make_failing_df(spark.range(3)), 2)
        assert (table.read().count(), table.position) == (1, 1)
        table.upsert(spark.range(3), 2)
        assert table.read().count() == 3


def test_append_is_idempotent_per_position(spark, output_dir):
    table = AppendOnlyTable(spark, output_dir)
    for position, row_count in [(0, 2), (1, 0), (2, 1), (2, 1)]:
        table.append(spark.range(row_count), position)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_append_compacts_only_small_layers(spark, output_dir):
    table = AppendOnlyTable(spark, output_dir, max_layers=3)
    table.append(spark.range(100), 0)
    for position in range(100, 105):
        table.append(spark.range(position, position + 1), position)
    layers = table.versions.current().layers
    assert collect_sorted_rows(table.read()) == [(number,) for number in range(105)]
    assert len(layers) <= 3 and layers[0].name == "v000001"


class TestRunLock:
    def test_rejects_second_run_until_lock_is_released(self, spark, output_dir):
        with pytest.raises(ZeroDivisionError), run_lock(spark, output_dir):
            with pytest.raises(RunActiveError), run_lock(spark, output_dir):
                pass
            raise ZeroDivisionError
        with run_lock(spark, output_dir):
            pass
        assert os.listdir(output_dir) == []

    def test_stale_lock_file_is_ignored_but_not_deleted(self, spark, tmp_path):
        lock_file = tmp_path / "run-killed"
        lock_file.touch()
        os.utime(lock_file, (time.time() - 600,) * 2)
        with run_lock(spark, str(tmp_path)):
            pass
        assert lock_file.exists()

    def test_long_run_renews_lease(self, spark, output_dir):
        lease = timedelta(seconds=2)
        with run_lock(spark, output_dir, lease):
            time.sleep(1.5 * lease.total_seconds())
            with pytest.raises(RunActiveError), run_lock(spark, output_dir, lease):
                pass


class TestScratch:
    def test_table_is_deleted_on_context_exit(self, spark):
        with storage.Scratch(spark) as scratch:
            df = scratch.store(spark.range(3), "test")
            table_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
            assert df.count() == 3
        assert table_dir.parent.exists() and not table_dir.exists()

    def test_replace_deletes_previous_table_immediately(self, spark):
        with storage.Scratch(spark) as scratch:
            first_df = scratch.store(spark.range(3), "test")
            table_dir = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
            second_df = scratch.replace(first_df, first_df.filter("id > 0"), "test")
            assert not table_dir.exists() and second_df.count() == 2

    def test_connected_components_cleans_up_intermediate_tables(self, spark):
        checkpoint_root = storage.Folder(spark, storage.get_checkpoint_root(spark))
        entries_before = set(checkpoint_root.names())
        connected_components(spark.range(30).selectExpr("id", "id + 1"))
        assert len(set(checkpoint_root.names()) - entries_before) == 1

    def test_local_fallback_does_not_modify_spark_context(self, spark):
        context = Mock(
            master="local[2]",
            getCheckpointDir=lambda: None,
            _jvm=spark._jvm,
            _jsc=spark._jsc,
        )
        checkpoint_root = storage.get_checkpoint_root(
            SimpleNamespace(sparkContext=context, conf={})
        )
        assert Path(checkpoint_root.removeprefix("file://")).is_dir()
        context.setCheckpointDir.assert_not_called()

    def test_cluster_requires_and_uses_configured_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        configured_session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
        assert storage.get_checkpoint_root(configured_session) == "hdfs:///shared"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
