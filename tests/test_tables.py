"""Test tables and topics: writes are atomic, and a run deletes only the files it created."""

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from editpulse.sources.files import FileSystem
from editpulse.sources.inputs import SCHEMAS
from editpulse.sources.scratch import materialize, scratch_scope
from editpulse.sources.tables import Table
from editpulse.sources.topics import (
    Folder,
    KafkaTopic,
    from_kafka,
    to_kafka,
    resolve_topic,
)
from tests.helpers import at, make_df, make_message, collect_sorted_tuples


def ids(df) -> list[int]:
    return [value for (value,) in collect_sorted_tuples(df, "id")]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id div 10").create(spark.range(0, 30, 5))
    unaffected_files = table.read({0, 2}).inputFiles()
    reopened = Table(spark, str(tmp_path))
    reopened.upsert(
        spark.range(10, 12),
        lambda existing_df, updates_df: existing_df.union(updates_df).distinct(),
    )
    assert ids(reopened.read()) == [0, 5, 10, 11, 15, 20, 25]
    assert reopened.read({0, 2}).inputFiles() == unaffected_files


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).create(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.overwrite(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert ids(Table(spark, str(tmp_path)).read()) == [0, 1, 2]


def test_replayed_batch_is_ignored(spark, tmp_path):
    for clock in (1, 2):
        Table(spark, str(tmp_path)).append(spark.range(2), batch_id=0, clock=clock)
    table = Table(spark, str(tmp_path))
    assert (ids(table.read()), table.notes) == ([0, 1], {"clock": 1})


def test_write_from_stale_snapshot_is_rejected(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    stale_writer = Table(spark, str(tmp_path))
    for _ in range(4):
        writer.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(5))
    assert ids(Table(spark, str(tmp_path)).read()) == [0]


def test_previous_snapshot_remains_readable_after_one_commit(spark, tmp_path):
    snapshot_df = Table(spark, str(tmp_path)).create(spark.range(2)).read()
    Table(spark, str(tmp_path)).overwrite(spark.range(5, 6))
    assert ids(snapshot_df) == [0, 1]


def test_obsolete_files_are_deleted_when_table_is_reopened_for_each_write(
    spark, tmp_path
):
    for row_id in range(5):
        Table(spark, str(tmp_path)).overwrite(spark.range(row_id, row_id + 1))
    assert (
        len(list(tmp_path.glob("data/*")))
        == len(list(tmp_path.glob("versions/*.json")))
        == 2
    )


def test_files_from_another_run_are_listed_but_never_deleted(spark, tmp_path):
    Table(spark, str(tmp_path / "own")).create(spark.range(2))
    shutil.copytree(tmp_path / "own", tmp_path / "inherited")
    (inherited_dir,) = (tmp_path / "inherited").glob("data/*/part=0")
    table = Table(spark, str(tmp_path / "inherited"))
    table.overwrite(spark.range(7, 8))
    table.vacuum()
    assert ids(table.read()) == [7]
    assert table.unused_folders() == [str(inherited_dir)] and any(
        inherited_dir.glob("*.parquet")
    )
    assert not FileSystem(spark).discard(str(tmp_path)) and tmp_path.exists()


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (inner_file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert ids(outer_df) == [0] and not FileSystem(spark).exists(inner_file)


def test_folder_publish_is_idempotent_per_batch(spark, tmp_path):
    folder = Folder(str(tmp_path / "topic"))
    assert ids(folder.read(spark, "id bigint")) == []
    for batch_id in (0, 1, 1):
        folder.publish(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(folder.read(spark, "id bigint")) == [0, 1]


def test_kafka_record_conversion_round_trips(spark):
    kafka_df = spark.createDataFrame(
        [
            ("é".encode(), b"{}", "r.alerts", 3, 42, at(5)),
            (None, None, "r.stats", 0, 1, at(6)),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    records_df = from_kafka(kafka_df).select(
        StructType.fromDDL(SCHEMAS["change_records"]).names
    )
    assert collect_sorted_tuples(records_df) == [
        (1, 0, at(6), None, None),
        (42, 3, at(5), "é", "{}"),
    ]
    messages_df = from_kafka(kafka_df).select(
        StructType.fromDDL(SCHEMAS["result_records"]).names
    )
    assert [
        channel
        for _, channel in collect_sorted_tuples(messages_df, "message_id", "channel")
    ] == [
        "stats",
        "alerts",
    ]
    assert collect_sorted_tuples(to_kafka(from_kafka(kafka_df)), "key", "value") == [
        (None, None),
        ("é", "{}"),
    ]
    assert resolve_topic("kafka://a:1,b:2/edits") / "stats" == KafkaTopic(
        "a:1,b:2", "edits.stats"
    )
    assert resolve_topic("hdfs://name/edits") / "stats" == Folder(
        "hdfs://name/edits/stats"
    )


def test_kafka_round_trip_preserves_deployment_id(spark):
    messages_df = make_df(
        spark, "result_records", [make_message(1, 0, {}, deployment=7)]
    )
    kafka_df = to_kafka(messages_df).selectExpr(
        "*",
        "'r.stats' AS topic",
        "0 AS partition",
        "0L AS offset",
        "now() AS timestamp",
    )
    assert dict(kafka_df.dtypes)["headers"] == "array<struct<key:string,value:binary>>"
    assert collect_sorted_tuples(from_kafka(kafka_df), "deployment_id", "channel") == [
        (7, "stats")
    ]


def test_compaction_preserves_rows_and_limits_folder_count(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id % 2")
    for batch_id in range(6):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
        table.fold(max_folders=2)
        assert len({Path(file).parents[1] for file in table.read().inputFiles()}) <= 2
    assert ids(table.read({1})) == [1, 3, 5] and table.has_batch(5)
