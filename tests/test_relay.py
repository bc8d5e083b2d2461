"""A relayed batch is deleted only after every reader has committed it."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from editpulse.sources.topics import Folder
from editpulse.streaming.relay import Relay
from editpulse.streaming.runner import Runner
from tests.helpers import collect_sorted_tuples


def make_relay(spark, base_dir: Path) -> Relay:
    return Relay(spark, Folder(f"{base_dir}/relay"), "id bigint")


def retained_batch_ids(base_dir: Path) -> list[int]:
    return sorted(
        int(path.name.partition("=")[2]) for path in base_dir.glob("relay/batch=*")
    )


def run_copy_query(relay: Relay, base_dir: Path, name: str):
    query = Runner(f"{base_dir}/checkpoints/{name}").into(
        relay.stream(), Folder(f"{base_dir}/{name}")
    )
    query.awaitTermination()
    return query


def test_batches_are_retained_so_slowest_reader_resumes_without_data_loss(
    spark, tmp_path
):
    relay = make_relay(spark, tmp_path)
    relay.publish(spark.range(0, 2), 0)
    slow_query = run_copy_query(relay, tmp_path, "slow")
    relay.publish(spark.range(0), 1)
    relay.publish(spark.range(2, 4), 2)
    fast_query = run_copy_query(relay, tmp_path, "fast")
    assert retained_batch_ids(tmp_path) == [0, 1, 2]

    relay.is_read_by([slow_query, fast_query])
    relay.publish(spark.range(4, 6), 3)
    assert retained_batch_ids(tmp_path) == [1, 2, 3]

    relay.is_read_by(
        [run_copy_query(relay, tmp_path, name) for name in ("slow", "fast")]
    )
    relay.publish(spark.range(4, 6), 3)
    assert retained_batch_ids(tmp_path) == [3]
    for name in ("slow", "fast"):
        output_df = Folder(f"{tmp_path}/{name}").read(spark, "id bigint")
        assert collect_sorted_tuples(output_df) == [(n,) for n in range(6)]


def test_read_but_uncommitted_batch_is_retained(spark, tmp_path):
    relay = make_relay(spark, tmp_path)
    relay.publish(spark.range(2), 0)
    reader = Runner(f"{tmp_path}/state").each_batch(
        relay.stream(), lambda batch_df, _: batch_df.count() / 0
    )
    with pytest.raises(StreamingQueryException):
        reader.awaitTermination()
    relay.is_read_by([reader])
    relay.release(before=1)
    assert retained_batch_ids(tmp_path) == [0]


def test_batches_from_previous_run_are_read_but_not_deleted(spark, tmp_path):
    make_relay(spark, tmp_path).publish(spark.range(1), 0)
    relay = make_relay(spark, tmp_path)
    relay.publish(spark.range(1), 0)
    relay.publish(spark.range(1, 2), 1)
    relay.is_read_by([run_copy_query(relay, tmp_path, "copy")])
    relay.release(before=2)
    assert retained_batch_ids(tmp_path) == [0]
    assert collect_sorted_tuples(
        Folder(f"{tmp_path}/copy").read(spark, "id bigint")
    ) == [(0,), (1,)]
