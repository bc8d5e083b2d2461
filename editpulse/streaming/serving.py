"""Serving layer: deliver results, maintain their latest values and record snapshot history.

Stream time is the maximum ``record_time`` seen so far. A row with only ``record_time`` set is a
heartbeat, which advances snapshots and retention when no results arrive.
"""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from editpulse.functions.measures import build_aggregates
from editpulse.functions.results import (
    decode_results,
    filter_valid_messages,
    with_delivery_columns,
    with_message_rejection_reason,
)
from editpulse.functions.times import (
    MICROSECOND,
    from_micros,
    timestamp_lit,
    to_epoch_micros,
)
from editpulse.jobs.history import (
    SNAPSHOT_KEY,
    SNAPSHOT_VALUE_COLUMNS,
    delete_expired_rows,
    get_history_table,
)
from editpulse.operators.history import DEPLOYMENT_KEY, MESSAGE_ORDER, sample_and_hold
from editpulse.operators.latest import (
    CACHE_KEY,
    build_cache_entries,
    filter_unexpired_entries,
    merge_entries,
)
from editpulse.operators.ranking import newest
from editpulse.rules import (
    CACHED_CHANNELS,
    DESTINATION_PREFIX,
    RESULT_CHANNELS,
    SNAPSHOT_INTERVALS,
    Retention,
)
from editpulse.session import cached
from editpulse.sources.files import FileSystem
from editpulse.sources.inputs import SCHEMAS
from editpulse.sources.tables import Table, partition_by_hash
from editpulse.sources.topics import Folder
from editpulse.streaming.runner import Runner, advance_stream_time, union_with_state

log = logging.getLogger(__name__)

DELIVERY_SCHEMA = """
    message_id bigint, deployment_id bigint, destination string, record_time timestamp,
    payload string, edits bigint"""
SKIPPED_SCHEMA = f"{SCHEMAS['result_records']}, fault string"
LATEST_SCHEMA = f"{SCHEMAS['latest_cache']}, message_id bigint"


@dataclass(frozen=True)
class ServingStore:
    """The serving layer's outputs, stored under one root folder."""

    folder: str
    latest_buckets: int = 8

    @property
    def delivered(self) -> Folder:
        """The folder of delivered messages, with one output per channel."""
        return Folder(f"{self.folder}/delivered")

    @property
    def skipped(self) -> Folder:
        return Folder(f"{self.folder}/skipped")

    def latest(self, spark: SparkSession) -> Table:
        partitioning = partition_by_hash("deployment_id", buckets=self.latest_buckets)
        return Table(spark, f"{self.folder}/latest", partitioning, LATEST_SCHEMA)

    def history(self, spark: SparkSession, channel: str) -> Table:
        return get_history_table(spark, f"{self.folder}/history", channel)

    def seed_latest(self, entries: DataFrame) -> None:
        """Initialize the latest-value table from ``entries`` if it does not exist."""
        null_message_id = F.lit(None).cast("bigint")
        self.latest(entries.sparkSession).create(
            entries.withColumn("message_id", null_message_id)
        )

    def seed_history(self, snapshots: DataFrame, channel: str) -> None:
        """Initialize a history table if it does not exist. Messages never overwrite seeded rows."""
        null_message_columns = (
            "timestamp(NULL) AS record_time",
            "bigint(NULL) AS message_id",
        )
        self.history(snapshots.sparkSession, channel).create(
            snapshots.selectExpr("*", *null_message_columns)
        )

    def clock(self, spark: SparkSession) -> datetime | None:
        """Return the stream time up to which all history tables have been written."""
        times = [
            self.history(spark, channel).notes.get("clock")
            for channel in SNAPSHOT_INTERVALS
        ]
        return None if None in times else from_micros(min(times))

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """List the folders of expired or replaced rows that earlier runs left on disk."""
        tables = [
            self.latest(spark),
            *(self.history(spark, name) for name in SNAPSHOT_INTERVALS),
        ]
        return [folder for table in tables for folder in table.unused_folders()]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Summarize deliveries, skips, the live message and snapshots per deployment and channel."""
        channel_expr = (
            f"substring(destination, {len(DESTINATION_PREFIX) + 1}) AS channel"
        )
        delivered = self.delivered.read(spark, DELIVERY_SCHEMA).selectExpr(
            "deployment_id", channel_expr, "record_time", "'delivered' AS store"
        )
        skipped = self.skipped.read(spark, SKIPPED_SCHEMA).selectExpr(
            *CACHE_KEY, "record_time", "'skipped' AS store"
        )
        combined = delivered.unionByName(skipped)
        stream_time = combined.selectExpr("max(record_time)").scalar()
        unexpired = filter_unexpired_entries(self.latest(spark).read(), stream_time)
        other_dfs = [unexpired.select(*CACHE_KEY, "message_id")] + [
            self.history(spark, name)
            .read()
            .selectExpr("deployment_id", f"'{name}' AS channel", "'history' AS store")
            for name in SNAPSHOT_INTERVALS
        ]
        for df in other_dfs:
            combined = combined.unionByName(df, allowMissingColumns=True)
        return combined.groupBy(CACHE_KEY).agg(
            *build_aggregates(
                delivered="count_if(store = 'delivered')",
                skipped="count_if(store = 'skipped')",
                live_message_id="max(message_id)",
                snapshots="count_if(store = 'history')",
            )
        )


def start_routing(
    messages: DataFrame, store: ServingStore, runner: Runner, new_only: bool = False
) -> StreamingQuery:
    """Route valid messages to their channel's output and invalid ones to the skipped output.

    With ``new_only``, the first run ignores messages that already exist.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_delivery_columns(batch_df)) as validated_df:
            _route_messages(validated_df, batch_id, store)

    _initialize_checkpoint(messages, runner, new_only)
    return runner.each_batch(messages, route_batch)


def start_latest(
    messages: DataFrame, store: ServingStore, runner: Runner
) -> StreamingQuery:
    """Upsert each deployment's latest values, keeping the newest regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_latest(filter_valid_messages(batch_df, CACHED_CHANNELS), store)

    return runner.each_batch(messages, upsert_batch)


def start_snapshots(
    messages: DataFrame, store: ServingStore, runner: Runner, channel: str
) -> StreamingQuery:
    """Snapshot each deployment's latest result on ``channel`` at every tick of stream time."""

    def snapshot_batch(batch_df: DataFrame, batch_id: int) -> None:
        _record_snapshots(batch_df, batch_id, store, runner, channel)

    return runner.each_batch(messages, snapshot_batch)


def start_serving(
    messages: DataFrame,
    store: ServingStore,
    runner: Runner,
    new_only: bool = False,
    retention: Retention | None = Retention(),
    until: datetime | None = None,
) -> StreamingQuery:
    """Run routing, latest-value upserts, both snapshot histories and retention in one query.

    Stream time advances to ``until`` even if no message reaches it. To keep it advancing
    indefinitely, add :func:`wall_clock` or other heartbeats to the messages.
    """
    spark = messages.sparkSession
    heartbeat_topic = Folder(f"{runner.checkpoint}/timer")

    def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            with_delivery_columns(batch_df.filter("message_id IS NOT NULL"))
        ) as validated_df:
            if not validated_df.isEmpty():
                _route_messages(validated_df, batch_id, store)
                _upsert_latest(
                    validated_df.filter("valid").select(batch_df.columns), store
                )
        for channel in SNAPSHOT_INTERVALS:
            _record_snapshots(batch_df, batch_id, store, runner, channel, retention)

    stream = with_heartbeats(
        messages, heartbeat_topic.stream(spark, "record_time timestamp")
    )
    _initialize_checkpoint(stream, runner, new_only)
    if until is not None:
        heartbeat = spark.range(1, numPartitions=1).select(
            timestamp_lit(until).alias("record_time")
        )
        heartbeat_topic.publish(heartbeat, to_epoch_micros(until))
    return runner.each_batch(stream, serve_batch)


def with_heartbeats(messages: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Union ``messages`` with one heartbeat per row of the single-column ``timestamps`` stream."""
    return messages.unionByName(
        timestamps.toDF("record_time"), allowMissingColumns=True
    )


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a stream that emits the current time once per second."""
    return (
        spark.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .select("timestamp")
    )


def _initialize_checkpoint(messages: DataFrame, runner: Runner, new_only: bool) -> None:
    fs = FileSystem(messages.sparkSession)
    marker_path = f"{runner.checkpoint}/started"
    if not fs.exists(marker_path):
        if new_only:
            replace(runner, every=None).each_batch(
                messages, lambda *_: None
            ).awaitTermination()
        fs.create_text(marker_path, "")


def _route_messages(
    validated_df: DataFrame, batch_id: int, store: ServingStore
) -> None:
    columns = StructType.fromDDL(DELIVERY_SCHEMA).names
    for channel in RESULT_CHANNELS:
        deliveries = validated_df.filter(f"valid AND channel = '{channel}'").select(
            columns
        )
        (store.delivered / channel).publish(deliveries, batch_id)
    invalid_df = with_message_rejection_reason(validated_df.filter("NOT valid"))
    store.skipped.publish(
        invalid_df.select(StructType.fromDDL(SKIPPED_SCHEMA).names), batch_id
    )
    if log.isEnabledFor(logging.INFO):
        rejection_counts = dict(invalid_df.groupBy("fault").count().collect())
        log.info(
            "Batch %d: invalid messages set aside: %s",
            batch_id,
            rejection_counts or "none",
        )


def _upsert_latest(valid_df: DataFrame, store: ServingStore) -> None:
    store.latest(valid_df.sparkSession).upsert(
        build_cache_entries(valid_df), merge_entries
    )


def _record_snapshots(
    batch_df: DataFrame,
    batch_id: int,
    store: ServingStore,
    runner: Runner,
    channel: str,
    retention: Retention | None = None,
) -> None:
    """Append the snapshots due in this batch. Any message, valid or not, advances stream time.

    Each snapshot records its source message, so a late message can overwrite the ticks at which
    it was the newest. The history is therefore independent of micro-batch boundaries.
    """
    spark = batch_df.sparkSession
    state_table = Table(spark, f"{runner.checkpoint}/held/{channel}")
    previous_micros = state_table.notes.get("clock")
    stream_time = advance_stream_time(batch_df, "record_time", previous_micros)
    if state_table.has_batch(batch_id) or stream_time is None:
        return
    history = store.history(spark, channel)
    cutoff = retention.cutoff(stream_time) if retention else None

    def build_snapshots(
        results: DataFrame, since: datetime | None, until: datetime
    ) -> DataFrame:
        return sample_and_hold(
            results, SNAPSHOT_INTERVALS[channel], until, since
        ).selectExpr(
            "tick_no AS snapshot_id",
            "deployment_id",
            *SNAPSHOT_VALUE_COLUMNS[channel],
            "recorded_at",
            *MESSAGE_ORDER,
        )

    with cached(decode_results(batch_df, channel)) as new_results:
        since = cutoff
        if previous_micros is not None:
            history.upsert(
                build_snapshots(new_results, cutoff, from_micros(previous_micros)),
                _merge_snapshots,
            )
            since = max(
                filter(None, [cutoff, from_micros(previous_micros) + MICROSECOND])
            )
        all_results = union_with_state(new_results, state_table)
        new_snapshots = history.unseen(
            build_snapshots(all_results, since, stream_time), SNAPSHOT_KEY
        )
        history.append(new_snapshots, batch_id, clock=to_epoch_micros(stream_time))
        history.fold()
        if cutoff and delete_expired_rows(history, cutoff):
            history.vacuum()
        state_table.overwrite(
            newest(all_results, DEPLOYMENT_KEY, MESSAGE_ORDER),
            batch_id,
            clock=to_epoch_micros(stream_time),
        )


def _merge_snapshots(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Keep the newest message per snapshot key, preserving seeded rows (null ``message_id``)."""
    stored = stored.unionByName(arrived.limit(0), allowMissingColumns=True)
    seeded = stored.filter("message_id IS NULL")
    candidates = stored.filter("message_id IS NOT NULL").unionByName(arrived)
    updated = newest(candidates, SNAPSHOT_KEY, MESSAGE_ORDER).join(
        seeded, SNAPSHOT_KEY, "left_anti"
    )
    return seeded.unionByName(updated)
