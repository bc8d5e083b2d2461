"""Start streaming queries and manage their checkpoints and persistent state."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.times import from_micros, format_interval
from editpulse.session import default_settings, is_single_machine
from editpulse.sources.files import FileSystem
from editpulse.sources.scratch import scratch_scope
from editpulse.sources.tables import UNPARTITIONED, Table
from editpulse.sources.topics import Topic

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_CHECKPOINT_FILE_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
STREAM_SETTINGS = {
    # State grows with the number of active users, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a hot key's events into sessions locally before they are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Micro-batches are cached only briefly, and their JSON gains nothing from dictionary encoding.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Runner:
    """Starts a streaming query with ``checkpoint`` as its checkpoint location.

    ``every`` is the processing-time trigger interval; if set, the query runs until stopped.
    Otherwise it processes the available data and terminates, which suits scheduled runs.
    """

    checkpoint: str
    every: timedelta | None = None

    def __truediv__(self, name: str) -> "Runner":
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def into(self, stream: DataFrame, topic: Topic) -> StreamingQuery:
        """Append a stream to a topic."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not topic.publish(batch_df, batch_id):
                _drain(batch_df)

        return self.each_batch(stream, publish_batch)

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` per micro-batch, replaying the last after a crash."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": format_interval(self.every)}
            if self.every
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        spark = stream.sparkSession
        # A query copies the session's settings when it starts.
        with _start_lock, default_settings(spark, self._settings(spark)):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def carrying(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int, Table], None],
        partitioning: str = UNPARTITIONED,
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id, state_table)`` with state kept across micro-batches.

        Keyed state would send all rows for a key through one task. A state table lets micro-batches
        use the same skew-resistant operators as the archive. ``handler`` must publish its output
        first and update ``state_table`` last, with the batch id, which marks the batch as committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            state_table = Table(
                batch_df.sparkSession, f"{self.checkpoint}/carried", partitioning
            )
            if state_table.has_batch(batch_id):
                _drain(batch_df)
            else:
                handler(batch_df, batch_id, state_table)

        return self.each_batch(stream, process_batch)

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        settings = dict(STREAM_SETTINGS)
        if is_single_machine(spark):
            # State partitions are not coalesced, and the default of 200 would overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if FileSystem(spark).is_local(self.checkpoint):
            # On a local file system, the default manager spawns a process for every rename.
            settings["spark.sql.streaming.checkpointFileManagerClass"] = (
                _CHECKPOINT_FILE_MANAGER
            )
        return settings


class QueryGroup:
    """Streaming queries with a shared lifecycle. As a context manager, stops them all on exit."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []
        self._last_steps: list[Callable[[], None]] = []

    def __enter__(self) -> "QueryGroup":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    @contextmanager
    def starting(self) -> Iterator["QueryGroup"]:
        """Yield the group for adding queries, and stop those already started if the block raises."""
        try:
            yield self
        except BaseException:
            self.stop()
            raise

    def add(self, query: StreamingQuery) -> None:
        self.queries.append(query)

    def after_stop(self, callback: Callable[[], None]) -> None:
        """Register ``callback`` to run once when the group terminates or is stopped."""
        self._last_steps.append(callback)

    def await_termination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        with self:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        while self._last_steps:
            self._last_steps.pop()()


def advance_stream_time(
    df: DataFrame, time_col: str, previous_micros: int | None = None
) -> datetime | None:
    """Return the later of the maximum ``time_col`` and ``previous_micros`` (epoch microseconds)."""
    max_micros = df.selectExpr(f"unix_micros(max({time_col}))").first()[0]
    candidates = [value for value in (max_micros, previous_micros) if value is not None]
    return from_micros(max(candidates)) if candidates else None


def union_with_state(df: DataFrame, state_table: Table) -> DataFrame:
    """Union ``df`` with the state rows saved by earlier micro-batches."""
    return (
        df.unionByName(state_table.read(), allowMissingColumns=True)
        if state_table.parts
        else df
    )


def _drain(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since stateful operators commit only when read."""
    batch_df.write.format("noop").mode("append").save()
