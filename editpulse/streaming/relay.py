"""Fan out micro-batches from one streaming query to several others, deleting them once consumed.

Streaming queries cannot share a scan, so expensive intermediate results are materialized in a
folder. Without cleanup, that folder would grow into a copy of the whole stream, which every reader
would list on every trigger.
"""

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.sources.files import FileSystem
from editpulse.sources.topics import Folder

_BATCH_COLUMN = "relayed_batch"


class Relay:
    """A folder of batches, each deleted once all readers have committed it.

    Only batches published by this instance are deleted. Batches still in flight at shutdown remain
    on disk: the next run reads them but does not delete them.
    """

    def __init__(self, spark: SparkSession, folder: Folder, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._published: set[int] = set()
        self._committed: dict[StreamingQuery, int] = {}
        self._wake_up: str | None = None
        self._lock = threading.Lock()

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it already exists, then delete fully consumed earlier batches."""
        fs = FileSystem(self._spark)
        target_path = self._folder.batch(batch_id).path
        if not fs.exists(target_path):
            staging_path = fs.unique_path(self._folder.path, "_draft-")
            df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.parquet(
                staging_path
            )
            fs.publish_as_own(staging_path, target_path)
            with self._lock:
                self._published.add(batch_id)
        # Keep the current batch: a restarted writer replays it and must find it already published.
        self.release(before=batch_id)

    def stream(self) -> DataFrame:
        """Stream the relayed rows. Queries report the latest batch read as an observed metric."""
        # Spark tolerates a folder being deleted during listing only if the glob matched it.
        batches = self._spark.readStream.schema(
            f"{self._schema}, {_BATCH_COLUMN} bigint"
        ).parquet(self._folder.every_batch, recursiveFileLookup=True)
        return batches.observe(
            _BATCH_COLUMN, F.max(_BATCH_COLUMN).alias("newest")
        ).drop(_BATCH_COLUMN)

    def wake_readers(self) -> None:
        """Add an empty file to trigger a micro-batch in resumed readers, even without new data.

        Spark emits closed windows one micro-batch after the rows that closed them. A reader that
        was stopped between the two would otherwise not emit them until more rows arrive.
        """
        fs = FileSystem(self._spark)
        if not self._published and fs.exists(self._folder.path):
            self._wake_up = (
                self._folder.every_batch.removesuffix("*") + uuid.uuid4().hex
            )
            fs.create_text(self._wake_up, "")

    def is_read_by(self, readers: Sequence[StreamingQuery]) -> None:
        """Register all queries that read :meth:`stream`. No batch is deleted before this call."""
        with self._lock:
            self._committed = dict.fromkeys(readers, -1)

    def release(self, before: int) -> None:
        """Delete the batches with IDs below ``before`` that every reader has committed."""
        with self._lock:
            for reader, committed_id in self._committed.items():
                self._committed[reader] = max(
                    committed_id, _last_committed_batch(reader)
                )
            cutoff_id = min(before - 1, min(self._committed.values(), default=-1))
            for batch_id in [
                published_id
                for published_id in self._published
                if published_id <= cutoff_id
            ]:
                FileSystem(self._spark).discard(self._folder.batch(batch_id).path)
                self._published.remove(batch_id)

    def release_after(self, writer: StreamingQuery) -> None:
        """Delete consumed batches through ``writer``'s last commit. Call after all queries stop."""
        batch_ids = [
            progress.batchId
            for progress in writer.recentProgress
            if "addBatch" in progress.durationMs
        ]
        self.release(before=max(batch_ids, default=-1) + 1)
        if self._wake_up:
            FileSystem(self._spark).discard(self._wake_up)


def _last_committed_batch(reader: StreamingQuery) -> int:
    """Return the latest relay batch ID in the reader's recent progress, or -1 if there is none.

    A query reports progress for a micro-batch only after committing it.
    """
    metrics = (
        progress.observedMetrics.get(_BATCH_COLUMN)
        for progress in reader.recentProgress
    )
    return max(
        (row.newest for row in metrics if row and row.newest is not None), default=-1
    )
