"""Append-only sinks that downstream stages can read as streams: folders and Kafka topics."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from editpulse.sources.files import FileSystem
from editpulse.sources.inputs import stream_files

_BATCH_RECORDS_PER_CORE = 1_000_000
_DEPLOYMENT_HEADER = "deployment-id"


class Topic(Protocol):
    """The output of a single job. Like Spark's own sinks, it is tied to that job's checkpoint."""

    def __truediv__(self, name: str) -> "Topic":
        """Return a subtopic of the same type, with ``name`` appended to this topic's name."""

    def publish(self, df: DataFrame, batch_id: int) -> bool:
        """Publish a batch. Return False if it was skipped as a replay without evaluating ``df``."""

    def stream(
        self, spark: SparkSession, schema: str, in_slices: bool = False
    ) -> DataFrame:
        """Read this topic and its subtopics as a stream.

        The backlog is read as a single micro-batch unless ``in_slices`` limits the batch size.
        """


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet files. Batches are written atomically and exactly once, even on replay.

    Unlike Spark's file sink, it guarantees this for all readers, even those of the parent folder.
    """

    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(f"{self.path.rstrip('/')}/{name}")

    def batch(self, batch_id: int) -> "Folder":
        """Return the subfolder for the given batch."""
        return self / f"batch={batch_id}"

    @property
    def every_batch(self) -> str:
        """A glob pattern that matches the paths of all published batches."""
        return (self / "batch=*").path

    def publish(self, df: DataFrame, batch_id: int) -> bool:
        fs = FileSystem(df.sparkSession)
        target_path = self.batch(batch_id).path
        if fs.exists(target_path):
            return False
        # Spark's readers skip names that start with an underscore.
        staging_path = fs.unique_path(self.path, "_draft-")
        df.write.parquet(staging_path)
        fs.publish(staging_path, target_path)
        return True

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """Read all batches published so far."""
        paths = [self.path] if FileSystem(spark).exists(self.path) else []
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def stream(
        self, spark: SparkSession, schema: str, in_slices: bool = False
    ) -> DataFrame:
        fs = FileSystem(spark)
        if not fs.exists(self.path):
            fs.make_folder(self.path)
        return stream_files(spark, self.path, schema, in_slices)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyed records. Requires Spark's Kafka connector; replays may duplicate rows."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __truediv__(self, name: str) -> "KafkaTopic":
        return KafkaTopic(self.servers, f"{self.name}.{name}", self.options)

    def publish(self, df: DataFrame, batch_id: int) -> bool:
        to_kafka(df).write.format("kafka").options(
            **self._options(topic=self.name)
        ).save()
        return True

    def stream(
        self, spark: SparkSession, schema: str, in_slices: bool = False
    ) -> DataFrame:
        options = {
            "subscribePattern": rf"{re.escape(self.name)}(\..+)?",
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if in_slices:
            cores = spark.sparkContext.defaultParallelism
            options["maxOffsetsPerTrigger"] = str(cores * _BATCH_RECORDS_PER_CORE)
        kafka_df = (
            spark.readStream.format("kafka").options(**self._options(**options)).load()
        )
        return from_kafka(kafka_df).select(StructType.fromDDL(schema).names)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def resolve_topic(location: str) -> Folder | KafkaTopic:
    """Return a Kafka topic for a ``kafka://host:port/name`` URL, or a folder otherwise."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"))
    return Folder(location)


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert keyed records to the Kafka sink schema, with any ``deployment_id`` as a header."""
    columns = ["record_key AS key", "record_value AS value"]
    if "deployment_id" in records.columns:
        header = f"struct('{_DEPLOYMENT_HEADER}' AS key, binary(string(deployment_id)) AS value)"
        columns.append(f"array({header}) AS headers")
    return records.selectExpr(*columns)


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to keyed records or messages. ``deployment_id`` defaults to 0."""
    header = (
        f"get(filter(headers, header -> header.key = '{_DEPLOYMENT_HEADER}'), 0).value"
    )
    deployment = (
        f"try_cast(string({header}) AS bigint)" if "headers" in df.columns else "NULL"
    )
    return df.selectExpr(
        "shiftleft(offset, 16) + partition AS message_id",
        f"coalesce({deployment}, 0L) AS deployment_id",
        "substring_index(topic, '.', -1) AS channel",
        "offset AS record_offset",
        "partition AS partition_no",
        "timestamp AS record_time",
        "string(key) AS record_key",
        "string(value) AS record_value",
    )
