"""Input table schemas, with batch and streaming readers.

A data directory holds each table as ``<name>.parquet``, either a single file or a directory. An
event archive or serving store can also be used as a data directory for the tables it contains.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from editpulse.functions.events import with_defaults
from editpulse.sources.files import FileSystem
from editpulse.sources.tables import Table

SCHEMAS = {
    "wiki_changes": """
        seq bigint, event_time timestamp, partition_no int, change_id string, change_type string,
        wiki string, title string, user_name string, bot boolean, server_name string,
        change_epoch bigint, page_length struct<new_len: int, old_len: int>, edit_comment string,
        meta string""",
    "change_records": """
        record_offset bigint, partition_no int, record_time timestamp, record_key string,
        record_value string""",
    "feed_lines": "line_id bigint, connection_id bigint, received_at timestamp, line_text string",
    "result_records": """
        message_id bigint, deployment_id bigint, channel string, record_time timestamp,
        record_key string, record_value string""",
    "latest_cache": """
        deployment_id bigint, channel string, payload string, written_at timestamp,
        expires_at timestamp""",
    "stats_snapshots": """
        snapshot_id bigint, deployment_id bigint, window_start timestamp, window_end timestamp,
        total_edits bigint, unique_users bigint, edits_per_minute double, avg_edit_size double,
        recorded_at timestamp""",
    "ratio_snapshots": """
        snapshot_id bigint, deployment_id bigint, bot_edits bigint, human_edits bigint,
        bot_percentage double, recorded_at timestamp""",
}

# Paths where the library's jobs store these tables, and the archive partition for rejected input.
STORAGE_PATHS = {
    "wiki_changes": "events",
    "latest_cache": "latest",
    "stats_snapshots": "history/stats",
    "ratio_snapshots": "history/bot-ratio",
}
REJECTED_PARTITION = -(2**31)

_REPARTITION_BYTES_PER_CORE = 8 << 20
_BATCH_BYTES_PER_CORE = 128 << 20


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    parts: Collection[int] | None = None,
) -> DataFrame:
    """Read an input table as a batch. For a stored table, ``parts`` selects the partitions to read.

    Decoding JSON costs far more than reading it. With ``spread``, a table that is too small to give
    every core a split is repartitioned across all cores; a larger one is not shuffled.
    """
    path = _table_path(data_dir, name)
    if name in STORAGE_PATHS and not FileSystem(spark).exists(path):
        table = Table(spark, f"{str(data_dir).rstrip('/')}/{STORAGE_PATHS[name]}")
        if table.exists:
            df = table.read(
                table.parts - {REJECTED_PARTITION} if parts is None else parts
            )
            return df.select(StructType.fromDDL(SCHEMAS[name]).names)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    in_slices: bool = False,
) -> DataFrame:
    """Read an input table as a stream. See ``read_table`` and ``stream_files`` for the options."""
    path = _table_path(data_dir, name)
    df = stream_files(spark, path, SCHEMAS[name], in_slices)
    return _repartition_if_small(df, path) if spread else df


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event archive and apply defaults for missing values."""
    return with_defaults(read_table(spark, data_dir, "wiki_changes"))


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event archive and apply defaults for missing values."""
    return with_defaults(stream_table(spark, data_dir, "wiki_changes"))


def stream_files(
    spark: SparkSession, path: str, schema: str, in_slices: bool = False
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory as they arrive.

    All existing files form the first micro-batch, so no backlog rows are late, regardless of file
    layout. Jobs that never drop late data can set ``in_slices`` to limit each micro-batch to about
    one split per core, which bounds cache usage and reprocessing after a restart.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if in_slices:
        max_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # The file source treats a plain path as a directory, so use a glob to match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    is_file = FileSystem(spark).is_file(path)
    return reader.parquet(f"{parent}{separator}{{{name}}}" if is_file else path)


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = FileSystem(spark).size(path) < num_cores * _REPARTITION_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df
