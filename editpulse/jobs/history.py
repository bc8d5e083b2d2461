"""Jobs that maintain the snapshot history: recording, retention and hourly compaction."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.results import decode_results
from editpulse.functions.times import DAY, MICROSECOND, timestamp_lit
from editpulse.operators.history import (
    aggregate_hourly_stats,
    get_latest_minute_stats,
    sample_and_hold,
)
from editpulse.operators.ordered import (
    ordering_by_block,
    running_count,
    with_running_aggregates,
)
from editpulse.operators.ranking import newest
from editpulse.rules import BOT_RATIO, HISTORY_RETENTION, SNAPSHOT_INTERVALS, STATS
from editpulse.session import cached, shuffle_partitions
from editpulse.sources.inputs import SCHEMAS
from editpulse.sources.tables import Table, partition_by_time, get_time_partition

HISTORY_TABLES = {STATS: "stats_snapshots", BOT_RATIO: "ratio_snapshots"}
SNAPSHOT_KEY = ["deployment_id", "recorded_at"]

# Result columns copied into each snapshot. The bot-ratio history has no window columns.
SNAPSHOT_VALUE_COLUMNS = {
    STATS: (
        "window_start",
        "window_end",
        "total_edits",
        "unique_users",
        "edits_per_minute",
        "avg_edit_size",
    ),
    BOT_RATIO: ("bot_edits", "human_edits", "bot_percentage"),
}


def get_history_table(spark: SparkSession, base_path: str, channel: str) -> Table:
    """Return a channel's history table, partitioned hourly so retention rewrites only one hour."""
    return Table(
        spark,
        f"{base_path}/{channel}",
        partition_by_time("recorded_at"),
        SCHEMAS[HISTORY_TABLES[channel]],
    )


def record_snapshots(
    messages_df: DataFrame,
    history_table: Table,
    channel: str,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Append a period's missing snapshots to ``history_table`` and return the inserted rows.

    New ids continue from the table's maximum ``snapshot_id``.
    """
    expected_df = sample_and_hold(
        decode_results(messages_df, channel), SNAPSHOT_INTERVALS[channel], until, since
    )
    last_id = (
        history_table.read().selectExpr("coalesce(max(snapshot_id), 0)").first()[0]
    )
    partitions = range(get_time_partition(since), get_time_partition(until) + 1)
    missing_df = expected_df.join(
        history_table.read(partitions), SNAPSHOT_KEY, "left_anti"
    )
    # Ids only need to be unique, so rows can be assigned to blocks arbitrarily.
    block_id = F.pmod(
        F.xxhash64(*SNAPSHOT_KEY), 4 * shuffle_partitions(history_table.spark)
    )
    ordering = ordering_by_block([], SNAPSHOT_KEY, block_id)
    with cached(missing_df):
        numbered_df = with_running_aggregates(
            missing_df, ordering, number=running_count()
        )
        history_table.append(
            numbered_df.selectExpr(
                f"{last_id}L + number AS snapshot_id",
                "deployment_id",
                *SNAPSHOT_VALUE_COLUMNS[channel],
                "recorded_at",
            )
        )
    return history_table.read(partitions).filter(F.col("snapshot_id") > last_id)


def delete_expired_rows(
    table: Table, cutoff: datetime, time_col: str = "recorded_at"
) -> bool:
    """Atomically delete the rows before ``cutoff`` from a table partitioned by hour.

    Fully expired partitions are dropped without being read; only the one spanning the cutoff is
    rewritten. Returns whether any partition was affected.
    """
    cutoff_partition = get_time_partition(cutoff)
    affected_partitions = {
        partition
        for partition in table.parts
        if partition <= get_time_partition(cutoff - MICROSECOND)
    }
    if cutoff_partition in affected_partitions:
        table.replace(
            table.read({cutoff_partition}).filter(
                F.col(time_col) >= timestamp_lit(cutoff)
            ),
            affected_partitions,
        )
    elif affected_partitions:
        table.drop(affected_partitions)
    return bool(affected_partitions)


def apply_history_retention(
    spark: SparkSession,
    base_path: str,
    as_of: datetime,
    retention: timedelta = HISTORY_RETENTION,
) -> dict[str, Table]:
    """Delete snapshots older than ``as_of - retention`` from both history tables."""
    tables = {
        channel: get_history_table(spark, base_path, channel)
        for channel in SNAPSHOT_INTERVALS
    }
    for table in tables.values():
        delete_expired_rows(table, as_of - retention)
        table.vacuum()
    return tables


def compact_history(stats_df: DataFrame, path: str) -> Table:
    """Upsert hourly rollups of stats snapshots into a table not subject to snapshot retention.

    The ``minutes`` table under ``path`` holds the latest snapshot of every minute seen so far, and
    the affected daily partitions are recomputed from it. An hourly rollup thus stays complete even
    if retention deletes the hour's first minutes before its last ones are compacted.
    """

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            updates_df.withColumn("is_new", F.lit(True))
        )
        return newest(
            combined_df, ["deployment_id", "minute"], ["recorded_at", "is_new"]
        ).drop("is_new")

    minute_table = Table(
        stats_df.sparkSession, f"{path}/minutes", partition_by_time("minute", DAY)
    )
    hourly_table = Table(
        stats_df.sparkSession, path, partition_by_time("hour_start", DAY)
    )
    with cached(get_latest_minute_stats(stats_df)) as minute_stats_df:
        partitions = minute_table.parts_of(minute_stats_df)
        minute_table.upsert(minute_stats_df, merge_latest)
    hourly_table.replace(
        aggregate_hourly_stats(minute_table.read(partitions)), partitions
    )
    return hourly_table
