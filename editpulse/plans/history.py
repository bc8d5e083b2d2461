"""Queries, appends, retention and compaction for the snapshot history."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.times import HOUR
from editpulse.jobs.history import (
    HISTORY_TABLES,
    SNAPSHOT_KEY,
    SNAPSHOT_VALUE_COLUMNS,
    compact_history,
    get_history_table,
    record_snapshots,
    apply_history_retention,
)
from editpulse.operators import history
from editpulse.rules import BOT_RATIO, STATS
from editpulse.sources.inputs import read_table, stream_table
from editpulse.sources.scratch import scratch_folder
from editpulse.sources.tables import get_time_partition
from editpulse.streaming.chain import run_feed_to_history

DEFAULT_RANGE_START = datetime(2025, 4, 12, 12, 0, tzinfo=timezone.utc)
DEFAULT_RANGE_END = datetime(2025, 4, 13, 11, 45, tzinfo=timezone.utc)
DEFAULT_RUN_TIME = datetime(2025, 4, 13, 12, 0, tzinfo=timezone.utc)

_RANGE_COLUMNS = ("snapshot_id", "deployment_id", "position_no", "recorded_at")


def stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 stats snapshots per deployment, oldest first."""
    latest = history.get_last_n_snapshots(_read_snapshots(spark, data_dir, STATS))
    columns = ["deployment_id", "position_no", *SNAPSHOT_VALUE_COLUMNS[STATS]]
    return history.with_window_fallback(latest).select(columns)


def bot_ratio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 bot ratios per deployment, oldest first, dated by ``recorded_at``."""
    return history.get_last_n_snapshots(
        _read_snapshots(spark, data_dir, BOT_RATIO)
    ).selectExpr(
        "deployment_id",
        "position_no",
        "recorded_at AS window_start",
        *SNAPSHOT_VALUE_COLUMNS[BOT_RATIO],
    )


def stats_history_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_RANGE_START,
    end: datetime = DEFAULT_RANGE_END,
) -> DataFrame:
    """Return the stats snapshots recorded in a time range, oldest first per deployment."""
    snapshots = _read_snapshots_between(spark, data_dir, STATS, start, end)
    return history.with_window_fallback(snapshots).select(
        *_RANGE_COLUMNS, *SNAPSHOT_VALUE_COLUMNS[STATS]
    )


def bot_ratio_history_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_RANGE_START,
    end: datetime = DEFAULT_RANGE_END,
) -> DataFrame:
    """Return the bot-ratio snapshots recorded in a time range, oldest first per deployment."""
    snapshots = _read_snapshots_between(spark, data_dir, BOT_RATIO, start, end)
    return snapshots.select(*_RANGE_COLUMNS, *SNAPSHOT_VALUE_COLUMNS[BOT_RATIO])


def newest_stats_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently recorded stats snapshot for each deployment."""
    return history.get_latest_snapshots(_read_snapshots(spark, data_dir, STATS)).select(
        "deployment_id", "snapshot_id", "recorded_at", *SNAPSHOT_VALUE_COLUMNS[STATS]
    )


def history_with_bot_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each stats snapshot to the latest bot ratio so both can be charted together."""
    return history.with_ratio_as_of(
        _read_snapshots(spark, data_dir, STATS),
        _read_snapshots(spark, data_dir, BOT_RATIO),
    )


def stale_snapshot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive snapshots of the same stats window, which indicate stalled analytics."""
    return history.find_stale_periods(_read_snapshots(spark, data_dir, STATS))


def ratio_snapshot_append(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append an hour of five-minute snapshots to a bot-ratio history copy and return new rows."""
    ratio_table = get_history_table(spark, work_dir or scratch_folder(spark), BOT_RATIO)
    ratio_table.create(_read_snapshots(spark, data_dir, BOT_RATIO))
    messages = read_table(spark, data_dir, "result_records", spread=True)
    appended = record_snapshots(messages, ratio_table, BOT_RATIO, start, start + HOUR)
    return appended.select(*SNAPSHOT_KEY, *SNAPSHOT_VALUE_COLUMNS[BOT_RATIO])


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply 24-hour retention to copies of both history tables and return the retained rows."""
    history_dir = work_dir or scratch_folder(spark)
    for channel in HISTORY_TABLES:
        get_history_table(spark, history_dir, channel).create(
            _read_snapshots(spark, data_dir, channel)
        )
    tables = apply_history_retention(spark, history_dir, as_of)
    edit_count_exprs = {
        STATS: "total_edits",
        BOT_RATIO: "try_add(bot_edits, human_edits)",
    }

    def read_retained(channel: str) -> DataFrame:
        columns = [f"'{channel}' AS history_name", "snapshot_id", *SNAPSHOT_KEY]
        return (
            tables[channel]
            .read()
            .selectExpr(*columns, f"{edit_count_exprs[channel]} AS edits")
        )

    return read_retained(STATS).unionByName(read_retained(BOT_RATIO))


def history_hourly_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact per-minute snapshots into an hourly table that is kept after they expire."""
    stats = _read_snapshots(spark, data_dir, STATS)
    return compact_history(stats, work_dir or scratch_folder(spark)).read()


def feed_to_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run feed lines through ingest, analytics and snapshotting, and return the stats history."""
    lines = stream_table(spark, data_dir, "feed_lines", spread=True, in_slices=True)
    store = run_feed_to_history(lines, work_dir or scratch_folder(spark))
    snapshots = store.history(spark, STATS).read()
    return snapshots.select(
        "recorded_at", "window_start", "total_edits", "unique_users", "avg_edit_size"
    )


def _read_snapshots(spark: SparkSession, data_dir: str, channel: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY_TABLES[channel])


def _read_snapshots_between(
    spark: SparkSession, data_dir: str, channel: str, start: datetime, end: datetime
) -> DataFrame:
    hour_partitions = range(get_time_partition(start), get_time_partition(end) + 1)
    snapshots = read_table(
        spark, data_dir, HISTORY_TABLES[channel], parts=hour_partitions
    )
    return history.get_snapshots_between(snapshots, start, end)
