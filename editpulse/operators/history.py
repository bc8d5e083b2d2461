"""Snapshot history: creating, querying and auditing result snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import (
    HOUR,
    MINUTE,
    ceil_time,
    floor_time,
    timestamp_lit,
    duration_to_micros,
    to_epoch_micros,
)
from editpulse.operators.ordered import (
    build_balanced_ordering,
    previous_row,
    running_count,
    running_sum,
    with_running_aggregates,
)
from editpulse.operators.ranking import newest, top_n
from editpulse.rules import HISTORY_LENGTH

DEPLOYMENT_KEY = ["deployment_id"]
RECORDING_ORDER = ["recorded_at", "snapshot_id"]
MESSAGE_ORDER = ["record_time", "message_id"]

_TICKS_PER_ARRAY = 1440


def sample_and_hold(
    results: DataFrame,
    interval: timedelta,
    end: datetime,
    start: datetime | None = None,
) -> DataFrame:
    """Sample each deployment's latest result at epoch-aligned ticks from ``start`` through ``end``.

    Adds ``recorded_at`` and ``tick_no``, the tick index since the epoch. Stale results are
    forward-filled, and a result that is superseded before its first tick is never recorded.
    """
    interval_micros = duration_to_micros(interval)
    final_tick = to_epoch_micros(end) // interval_micros
    valid_from = (
        F.greatest("record_time", timestamp_lit(start)) if start else "record_time"
    )
    aligned_results = (
        results.withColumn("due_at", ceil_time(valid_from, interval))
        .selectExpr("*", f"unix_micros(due_at) div {interval_micros} AS first_tick")
        .filter(f"first_tick <= {final_tick}")
    )
    tick_window = Window.partitionBy(DEPLOYMENT_KEY).orderBy("first_tick")
    # Explode the ticks in chunks so that a long gap never becomes one huge array.
    return (
        newest(aligned_results, [*DEPLOYMENT_KEY, "first_tick"], MESSAGE_ORDER)
        .withColumn(
            "last_tick",
            F.lead("first_tick", default=final_tick + 1).over(tick_window) - 1,
        )
        .selectExpr(
            "*", f"explode(sequence(first_tick, last_tick, {_TICKS_PER_ARRAY})) AS tick"
        )
        .selectExpr(
            *results.columns,
            f"explode(sequence(tick, least(tick + {_TICKS_PER_ARRAY - 1}, last_tick))) AS tick_no",
        )
        .selectExpr(
            "*", f"timestamp_micros(tick_no * {interval_micros}) AS recorded_at"
        )
    )


def get_last_n_snapshots(snapshots: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Return each deployment's last ``n`` snapshots, with ``position_no`` 1 for the oldest."""
    recent_snapshots = top_n(
        snapshots, DEPLOYMENT_KEY, [F.desc(name) for name in RECORDING_ORDER], n
    )
    snapshot_count = F.max("rank_no").over(Window.partitionBy(DEPLOYMENT_KEY))
    return recent_snapshots.withColumn(
        "position_no", snapshot_count - F.col("rank_no") + 1
    ).drop("rank_no")


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each deployment's most recently recorded snapshot."""
    return newest(snapshots, DEPLOYMENT_KEY, RECORDING_ORDER)


def get_snapshots_between(
    snapshots: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the snapshots from ``start`` through ``end``, with ``position_no`` per deployment."""
    snapshots_in_range = snapshots.filter(
        F.col("recorded_at").between(timestamp_lit(start), timestamp_lit(end))
    )
    ordering = build_balanced_ordering(
        snapshots_in_range, DEPLOYMENT_KEY, RECORDING_ORDER
    )
    numbered = with_running_aggregates(
        snapshots_in_range, ordering, position_no=running_count()
    )
    return numbered.withColumn("position_no", F.col("position_no").cast("int"))


def with_window_fallback(stats: DataFrame) -> DataFrame:
    """Fill null window bounds in stats snapshots with ``recorded_at``."""
    bounds = ("window_start", "window_end")
    return stats.withColumns({name: F.coalesce(name, "recorded_at") for name in bounds})


def with_ratio_as_of(stats: DataFrame, ratios: DataFrame) -> DataFrame:
    """As-of join each stats snapshot to its deployment's latest bot ratio at ``recorded_at``.

    Both histories are unioned into one timeline to avoid a range join between snapshots.
    """
    common_cols = ["snapshot_id", "deployment_id", "recorded_at"]
    timeline = stats.selectExpr(
        *common_cols, "total_edits", "true AS is_stats"
    ).unionByName(
        ratios.selectExpr(*common_cols, "bot_percentage", "false AS is_stats"),
        allowMissingColumns=True,
    )
    ordering = build_balanced_ordering(
        timeline, DEPLOYMENT_KEY, ["recorded_at", "is_stats", "snapshot_id"]
    )
    latest_ratio = previous_row(
        "snapshot_id", "recorded_at", "bot_percentage", where=~F.col("is_stats")
    )
    return (
        with_running_aggregates(timeline, ordering, ratio=latest_ratio)
        .filter("is_stats")
        .selectExpr(
            *common_cols,
            "total_edits",
            "ratio.snapshot_id AS ratio_snapshot_id",
            "ratio.recorded_at AS ratio_recorded_at",
            "ratio.bot_percentage",
        )
    )


def find_stale_periods(stats: DataFrame) -> DataFrame:
    """Find the periods in which a deployment repeatedly recorded the same stats window."""
    windowed_stats = stats.filter("window_start IS NOT NULL")
    ordering = build_balanced_ordering(windowed_stats, DEPLOYMENT_KEY, RECORDING_ORDER)
    stats_with_previous = with_running_aggregates(
        windowed_stats, ordering, before=previous_row("window_start")
    )
    is_run_start = F.expr("before.window_start IS DISTINCT FROM window_start")
    return (
        with_running_aggregates(
            stats_with_previous, ordering, run_no=running_sum(is_run_start)
        )
        .groupBy("deployment_id", "run_no", "window_start")
        .agg(
            F.max(F.when(is_run_start, F.col("snapshot_id"))).alias(
                "first_snapshot_id"
            ),
            *build_aggregates(
                first_recorded_at="min(recorded_at)",
                last_recorded_at="max(recorded_at)",
                snapshots="count(*)",
            ),
        )
        .filter("first_recorded_at < last_recorded_at")
        .select(
            "first_snapshot_id",
            "deployment_id",
            "window_start",
            "first_recorded_at",
            "last_recorded_at",
            "snapshots",
        )
    )


def get_latest_minute_stats(stats: DataFrame) -> DataFrame:
    """Return the latest stats snapshot for each deployment and window ``minute``."""
    minute = floor_time(F.coalesce("window_start", "recorded_at"), MINUTE)
    key_cols = [*DEPLOYMENT_KEY, "minute"]
    return newest(stats.withColumn("minute", minute), key_cols, RECORDING_ORDER).select(
        *key_cols, "recorded_at", "total_edits", "unique_users", "avg_edit_size"
    )


def aggregate_hourly_stats(minute_stats: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`get_latest_minute_stats` by deployment and hour."""
    weighted_avg_size = "try_divide(sum(avg_edit_size * total_edits), sum(total_edits))"
    return minute_stats.groupBy(
        "deployment_id", floor_time("minute", HOUR).alias("hour_start")
    ).agg(
        *build_aggregates(
            minutes_covered="int(count(*))",
            total_edits="sum(total_edits)",
            peak_edits="max(total_edits)",
            peak_users="max(unique_users)",
            avg_edit_size=f"coalesce({weighted_avg_size}, 0)",
        )
    )
