"""Late-event detection with the semantics of a record-at-a-time consumer.

Such a consumer's stream time is the maximum event time it has seen. It drops an event whose window
has closed by that time. Spark's watermark advances only between micro-batches, so Spark drops fewer
events; these operators apply the strict rule, to audit it and to tune the grace period.

Classifying an event as late does not require its stream time, only the arrival that closed its
window. That is one row per window, so the events need not be sorted or shuffled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates, percentage
from editpulse.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    duration_to_micros,
)
from editpulse.operators.ordered import (
    build_balanced_ordering,
    ordering_by_block,
    running_min,
    with_running_aggregates,
)
from editpulse.operators.skew import lookup_join
from editpulse.operators.spikes import detect_spikes
from editpulse.rules import ALERTS, SPIKE_RULE, STATS, WINDOWS, SpikeRule, Windowing


def find_window_closures(
    df: DataFrame,
    windowings: Sequence[Windowing],
    keys: Sequence[str] = (),
    arrival_col: str = "seq",
    time_col: str = "event_time",
) -> DataFrame:
    """Return each closed, non-empty window with ``closed_by``, the first arrival that closed it.

    Stream time is tracked per key. ``size_micros`` and ``grace_micros`` identify the windowing.
    """
    rules = [
        (duration_to_micros(windowing.size), duration_to_micros(windowing.grace))
        for windowing in windowings
    ]
    # Rows in one time slot of this length belong to the same windows and close the same windows.
    slot = floor_time(
        time_col, math.gcd(*(micros for rule in rules for micros in rule)) * MICROSECOND
    )
    group_keys = [*keys, "size_micros", "grace_micros"]
    rules_sql = ", ".join(f"({size}L, {grace}L)" for size, grace in rules)
    windows = (
        df.groupBy(*keys, F.unix_micros(slot).alias("slot"))
        .agg(F.min(arrival_col).alias("arrival"))
        .selectExpr("*", f"inline(array({rules_sql})) AS (size_micros, grace_micros)")
        .selectExpr(
            *group_keys,
            "stack(2, slot, NULL, slot - size_micros - grace_micros, arrival) AS (time, closer)",
        )
        .groupBy(*group_keys, F.expr("pmod(time, size_micros) - time AS age"))
        .agg(
            *build_aggregates(
                closer="min(closer)", holds_rows="bool_or(closer IS NULL)"
            )
        )
    )
    # An arrival that closes a window also closes all earlier windows.
    newest_first = ordering_by_block(
        group_keys, ["age"], F.expr(f"age div {duration_to_micros(DAY)}")
    )
    return (
        with_running_aggregates(windows, newest_first, closed_by=running_min("closer"))
        .filter("holds_rows AND closed_by IS NOT NULL")
        .selectExpr(*group_keys, "timestamp_micros(-age) AS window_start", "closed_by")
    )


def with_lateness(
    df: DataFrame,
    windowing: Windowing,
    keys: Sequence[str] = (),
    arrival_col: str = "seq",
    time_col: str = "event_time",
) -> DataFrame:
    """Add ``window_start``, ``closed_by`` (null while the window is open) and a ``late`` flag."""
    join_keys = [*keys, "window_start"]
    closures = find_window_closures(
        df, [windowing], keys, arrival_col, time_col
    ).select(*join_keys, "closed_by")
    windowed = df.withColumn("window_start", windowing.start(time_col))
    joined = lookup_join(windowed, closures, join_keys, "left", spread_by=arrival_col)
    return joined.selectExpr("*", f"({arrival_col} > closed_by) IS TRUE AS late")


def filter_published_events(
    events: DataFrame, windowing: Windowing, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the events included in a result: on-time events whose window has since closed."""
    return with_lateness(events, windowing, keys).filter("seq < closed_by")


def find_late_events(
    events: DataFrame, windows: Mapping[str, Windowing] = WINDOWS
) -> DataFrame:
    """Return one row per event and ``analysis`` that would drop it, with the stream time on arrival.

    Alerts track stream time per topic partition; the other analyses share a global stream time.
    """
    analysis_structs = [
        F.struct(
            F.lit(analysis).alias("analysis"),
            windowing.start("event_time").alias("window_start"),
            windowing.closes_at("event_time").alias("closes_at"),
            F.col("partition_time" if analysis == ALERTS else "shared_time").alias(
                "stream_time"
            ),
        )
        for analysis, windowing in windows.items()
    ]
    return (
        _with_stream_times(events.select("seq", "event_time", "partition_no"))
        .filter("shared_time > event_time")
        .select("seq", "event_time", F.inline(F.array(*analysis_structs)))
        .filter("closes_at <= stream_time")
        .select("seq", "analysis", "event_time", "window_start", "stream_time")
    )


def _with_stream_times(events: DataFrame) -> DataFrame:
    """Add the stream times at each arrival, ``shared_time`` and ``partition_time``, in one shuffle.

    Events are split into blocks by arrival order. Each block starts with one carry row per topic
    partition, which holds both stream times from the preceding blocks and sorts first because its
    ``seq`` is null.
    """
    stream_time_keys = {"shared_time": [], "partition_time": ["partition_no"]}

    def build_stream_times(
        window: WindowSpec, *partition_cols: str
    ) -> dict[str, Column]:
        return {
            name: F.max(name).over(window.partitionBy(*partition_cols, *keys))
            for name, keys in stream_time_keys.items()
        }

    assign_blocks = (
        build_balanced_ordering(events, [], ["seq"]).cut
        or ordering_by_block([], ["seq"], F.lit(0)).cut
    )
    blocks = assign_blocks(events).withColumns(
        dict.fromkeys(stream_time_keys, F.col("event_time"))
    )
    preceding_blocks = Window.orderBy("_block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    running_window = Window.orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry_rows = (
        blocks.groupBy("_block", "partition_no")
        .agg(*(F.max(name).alias(name) for name in stream_time_keys))
        .withColumns(build_stream_times(preceding_blocks))
    )
    return (
        blocks.drop(*stream_time_keys)
        .unionByName(carry_rows, allowMissingColumns=True)
        .repartition("_block")
        .withColumns(
            {name: F.coalesce("event_time", name) for name in stream_time_keys}
        )
        .withColumns(build_stream_times(running_window, "_block"))
        .filter("seq IS NOT NULL")
    )


def replay_edit_stats(
    events: DataFrame, windowing: Windowing = WINDOWS[STATS]
) -> DataFrame:
    """Return each closed window's stats, excluding late events, and the ``seq`` that closed it."""
    return (
        filter_published_events(events, windowing)
        .groupBy("window_start", F.col("closed_by").alias("closed_by_seq"))
        .agg(
            *build_aggregates(
                total_edits="count(*)",
                unique_users="count(DISTINCT editor)",
                avg_edit_size="avg(edit_size)",
            )
        )
    )


def replay_spikes(events: DataFrame, rule: SpikeRule = SPIKE_RULE) -> DataFrame:
    """Detect spikes with stream time and baselines tracked per topic partition."""
    counts = (
        filter_published_events(events, rule.windowing, ["partition_no"])
        .groupBy("partition_no", "site", "window_start")
        .agg(*build_aggregates(edits="count(*)"))
    )
    return detect_spikes(counts, rule, ["partition_no", "site"]).selectExpr(
        "partition_no",
        "site AS wiki",
        "window_start",
        "severity",
        "edits AS edit_count",
        "baseline",
    )


def grace_backtest(
    events: DataFrame,
    window_minutes: Sequence[int] = (1, 5),
    grace_seconds: Sequence[int] = (0, 10, 30, 60, 300),
) -> DataFrame:
    """Count the dropped events and affected windows for each window size and grace period."""
    setting_cols = ["window_minutes", "grace_seconds"]
    grid = [
        (minutes, seconds) for minutes in window_minutes for seconds in grace_seconds
    ]
    closures = find_window_closures(
        events, [Windowing(size * MINUTE, grace * SECOND) for size, grace in grid]
    )
    window_structs = [
        F.struct(
            F.lit(duration_to_micros(size * MINUTE))
            .cast("bigint")
            .alias("size_micros"),
            floor_time("event_time", size * MINUTE).alias("window_start"),
        )
        for size in window_minutes
    ]
    windowed = events.select("seq", F.inline(F.array(*window_structs)))
    dropped = (
        lookup_join(
            windowed,
            closures,
            ["size_micros", "window_start"],
            "inner",
            spread_by="seq",
        )
        .filter("seq > closed_by")
        .selectExpr(
            f"int(size_micros div {duration_to_micros(MINUTE)}) AS window_minutes",
            f"int(grace_micros div {duration_to_micros(SECOND)}) AS grace_seconds",
            "window_start",
        )
    )
    # Add a row with a null window per setting, so settings that drop nothing are still reported.
    settings = events.sparkSession.sql(f"VALUES {', '.join(map(str, grid))}").toDF(
        *setting_cols
    )
    total_events = events.selectExpr("count(*)").scalar()
    return (
        dropped.unionByName(settings, allowMissingColumns=True)
        .groupBy(setting_cols)
        .agg(
            *build_aggregates(
                dropped="count(window_start)", affected="count(DISTINCT window_start)"
            )
        )
        .select(
            *setting_cols,
            "dropped",
            percentage("dropped", total_events).alias("dropped_percentage"),
            F.col("affected").alias("windows_affected"),
        )
    )
