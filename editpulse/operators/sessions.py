"""Sessionization of events by inactivity gap. On a stream, a session is emitted once it closes.

Spark's watermark has millisecond precision, but a session can end at any microsecond. Event times
are therefore scaled by 1000 before sessionizing, which is exact up to the year 2255.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import MINUTE, SECOND, format_interval, shift_time
from editpulse.operators.metrics import with_watermark

SESSION_GAP = 30 * MINUTE
SITE_INACTIVITY_GAP = 10 * MINUTE
GRACE = 30 * SECOND

_TIME_SCALE_FACTOR = 1000
_MAX_MICROS = 9 * 10**15


def editor_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP, grace: timedelta = GRACE
) -> DataFrame:
    """Return each named user's sessions of events at most ``gap`` apart, across all sites.

    A session's state is a few counters and its set of sites, regardless of its event count.
    """
    return (
        _sessionize(events, "user_name", gap, grace)
        .agg(
            *build_aggregates(
                started_at="min(real_time)",
                last_event_at="max(real_time)",
                edits="count(*)",
                bot_edits="count_if(is_bot)",
                sites="bigint(size(collect_set(site)))",
                total_size="sum(edit_size)",
            )
        )
        .drop("session_window")
    )


def site_silences(
    events: DataFrame,
    silence: timedelta = SITE_INACTIVITY_GAP,
    grace: timedelta = GRACE,
) -> DataFrame:
    """Return the events after which a site was inactive for longer than ``silence``."""
    return (
        _sessionize(events, "site", silence, grace)
        .agg(*build_aggregates(last="max(struct(real_time, seq))"))
        .select(
            "site",
            F.col("last.real_time").alias("last_event_at"),
            shift_time("last.real_time", silence).alias("detected_at"),
            F.col("last.seq").alias("last_seq"),
        )
    )


def _sessionize(
    events: DataFrame, key: str, gap: timedelta, grace: timedelta
) -> GroupedData:
    """Group events with a non-null ``key`` into sessions, keeping unscaled time in ``real_time``."""
    event_time = F.col("event_time")
    clamped_micros = F.expr(
        f"greatest(least(unix_micros(event_time), {_MAX_MICROS}), -{_MAX_MICROS})"
    )
    scaled_time = F.when(
        event_time.isNotNull(), F.timestamp_micros(clamped_micros * _TIME_SCALE_FACTOR)
    )
    scaled_events = events.withColumns(
        {"real_time": event_time, "event_time": scaled_time}
    )
    return with_watermark(
        scaled_events, grace * _TIME_SCALE_FACTOR, counted=F.isnotnull(key)
    ).groupBy(
        key, F.session_window("event_time", format_interval(gap * _TIME_SCALE_FACTOR))
    )
