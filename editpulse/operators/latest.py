"""Serving-layer state derived from result messages: a latest-value cache with a TTL, and alerts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.functions.results import decode_results, filter_valid_messages
from editpulse.functions.times import floor_time, timestamp_lit, shift_time
from editpulse.operators.history import DEPLOYMENT_KEY, MESSAGE_ORDER
from editpulse.operators.ranking import newest
from editpulse.rules import ALERTS, CACHED_CHANNELS, LATEST_CACHE_TTL

CACHE_KEY = ["deployment_id", "channel"]


def get_unexpired_results(
    messages: DataFrame,
    channel: str,
    as_of: datetime,
    ttl: timedelta = LATEST_CACHE_TTL,
) -> DataFrame:
    """Return each deployment's latest valid result at ``as_of``, unless it has expired by then.

    Messages older than the TTL have already expired, so they are filtered out before decoding.
    """
    record_time = F.col("record_time")
    recent = messages.filter(
        (record_time > timestamp_lit(as_of - ttl))
        & (record_time <= timestamp_lit(as_of))
    )
    latest = newest(decode_results(recent, channel), DEPLOYMENT_KEY, MESSAGE_ORDER)
    return latest.withColumn("expires_at", shift_time("record_time", ttl))


def build_cache_entries(
    valid_messages: DataFrame, ttl: timedelta = LATEST_CACHE_TTL
) -> DataFrame:
    """Build a cache entry from the latest valid message per deployment and cached channel."""
    cacheable = valid_messages.filter(F.col("channel").isin(*CACHED_CHANNELS))
    return newest(cacheable, CACHE_KEY, MESSAGE_ORDER).select(
        *CACHE_KEY,
        F.col("record_value").alias("payload"),
        F.col("record_time").alias("written_at"),
        shift_time("record_time", ttl).alias("expires_at"),
        "message_id",
    )


def merge_entries(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert cache entries, keeping the latest per key. A null ``message_id`` loses ties."""
    return newest(stored.unionByName(entries), CACHE_KEY, ["written_at", "message_id"])


def filter_unexpired_entries(entries: DataFrame, as_of: Column) -> DataFrame:
    """Return the cache entries that had been written and had not yet expired at ``as_of``."""
    return entries.filter(
        (F.col("written_at") <= as_of) & (as_of < F.col("expires_at"))
    )


def find_expiry_gaps(
    messages: DataFrame, ttl: timedelta = LATEST_CACHE_TTL
) -> DataFrame:
    """Find the periods in which a cache entry was expired; ``restored_at`` is null if it still is.

    An entry cannot expire between two messages in the same TTL-sized time slot, so each slot is
    first aggregated to its earliest and latest message time.
    """
    slots = (
        filter_valid_messages(messages, CACHED_CHANNELS)
        .groupBy(*CACHE_KEY, floor_time("record_time", ttl).alias("slot"))
        .agg(*build_aggregates(first_at="min(record_time)", last_at="max(record_time)"))
    )
    end_time = messages.selectExpr("max(record_time)").scalar()
    expired_at = F.col("expired_at")
    restored_at = F.col("restored_at")
    return slots.select(
        *CACHE_KEY,
        shift_time("last_at", ttl).alias("expired_at"),
        F.lead("first_at")
        .over(Window.partitionBy(CACHE_KEY).orderBy("slot"))
        .alias("restored_at"),
    ).filter(F.coalesce(restored_at > expired_at, expired_at <= end_time))


def alert_log(messages: DataFrame) -> DataFrame:
    """Keep the first message for each alert and count its ``deliveries``.

    A message without an alert id is treated as a distinct alert.
    """
    fields = ["wiki", "severity", "edit_count", "baseline", "detected_at", "message"]
    first_message_sql = f"min_by(struct(message_id, {', '.join(fields)}), struct({', '.join(MESSAGE_ORDER)}))"
    return (
        decode_results(messages, ALERTS)
        .groupBy(
            "deployment_id",
            "alert_id",
            F.expr("if(alert_id IS NULL, message_id, NULL)"),
        )
        .agg(*build_aggregates(first=first_message_sql, deliveries="count(*)"))
        .select("deployment_id", "alert_id", "first.*", "deliveries")
        .select("message_id", "deployment_id", "alert_id", *fields, "deliveries")
    )
