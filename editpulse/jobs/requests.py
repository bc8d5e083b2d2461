"""Read-only handlers that answer dashboard requests from a serving store's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.results import decode_results
from editpulse.functions.times import (
    EPOCH,
    ceil_time,
    floor_time,
    timestamp_lit,
    shift_time,
)
from editpulse.jobs.history import SNAPSHOT_VALUE_COLUMNS
from editpulse.operators import history
from editpulse.operators.latest import filter_unexpired_entries
from editpulse.rules import (
    ALERTS,
    BOT_RATIO,
    LATEST_CACHE_TTL,
    SNAPSHOT_INTERVALS,
    STATS,
    TOP_WIKIS,
)
from editpulse.sources.tables import get_time_partition
from editpulse.streaming.serving import DELIVERY_SCHEMA, ServingStore

LAST_20 = "last-20"
RANGE = "range"
LATEST = "latest"
SUPPORTED_REQUESTS = {
    STATS: (LAST_20, RANGE, LATEST),
    BOT_RATIO: (LAST_20, RANGE, LATEST),
    TOP_WIKIS: (LATEST,),
}


def handle_request(
    spark: SparkSession,
    store: ServingStore,
    channel: str,
    request_type: str,
    as_of: datetime | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each deployment's entries for a request: ``position_no``, ``stored_at`` and values.

    ``last-20`` returns the most recent snapshots at ``as_of``. ``range`` returns those from
    ``start`` through ``end``, scanning only the matching hourly partitions. Both are numbered
    oldest first. ``latest`` returns the stored value unless it has expired at ``as_of``, which
    defaults to the store's clock.
    """
    if request_type not in SUPPORTED_REQUESTS.get(channel, ()):
        raise ValueError(f"the channel {channel} does not answer {request_type}")
    if request_type == RANGE and not (start and end):
        raise ValueError("a range needs a start and an end")
    as_of = as_of or store.clock(spark)
    if request_type == LATEST:
        return _get_latest_results(store.latest(spark).read(), channel, as_of)
    table = store.history(spark, channel)
    if request_type == RANGE:
        partitions = range(get_time_partition(start), get_time_partition(end) + 1)
        snapshots_df = history.get_snapshots_between(table.read(partitions), start, end)
    else:
        is_recorded = (
            F.col("recorded_at") <= timestamp_lit(as_of) if as_of else F.lit(True)
        )
        snapshots_df = history.get_last_n_snapshots(table.read().filter(is_recorded))
    value_cols = SNAPSHOT_VALUE_COLUMNS[channel]
    if channel == STATS:
        snapshots_df = history.with_window_fallback(snapshots_df)
    else:
        value_cols = ("recorded_at AS window_start", *value_cols)
    return snapshots_df.selectExpr(
        "deployment_id", "position_no", "recorded_at AS stored_at", *value_cols
    )


def get_dashboard_history(spark: SparkSession, store: ServingStore) -> DataFrame:
    """Reconstruct each deployment's dashboard at every ``tick_at`` in its stats history.

    Each row has the stats snapshot, the latest bot-ratio snapshot, the top site (null if the
    ranking had expired), and the number of alerts in the preceding minute.
    """

    def read_deliveries(channel: str) -> DataFrame:
        deliveries_df = (store.delivered / channel).read(spark, DELIVERY_SCHEMA)
        return deliveries_df.withColumns(
            {"channel": F.lit(channel), "record_value": F.col("payload")}
        )

    interval = SNAPSHOT_INTERVALS[STATS]
    join_keys = ["deployment_id", "tick_at"]
    stats_df = (
        store.history(spark, STATS).read().withColumnRenamed("recorded_at", "tick_at")
    )
    ratios_df = (
        store.history(spark, BOT_RATIO)
        .read()
        .withColumnRenamed("recorded_at", "ratio_tick")
    )
    rankings_df = decode_results(read_deliveries(TOP_WIKIS), TOP_WIKIS)
    top_sites_df = (
        history.sample_and_hold(rankings_df, interval, store.clock(spark) or EPOCH)
        .filter(F.col("recorded_at") < shift_time("record_time", LATEST_CACHE_TTL))
        .selectExpr(
            "deployment_id",
            "recorded_at AS tick_at",
            "get(entries, 0).wiki AS top_site",
        )
    )
    alerts_df = read_deliveries(ALERTS).withColumn(
        "tick_at", ceil_time("record_time", interval)
    )
    return (
        stats_df.withColumn(
            "ratio_tick", floor_time("tick_at", SNAPSHOT_INTERVALS[BOT_RATIO])
        )
        .join(ratios_df, ["deployment_id", "ratio_tick"], "left")
        .join(top_sites_df, join_keys, "left")
        .join(alerts_df.groupBy(join_keys).count(), join_keys, "left")
        .selectExpr(
            *join_keys,
            "window_start AS stats_window_start",
            "total_edits",
            "unique_users",
            "bot_percentage",
            "top_site",
            "coalesce(count, 0) AS alerts",
        )
    )


def _get_latest_results(
    entries_df: DataFrame, channel: str, as_of: datetime | None
) -> DataFrame:
    now = (
        timestamp_lit(as_of)
        if as_of
        else entries_df.selectExpr("max(written_at)").scalar()
    )
    column_mapping = {"payload": "record_value", "written_at": "record_time"}
    results_df = decode_results(
        filter_unexpired_entries(entries_df, now).withColumnsRenamed(column_mapping),
        channel,
    )
    value_cols = results_df.drop("message_id", "deployment_id", "record_time").columns
    return results_df.selectExpr(
        "deployment_id", "1 AS position_no", "record_time AS stored_at", *value_cols
    )
