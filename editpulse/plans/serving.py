"""Serving-layer plans that turn result messages into deliveries, latest values and alerts."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.results import explode_ranked_entries, decode_results
from editpulse.functions.times import HOUR, timestamp_lit
from editpulse.jobs.history import HISTORY_TABLES, SNAPSHOT_KEY, SNAPSHOT_VALUE_COLUMNS
from editpulse.jobs.requests import (
    SUPPORTED_REQUESTS,
    handle_request,
    get_dashboard_history,
)
from editpulse.jobs.results import rebuild_results
from editpulse.operators import latest
from editpulse.rules import BOT_RATIO, STATS, TOP_WIKIS, Retention
from editpulse.sources.inputs import SCHEMAS, read_changes, read_table, stream_table
from editpulse.sources.scratch import scratch_folder
from editpulse.sources.topics import Folder
from editpulse.streaming import serving
from editpulse.streaming.chain import serving_store, start_application
from editpulse.streaming.runner import Runner, advance_stream_time

DEFAULT_AS_OF = datetime(2025, 4, 13, 12, 50, tzinfo=timezone.utc)
DEFAULT_CACHE_TIME = datetime(2025, 4, 13, 12, 0, tzinfo=timezone.utc)
DEFAULT_REQUEST_START = datetime(2025, 4, 13, 12, 15, tzinfo=timezone.utc)
DEFAULT_REQUEST_END = datetime(2025, 4, 13, 12, 45, tzinfo=timezone.utc)

_EDIT_COUNT_EXPRS = {
    STATS: "total_edits",
    BOT_RATIO: "try_add(bot_edits, human_edits)",
    TOP_WIKIS: "aggregate(entries, 0L, (total, entry) -> try_add(total, entry.edits))",
}


def latest_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each deployment's latest stats at ``as_of``, unless expired."""
    return _get_live_results(spark, data_dir, STATS, as_of)


def latest_bot_ratio(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each deployment's latest bot ratio at ``as_of``, unless expired."""
    return _get_live_results(spark, data_dir, BOT_RATIO, as_of).select(
        "deployment_id",
        "message_id",
        "expires_at",
        "window_start",
        "bot_edits",
        "human_edits",
        "bot_percentage",
    )


def latest_top_wikis(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each deployment's latest top-sites ranking at ``as_of``, unless expired."""
    return explode_ranked_entries(
        _get_live_results(spark, data_dir, TOP_WIKIS, as_of)
    ).select(
        "deployment_id",
        "rank_no",
        "message_id",
        "expires_at",
        "wiki",
        "edits",
        "percentage",
    )


def live_cache_entries(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_CACHE_TIME
) -> DataFrame:
    """Return the cache entries that are valid at ``as_of``, without reading result messages."""
    return latest.filter_unexpired_entries(
        read_table(spark, data_dir, "latest_cache"), timestamp_lit(as_of)
    )


def top_wikis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every published top-sites ranking into rows; serving keeps only the latest."""
    rankings = decode_results(
        read_table(spark, data_dir, "result_records", spread=True), TOP_WIKIS
    )
    return explode_ranked_entries(rankings).select(
        "message_id",
        "rank_no",
        "deployment_id",
        "record_time",
        "wiki",
        "edits",
        "percentage",
    )


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate published alerts and count the deliveries of each."""
    return latest.alert_log(read_table(spark, data_dir, "result_records", spread=True))


def cache_expiry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which cache expiry left a deployment with no value to serve."""
    return latest.find_expiry_gaps(
        read_table(spark, data_dir, "result_records", spread=True)
    )


def rebuilt_result_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recompute the four result topics from the event archive to backfill the serving layer."""
    outputs = Folder(work_dir or scratch_folder(spark))
    rebuild_results(read_changes(spark, data_dir), outputs)
    return outputs.read(spark, SCHEMAS["result_records"])


def stream_result_routing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route valid result messages to their channels and return the deliveries."""
    messages, store, runner = _prepare_serving_job(spark, data_dir, work_dir)
    serving.start_routing(messages, store, runner).awaitTermination()
    return store.delivered.read(spark, serving.DELIVERY_SCHEMA)


def stream_latest_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert streamed result messages into the latest-value cache and return its contents."""
    messages, store, runner = _prepare_serving_job(spark, data_dir, work_dir)
    store.seed_latest(read_table(spark, data_dir, "latest_cache"))
    serving.start_latest(messages, store, runner).awaitTermination()
    return store.latest(spark).read().drop("message_id")


def stream_stats_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Snapshot each deployment's latest stats every minute and return the history."""
    return _record_history(spark, data_dir, work_dir, STATS)


def stream_ratio_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Snapshot each deployment's latest bot ratio every five minutes and return the history."""
    return _record_history(spark, data_dir, work_dir, BOT_RATIO)


def stream_serving_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full serving layer and summarize its stores by deployment and channel."""
    messages, store, runner = _prepare_serving_job(spark, data_dir, work_dir)
    serving.start_serving(messages, store, runner).awaitTermination()
    return store.summary(spark)


def stream_serving_timers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return both history tables after an extra idle hour, with hourly retention cleanup."""
    messages, store, runner = _prepare_serving_job(spark, data_dir, work_dir)
    for channel, table_name in HISTORY_TABLES.items():
        store.seed_history(read_table(spark, data_dir, table_name), channel)
    stream_time = advance_stream_time(
        read_table(spark, data_dir, "result_records"), "record_time"
    )
    policy = Retention(every=HOUR)
    until = stream_time and stream_time + HOUR
    serving.start_serving(
        messages, store, runner, retention=policy, until=until
    ).awaitTermination()
    history_dfs = [
        store.history(spark, channel).read().withColumn("history_name", F.lit(channel))
        for channel in HISTORY_TABLES
    ]
    return DataFrame.unionByName(*history_dfs, allowMissingColumns=True).selectExpr(
        "history_name",
        *SNAPSHOT_KEY,
        "if(message_id IS NULL, snapshot_id, NULL) AS kept_id",
        "total_edits",
        "bot_edits",
        "human_edits",
    )


def serving_store_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start: datetime = DEFAULT_REQUEST_START,
    end: datetime = DEFAULT_REQUEST_END,
) -> DataFrame:
    """Populate the serving stores and return responses to last-20, range and latest requests."""
    messages, store, runner = _prepare_serving_job(spark, data_dir, work_dir)
    serving.start_serving(messages, store, runner).awaitTermination()
    responses = [
        handle_request(spark, store, channel, request, start=start, end=end).selectExpr(
            "deployment_id",
            f"'{channel}' AS channel",
            f"'{request}' AS request",
            "position_no",
            "stored_at",
            f"{'timestamp(NULL)' if channel == TOP_WIKIS else 'window_start'} AS window_start",
            f"{_EDIT_COUNT_EXPRS[channel]} AS edits",
        )
        for channel, requests in SUPPORTED_REQUESTS.items()
        for request in requests
    ]
    return reduce(DataFrame.unionByName, responses)


def stream_feed_to_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the application end to end on the feed and return the dashboard state per minute."""
    base_dir = work_dir or scratch_folder(spark)
    lines = stream_table(spark, data_dir, "feed_lines", spread=True, in_slices=True)
    start_application(lines, base_dir, retention=None).await_termination()
    return get_dashboard_history(spark, serving_store(base_dir)).drop("deployment_id")


def _get_live_results(
    spark: SparkSession, data_dir: str, channel: str, as_of: datetime
) -> DataFrame:
    df = latest.get_unexpired_results(
        read_table(spark, data_dir, "result_records"), channel, as_of
    )
    leading_columns = ["deployment_id", "message_id", "expires_at"]
    return df.select(
        *leading_columns, *df.drop(*leading_columns, "record_time").columns
    )


def _record_history(
    spark: SparkSession, data_dir: str, work_dir: str | None, channel: str
) -> DataFrame:
    messages, store, runner = _prepare_serving_job(spark, data_dir, work_dir)
    serving.start_snapshots(messages, store, runner, channel).awaitTermination()
    snapshots = store.history(spark, channel).read()
    return snapshots.select(
        *SNAPSHOT_KEY, "snapshot_id", *SNAPSHOT_VALUE_COLUMNS[channel]
    )


def _prepare_serving_job(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> tuple[DataFrame, serving.ServingStore, Runner]:
    base_dir = work_dir or scratch_folder(spark)
    messages = stream_table(
        spark, data_dir, "result_records", spread=True, in_slices=True
    )
    return messages, serving.ServingStore(base_dir), Runner(f"{base_dir}/checkpoint")
