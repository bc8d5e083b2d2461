"""Streaming analyses run over a backlog. Each plan returns the output of its streaming query.

Rerunning with the same ``work_dir`` resumes from the checkpoint and processes only new files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.events import decode_valid_events
from editpulse.functions.measures import build_aggregates
from editpulse.functions.results import (
    explode_ranked_entries,
    decode_results,
    with_delivery_columns,
)
from editpulse.operators import metrics, sessions
from editpulse.rules import ALERTS, BOT_RATIO, FEED, STATS, TOP_WIKIS, WINDOWS
from editpulse.sources.inputs import SCHEMAS, stream_changes, stream_table
from editpulse.sources.scratch import scratch_folder
from editpulse.sources.topics import Folder
from editpulse.streaming import analytics, changes, records
from editpulse.streaming.runner import Runner

_PUBLISHED_SCHEMA = f"{SCHEMAS['result_records']}, window_start timestamp"


def stream_edit_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute edit count, exact distinct users and mean size per closed minute of the raw topic."""
    return _published_results(spark, data_dir, work_dir, STATS)


def stream_top_wikis(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank the top ten sites, with their share of edits, per closed minute of the raw topic."""
    return explode_ranked_entries(
        _published_results(spark, data_dir, work_dir, TOP_WIKIS, "window_start")
    )


def stream_bot_ratio(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count bot and human edits per closed five-minute window of the raw topic."""
    return _published_results(spark, data_dir, work_dir, BOT_RATIO).select(
        "window_start", "bot_edits", "human_edits", "bot_percentage"
    )


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert on each closed minute of the raw topic in which a site spikes above its baseline."""
    return _published_results(spark, data_dir, work_dir, ALERTS, "window_start").select(
        "wiki",
        "window_start",
        "alert_id",
        "severity",
        "edit_count",
        "baseline",
        "detected_at",
        "message",
    )


def stream_analytics_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all four analyses together on the raw topic and return their keyed JSON messages."""
    output, runner = _create_output_and_runner(spark, work_dir)
    raw_df = stream_table(spark, data_dir, "change_records", spread=True)
    analytics.start_analytics(raw_df, output, runner).await_termination()
    return with_delivery_columns(output.read(spark, _PUBLISHED_SCHEMA)).selectExpr(
        "channel",
        "record_key",
        "window_start",
        "record_time AS available_at",
        "edits",
        "record_value",
    )


def stream_live_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Throttle the raw topic to at most five records per second, dropping the rest."""
    output, runner = _create_output_and_runner(spark, work_dir)
    raw_df = stream_table(spark, data_dir, "change_records")
    records.start_live_feed(raw_df, output / FEED, runner).awaitTermination()
    feed_df = (output / FEED).read(spark, raw_df.schema)
    return feed_df.select(
        "partition_no", "record_offset", "record_time", "record_value"
    )


def stream_late_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine late raw records and count on-time and late rows per partition and minute."""
    output, runner = _create_output_and_runner(spark, work_dir)
    raw_df = stream_table(spark, data_dir, "change_records")
    on_time_sink = output / "on-time"
    late_sink = output / "late"
    records.start_late_quarantine(
        raw_df, on_time_sink, late_sink, runner
    ).awaitTermination()
    on_time_df = on_time_sink.read(spark, raw_df.schema).selectExpr(
        "*", "false AS late"
    )
    late_df = late_sink.read(spark, raw_df.schema).selectExpr("*", "true AS late")
    return (
        on_time_df.unionByName(late_df)
        .groupBy(
            "partition_no", WINDOWS[ALERTS].start("record_time").alias("window_start")
        )
        .agg(
            *build_aggregates(
                on_time_rows="count_if(NOT late)", late_rows="count_if(late)"
            )
        )
    )


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate events that are redelivered within ten minutes."""
    output, runner = _create_output_and_runner(spark, work_dir)
    events = stream_changes(spark, data_dir)
    changes.start_dedup(events, output, runner).awaitTermination()
    return output.read(spark, events.schema).select(
        "seq", "event_time", "site", "change_id"
    )


def stream_page_state_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each page's event count, last editor and current length, and return the table."""
    output, runner = _create_output_and_runner(spark, work_dir)
    events = stream_changes(spark, data_dir)
    changes.start_page_states(events, output.path, runner).awaitTermination()
    pages = changes.read_page_states(spark, output.path)
    return pages.select(
        "site", "title", "edits", "last_event_at", "last_user", "current_length"
    )


def stream_new_page_followups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each new page with edits by other users within 30 minutes of its creation."""
    output, runner = _create_output_and_runner(spark, work_dir)
    events = stream_changes(spark, data_dir)
    late_sink = Folder(f"{output.path}-too-late")
    changes.start_followups(events, output, late_sink, runner).awaitTermination()
    return output.read(spark, changes.FOLLOWUP_SCHEMA)


def stream_sliding_site_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute edit rate and bot share per site over a five-minute window sliding every minute."""
    return _run_streaming_analysis(
        metrics.sliding_site_rates, spark, data_dir, work_dir
    )


def stream_site_silence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when a site is inactive for ten minutes, which the spike rule cannot detect."""
    return _run_streaming_analysis(sessions.site_silences, spark, data_dir, work_dir)


def stream_editor_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize edits by user, emitting each session after 30 minutes of inactivity."""
    return _run_streaming_analysis(sessions.editor_sessions, spark, data_dir, work_dir)


def _create_output_and_runner(
    spark: SparkSession, work_dir: str | None
) -> tuple[Folder, Runner]:
    base_dir = work_dir or scratch_folder(spark)
    return Folder(f"{base_dir}/output"), Runner(f"{base_dir}/checkpoint")


def _published_results(
    spark: SparkSession, data_dir: str, work_dir: str | None, channel: str, *keep: str
) -> DataFrame:
    output, runner = _create_output_and_runner(spark, work_dir)
    events = decode_valid_events(
        stream_table(spark, data_dir, "change_records", spread=True)
    )
    analytics.ANALYSES[channel](events, output, runner).awaitTermination()
    results = decode_results(output.read(spark, _PUBLISHED_SCHEMA), channel, *keep)
    return results.drop("message_id", "deployment_id", "record_time")


def _run_streaming_analysis(
    analysis: Callable[[DataFrame], DataFrame],
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
) -> DataFrame:
    output, runner = _create_output_and_runner(spark, work_dir)
    results = analysis(stream_changes(spark, data_dir))
    runner.into(results, output).awaitTermination()
    return output.read(spark, results.schema)
