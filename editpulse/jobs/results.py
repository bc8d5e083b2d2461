"""Batch jobs that run the four analyses on stored events, as DataFrames or topics for serving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.results import build_messages
from editpulse.operators import metrics, spikes
from editpulse.rules import ALERTS, BOT_RATIO, STATS, TOP_WIKIS, WINDOWS
from editpulse.sources.scratch import materialize
from editpulse.sources.topics import Topic


def analyze(events_df: DataFrame) -> dict[str, DataFrame]:
    """Return each analysis result, keyed by channel. Three share the materialized site counts."""
    site_counts_df = materialize(metrics.count_site_edits(events_df))
    return {
        STATS: metrics.edit_stats(events_df),
        TOP_WIKIS: metrics.rank_top_sites(site_counts_df),
        BOT_RATIO: metrics.bot_ratio_from_counts(site_counts_df),
        ALERTS: spikes.build_alerts(spikes.detect_spikes(site_counts_df)),
    }


def rebuild_results(
    events_df: DataFrame, output_topic: Topic, deployment_id: int = 0, batch_id: int = 0
) -> None:
    """Backfill ``output_topic / channel`` with what streaming would publish for these events.

    Windows still open at the latest event time are excluded. Messages have the same ids and
    timestamps as their streaming equivalents, but need no streaming state to compute.
    """
    max_event_micros = events_df.selectExpr("unix_micros(max(event_time))").first()[0]
    max_event_time = F.timestamp_micros(F.lit(max_event_micros).cast("bigint"))
    results = analyze(events_df)
    results[TOP_WIKIS] = metrics.collect_top_sites(results[TOP_WIKIS])
    for channel, result_df in results.items():
        messages_df = build_messages(
            result_df, channel, WINDOWS[channel], deployment_id
        )
        (output_topic / channel).publish(
            messages_df.filter(F.col("record_time") <= max_event_time), batch_id
        )
