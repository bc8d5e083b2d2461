"""Replays of the event archive that measure how late events affect the live analyses."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.jobs.corrections import CorrectableStats
from editpulse.operators import lateness, metrics
from editpulse.rules import BOT_RATIO, STATS, TOP_WIKIS, WINDOWS
from editpulse.sources.inputs import read_changes
from editpulse.sources.scratch import scratch_folder


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events each live analysis would drop for arriving after their window closed."""
    return lateness.find_late_events(read_changes(spark, data_dir))


def edit_stats_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay per-minute stats record by record, excluding late events and open windows."""
    return lateness.replay_edit_stats(read_changes(spark, data_dir))


def top_wikis_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay top site rankings record by record, excluding late events and open windows."""
    events = lateness.filter_published_events(
        read_changes(spark, data_dir), WINDOWS[TOP_WIKIS]
    )
    return metrics.rank_top_sites(metrics.count_site_edits(events))


def bot_ratio_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bot ratios record by record, excluding late events and open windows."""
    events = lateness.filter_published_events(
        read_changes(spark, data_dir), WINDOWS[BOT_RATIO]
    )
    return metrics.bot_ratio(events)


def spike_alerts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay spike detection record by record, with separate state per topic partition."""
    return lateness.replay_spikes(read_changes(spark, data_dir))


def grace_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and windows that each window size and grace period would lose."""
    return lateness.grace_backtest(read_changes(spark, data_dir))


def stats_correction_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store per-minute stats for on-time events, merge in late events and return the result."""
    events = lateness.with_lateness(read_changes(spark, data_dir), WINDOWS[STATS])
    table = CorrectableStats(spark, work_dir or scratch_folder(spark))
    table.load(events.filter("NOT late"))
    table.merge(events.filter("late"))
    return table.stats.read()
