"""Batch spike detection on the event archive, with attribution and tuning reports."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import metrics, spikes
from editpulse.rules import SPIKE_RULE
from editpulse.sources.inputs import read_changes


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edit counts per site and minute, with the rolling baseline used by the spike rule."""
    return spikes.with_baseline(_site_minute_counts(spark, data_dir))


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each minute in which a site's edit count spikes above its baseline."""
    return spikes.build_alerts(
        spikes.detect_spikes(_site_minute_counts(spark, data_dir))
    )


def spike_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a site's consecutive spikes into incidents when they are at most five minutes apart."""
    return spikes.merge_into_incidents(
        spikes.detect_spikes(_site_minute_counts(spark, data_dir))
    )


def spike_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spike with its bot edits, users, top user and top page."""
    return spikes.attribute_spikes(read_changes(spark, data_dir))


def spike_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative thresholds and baseline lengths would have raised."""
    return spikes.backtest_thresholds(_site_minute_counts(spark, data_dir))


def damped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-minute site counts to a smoothed baseline so one spike cannot mask the next."""
    return spikes.damped_baseline(_site_minute_counts(spark, data_dir))


def _site_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_changes(spark, data_dir)
    return metrics.count_site_edits(events, SPIKE_RULE.windowing).drop("bot_edits")
