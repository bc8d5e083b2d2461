"""Models trained on the event archive. ``work_dir``, if given, is a new directory for the model."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from editpulse.models import anomalies, bots, clusters, forecast
from editpulse.sources.inputs import read_changes
from editpulse.sources.scratch import scratch_folder

DEFAULT_SPLIT = datetime(2025, 4, 15, 3, 0, tzinfo=timezone.utc)


def bot_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Train on bot flags before ``split`` and predict the bot probability of each later event."""
    events = read_changes(spark, data_dir)
    return bots.train_and_score(events, work_dir or scratch_folder(spark), split)


def site_rate_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
    horizon: int = 36,
) -> DataFrame:
    """Return five-minute counts per site, with the model forecast and the trailing mean."""
    events = read_changes(spark, data_dir)
    return forecast.train_and_forecast(
        events, work_dir or scratch_folder(spark), split, horizon
    )


def site_profile_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster sites by bot share and change type mix to form peer groups for alert settings."""
    return clusters.cluster_sites(
        read_changes(spark, data_dir), work_dir or scratch_folder(spark)
    )


def learned_anomaly_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each minute by deviation from the site's usual volume, users, bots and edit size."""
    events = read_changes(spark, data_dir)
    return anomalies.train_and_score(events, work_dir or scratch_folder(spark))
