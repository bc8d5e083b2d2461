"""Reports on edit volume, users and top sites in the event archive."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.times import DAY
from editpulse.operators import activity, metrics, sketches, throttle
from editpulse.sources.inputs import read_changes
from editpulse.sources.scratch import scratch_folder
from editpulse.sources.tables import Table, partition_by_time


def edit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edit count, exact distinct users, mean edit size and edit rate per minute."""
    return metrics.edit_stats(read_changes(spark, data_dir))


def top_wikis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites per minute, with each site's share of that minute's events."""
    return metrics.rank_top_sites(
        metrics.count_site_edits(read_changes(spark, data_dir))
    )


def bot_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bot edits, human edits and the bot percentage per five-minute window."""
    return metrics.bot_ratio(read_changes(spark, data_dir))


def wiki_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active sites and the top site per minute."""
    return metrics.summarize_windows(
        metrics.count_site_edits(read_changes(spark, data_dir))
    )


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events the rate-limited feed would have emitted, at least 200 ms apart."""
    events = read_changes(spark, data_dir).select(
        "seq", "event_time", "server_name", "change_type", "title", "user_name"
    )
    return throttle.throttle(events, "event_time", ["seq"])


def live_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's share of the rate-limited feed with its share of all events."""
    return throttle.feed_coverage(read_changes(spark, data_dir))


def dashboard_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four analyses into one row per minute for a historical dashboard."""
    return activity.build_dashboard(read_changes(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edit stats and bot share by hour, site and change type, with all subtotals."""
    return activity.build_hourly_rollup(read_changes(spark, data_dir))


def rolling_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct users over the trailing 1, 5 and 60 minutes, for each minute."""
    return activity.count_rolling_unique_users(read_changes(spark, data_dir))


def top_wikis_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites that enter, leave or change rank in the top ten between consecutive rankings."""
    return activity.compute_site_rank_changes(
        metrics.count_site_edits(read_changes(spark, data_dir))
    )


def approx_unique_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per site and hour, with rollups, from stored sketches."""
    path = f"{work_dir or scratch_folder(spark)}/user-sketches"
    sketch_table = Table(spark, path, partition_by_time("hour_start", DAY))
    sketch_table.overwrite(sketches.user_sketches(read_changes(spark, data_dir)))
    return sketches.unique_users_from_sketches(sketch_table.read())


def approx_edit_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of edit size per hour, for bots and for humans."""
    return sketches.edit_size_quantiles(read_changes(spark, data_dir))


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for pages with at least 0.05% of all events that have a title."""
    return sketches.hot_pages(read_changes(spark, data_dir))
