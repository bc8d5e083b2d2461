"""Reports on editors, pages and their relationships in the event archive."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import community, editors, pages
from editpulse.sources.inputs import read_changes


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most changed pages per hour across all sites."""
    return pages.top_pages(read_changes(spark, data_dir))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages where users repeatedly revert each other, as inferred from page lengths."""
    return pages.edit_wars(read_changes(spark, data_dir))


def top_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users per site, with their share of the site's events."""
    return editors.top_editors(read_changes(spark, data_dir))


def unflagged_fast_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who edit at bot-like rates without the bot flag, which distorts the bot ratio."""
    return editors.find_unflagged_fast_editors(read_changes(spark, data_dir))


def returning_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per hour, grouped into cohorts by the hour they were first seen."""
    return editors.compute_editor_cohorts(read_changes(spark, data_dir))


def site_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the human editors shared by each pair of sites."""
    return community.compute_site_overlap(read_changes(spark, data_dir))


def coediting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of human editors linked by edits to the same pages."""
    return community.find_coediting_groups(read_changes(spark, data_dir))


def site_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by PageRank over human editors' site-to-site transitions rather than by volume."""
    return community.compute_site_pagerank(read_changes(spark, data_dir))
