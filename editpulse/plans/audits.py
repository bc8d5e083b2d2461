"""Health and data quality audits for the feed, the raw topic and the published results."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.results import (
    filter_invalid_messages,
    with_message_rejection_reason,
)
from editpulse.operators import audits, pages
from editpulse.rules import EXCERPT_LENGTH
from editpulse.sources.inputs import read_changes, read_table


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every thousandth published event, with its wiki, type and user."""
    return audits.get_progress_milestones(read_changes(spark, data_dir))


def feed_connection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, skipped, rejected and accepted lines per feed connection."""
    return audits.audit_connections(
        read_table(spark, data_dir, "feed_lines", spread=True)
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types seen in the feed, including any not in the event schema."""
    return audits.detect_schema_drift(
        read_table(spark, data_dir, "feed_lines", spread=True)
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than a minute between events, and the resulting empty windows."""
    return audits.detect_outages(read_changes(spark, data_dir))


def publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between source timestamp and publish time per site."""
    return audits.compute_publish_lag(read_changes(spark, data_dir))


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit skew, duplicates, bad keys or values and out-of-order rows per partition and hour."""
    return audits.audit_partitions(
        read_table(spark, data_dir, "change_records", spread=True)
    )


def missed_edit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page length mismatches between edits per site and hour, which suggest missed edits."""
    return pages.count_length_mismatches(read_changes(spark, data_dir))


def result_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result messages the serving layer would skip, with an excerpt and rejection reason."""
    invalid = filter_invalid_messages(
        read_table(spark, data_dir, "result_records", spread=True)
    )
    excerpt = f"left(record_value, {EXCERPT_LENGTH}) AS excerpt"
    return with_message_rejection_reason(invalid).selectExpr(
        "message_id", "deployment_id", "channel", "record_time", excerpt, "fault"
    )


def result_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publish latency and completeness of per-minute stats for each deployment."""
    return audits.compute_result_delays(
        read_table(spark, data_dir, "result_records", spread=True)
    )


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published bot ratio against the five one-minute stats windows it covers."""
    return audits.reconcile_results(
        read_table(spark, data_dir, "result_records", spread=True)
    )
