"""Ingest raw feed lines as JSON event records keyed by site."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from editpulse.functions.events import encode_events
from editpulse.functions.feed import decode_lines, with_rejection_reason
from editpulse.rules import RECORD_PARTITIONS
from editpulse.session import cached
from editpulse.sources.topics import Folder, Topic
from editpulse.streaming.runner import Runner

log = logging.getLogger(__name__)

RECORD_SCHEMA = """
    line_id bigint, record_time timestamp, record_key string, record_value string,
    change_id string, bot boolean, length_new int, length_old int, partition_no int,
    record_offset bigint"""
REJECTED_SCHEMA = """
    line_id bigint, connection_id bigint, received_at timestamp, excerpt string, fault string"""
PROGRESS_SCHEMA = """
    batch_id bigint, lines bigint, rejected bigint, published bigint, published_total bigint,
    last_received_at timestamp,
    latest struct<wiki: string, change_type: string, user_name: string>"""


def start_ingest(
    lines: DataFrame, output: Topic, reports: Folder, runner: Runner
) -> StreamingQuery:
    """Publish each line that contains a valid event as a keyed record.

    Under ``reports``, ``rejected`` receives an excerpt of each invalid event line, and ``progress``
    receives one row per micro-batch with the running count of published events.
    """
    record_columns = StructType.fromDDL(RECORD_SCHEMA).names
    rejected_columns = StructType.fromDDL(REJECTED_SCHEMA).names

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = encode_events(
            with_rejection_reason(decode_lines(batch_df))
        ).selectExpr(
            *rejected_columns,
            "outcome",
            "received_at AS record_time",
            f"pmod(hash(record_key), {RECORD_PARTITIONS}) AS partition_no",
            "line_id AS record_offset",
            "record_key",
            "if(outcome = 'accepted', record_value, NULL) AS record_value",
            "change_id",
            "is_bot AS bot",
            "length_new",
            "length_old",
            "wiki",
            "change_type",
            "user_name",
        )
        with cached(decoded):
            output.publish(
                decoded.filter("outcome = 'accepted'").select(record_columns), batch_id
            )
            rejected = decoded.filter("outcome = 'rejected'").select(rejected_columns)
            (reports / "rejected").publish(rejected, batch_id)
            _report_progress(decoded, reports / "progress", batch_id)

    return runner.each_batch(lines, ingest_batch)


def _report_progress(decoded: DataFrame, progress: Folder, batch_id: int) -> None:
    spark = decoded.sparkSession
    previous = (
        progress.batch(batch_id - 1).read(spark, PROGRESS_SCHEMA).first()
        if batch_id
        else None
    )
    is_accepted = "outcome = 'accepted'"
    report = decoded.selectExpr(
        f"{batch_id}L AS batch_id",
        "count(*) AS lines",
        "count_if(outcome = 'rejected') AS rejected",
        f"count_if({is_accepted}) AS published",
        f"count_if({is_accepted}) + {previous.published_total if previous else 0} AS published_total",
        "max(received_at) AS last_received_at",
        f"max_by(struct(wiki, change_type, user_name), if({is_accepted}, line_id, NULL)) AS latest",
    )
    progress.publish(report, batch_id)
    if log.isEnabledFor(logging.INFO):
        current = progress.batch(batch_id).read(spark, PROGRESS_SCHEMA).first()
        log.info(
            "%d events published so far; the latest: %s",
            current.published_total,
            current.latest,
        )
