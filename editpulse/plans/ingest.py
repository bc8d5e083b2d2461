"""Ingestion and export plans for the feed, capture files, raw topic and archive."""

from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import MINUTE, floor_time
from editpulse.jobs import archive
from editpulse.jobs.results import analyze
from editpulse.rules import ALERTS, BOT_RATIO, STATS, TOP_WIKIS
from editpulse.sources.captures import read_captures, write_captures
from editpulse.sources.inputs import read_changes, read_table, stream_table
from editpulse.sources.scratch import scratch_folder
from editpulse.sources.topics import Folder
from editpulse.streaming.ingest import RECORD_SCHEMA, start_ingest
from editpulse.streaming.runner import Runner

_SHARED_COLUMNS = {
    STATS: ("total_edits AS edits", "unique_users", "avg_edit_size AS measure"),
    TOP_WIKIS: ("wiki", "rank_no", "edits", "percentage AS measure"),
    BOT_RATIO: ("bot_edits + human_edits AS edits", "bot_percentage AS measure"),
    ALERTS: ("wiki", "edit_count AS edits", "baseline AS measure", "severity"),
}


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run streaming ingest on the feed lines and return the keyed JSON records it publishes."""
    output = Folder(work_dir or scratch_folder(spark))
    lines = stream_table(spark, data_dir, "feed_lines", spread=True, in_slices=True)
    runner = Runner(f"{output.path}/checkpoint")
    start_ingest(lines, output / "records", output, runner).awaitTermination()
    return (
        (output / "records")
        .read(spark, RECORD_SCHEMA)
        .drop("partition_no", "record_offset")
    )


def feed_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the feed lines that look like events but cannot be decoded."""
    lines = read_table(spark, data_dir, "feed_lines", spread=True)
    return archive.quarantine_lines(lines, work_dir or scratch_folder(spark)).read()


def capture_file_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the archive from feed capture files and count edits by site and event minute."""
    events = (
        _open_archive(spark, work_dir)
        .add_captures(_load_captures(spark, data_dir))
        .events()
    )
    return events.groupBy(
        floor_time("event_time", MINUTE).alias("window_start"), "site"
    ).agg(*build_aggregates(edits="count(*)", bot_edits="count_if(bot)"))


def archive_change_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive valid raw topic records and return them as a typed, deduplicated event table."""
    records = read_table(spark, data_dir, "change_records", spread=True)
    events = _open_archive(spark, work_dir).add_records(records).events()
    return events.selectExpr(
        "partition_no",
        "record_offset",
        "event_time",
        "change_id",
        "change_type",
        "wiki",
        "title",
        "user_name",
        "is_bot AS bot",
        "server_name",
        "coalesce(change_epoch, 0) AS change_epoch",
        "length_new",
        "length_old",
        "edit_size",
        "edit_comment",
        "meta",
    )


def archive_to_analytics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the raw topic and feed captures, then run the four analyses and union the results."""
    event_archive = _open_archive(spark, work_dir)
    event_archive.add_records(
        read_table(spark, data_dir, "change_records", spread=True)
    )
    event_archive.add_captures(_load_captures(spark, data_dir))
    results = [
        df.selectExpr(
            f"'{analysis}' AS analysis", "window_start", *_SHARED_COLUMNS[analysis]
        )
        for analysis, df in analyze(event_archive.events()).items()
    ]
    keys = ["analysis", "window_start", "wiki"]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    ).select(*keys, "rank_no", "edits", "unique_users", "measure", "severity")


def archive_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, loads: int = 12
) -> DataFrame:
    """Load an archive in batches, compact it, and return the events with their file names."""
    changes = read_table(spark, data_dir, "wiki_changes")
    min_seq, max_seq = changes.selectExpr(
        "coalesce(min(seq), 0)", "coalesce(max(seq), 0)"
    ).first()
    boundaries = [
        min_seq + (max_seq - min_seq + 1) * i // loads for i in range(loads + 1)
    ]
    event_archive = _open_archive(spark, work_dir)
    for load_id, (start, end) in enumerate(pairwise(boundaries)):
        event_archive.add_changes(
            changes.filter(f"seq BETWEEN {start} AND {end - 1}"), load_id
        )
    columns = ["seq", "event_time", "server_name", "title", "user_name", "bot"]
    return (
        event_archive.compact().events().select(*columns, "page_length.*", "file_name")
    )


def republish_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export archived events as keyed JSON records for replay into the raw topic."""
    output = Folder(work_dir or scratch_folder(spark))
    archive.republish(read_changes(spark, data_dir), output)
    return output.read(spark, archive.REPUBLISHED_SCHEMA)


def _open_archive(spark: SparkSession, work_dir: str | None) -> archive.Archive:
    return archive.Archive(spark, work_dir or scratch_folder(spark))


def _load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    capture_dir = f"{scratch_folder(spark)}/captures"
    write_captures(read_table(spark, data_dir, "feed_lines", spread=True), capture_dir)
    return read_captures(spark, capture_dir)
