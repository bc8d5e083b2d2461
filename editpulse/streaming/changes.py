"""Streaming jobs on typed events whose state is too large or too skewed for keyed state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.times import HOUR, from_micros, timestamp_lit, to_epoch_micros
from editpulse.operators.pages import (
    FOLLOWUP_SPAN,
    PAGE_KEY,
    creation_followups,
    merge_page_states,
    page_states,
)
from editpulse.operators.resends import (
    DEDUP_GAP,
    deduplicate_changes,
    extract_dedup_state,
)
from editpulse.operators.sessions import GRACE
from editpulse.sources.tables import MAX_FOLDERS, Table, partition_by_time
from editpulse.sources.topics import Folder
from editpulse.streaming.runner import Runner, advance_stream_time, union_with_state

PAGE_STATE_SCHEMA = """
    site string, title string, edits bigint, last_event_at timestamp, last_seq bigint,
    last_user string, length_at timestamp, length_seq bigint, current_length int"""
FOLLOWUP_SCHEMA = """
    seq bigint, site string, title string, created_at timestamp, followups bigint,
    first_followup_at timestamp"""


def start_dedup(
    events: DataFrame, output: Folder, runner: Runner, gap: timedelta = DEDUP_GAP
) -> StreamingQuery:
    """Publish events immediately, dropping duplicates that were resent within ``gap``.

    Deduplication state never expires, so duplicates are detected however late they arrive. The
    state is partitioned by hour, and each micro-batch reads only the partitions near its events.
    """
    gap_hours = -(-gap // HOUR)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int, state: Table) -> None:
        seen = None
        if state.parts:
            hours = state.parts_of(batch_df)
            seen = state.read(
                {hour + n for hour in hours for n in range(-gap_hours, gap_hours + 1)}
            )
        output.publish(deduplicate_changes(batch_df, seen, gap), batch_id)
        state.append(extract_dedup_state(batch_df), batch_id)
        state.fold()

    return runner.carrying(events, deduplicate_batch, partition_by_time("event_time"))


def read_page_states(spark: SparkSession, path: str) -> DataFrame:
    """Read the page state table at ``path``, merged to one row per page."""
    return merge_page_states(Table(spark, path, schema=PAGE_STATE_SCHEMA).read())


def start_page_states(
    events: DataFrame, path: str, runner: Runner, max_folders: int = MAX_FOLDERS
) -> StreamingQuery:
    """Incrementally update the page state table at ``path``.

    States can be merged in any order, so each micro-batch appends only the pages it changes, and
    these are merged on read. The newest folders are compacted once there are more than
    ``max_folders``. Each commit records the batch ID, so no event is counted twice.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        pages = Table(batch_df.sparkSession, path)
        pages.append(page_states(batch_df), batch_id)
        pages.fold(merge_page_states, max_folders)

    return runner.each_batch(events, upsert_batch)


def start_followups(
    events: DataFrame,
    output: Folder,
    late_output: Folder,
    runner: Runner,
    span: timedelta = FOLLOWUP_SPAN,
    grace: timedelta = GRACE,
) -> StreamingQuery:
    """Publish each page creation with its follow-up edits once ``span`` plus ``grace`` has elapsed.

    Creations and edits are buffered in state for that long. Events that arrive after their span has
    closed are written to ``late_output``.
    """

    def publish_followups(batch_df: DataFrame, batch_id: int, state: Table) -> None:
        prev_time_micros = state.notes.get("clock")
        stream_time = advance_stream_time(batch_df, "event_time", prev_time_micros)
        if stream_time is None:
            return
        event_time = F.col("event_time")
        incoming = batch_df.filter(
            "title IS NOT NULL AND change_type IN ('new', 'edit')"
        ).select(*PAGE_KEY, "seq", "editor", "event_time", "change_type")
        if prev_time_micros is not None:
            is_on_time = event_time > timestamp_lit(
                from_micros(prev_time_micros) - span - grace
            )
            late_output.publish(incoming.filter(~is_on_time), batch_id)
            incoming = incoming.filter(is_on_time)
        buffered = union_with_state(incoming, state)
        is_open = event_time > timestamp_lit(stream_time - span - grace)
        ready = buffered.filter(~is_open | (F.col("change_type") == "edit"))
        output.publish(creation_followups(ready, span), batch_id)
        state.overwrite(
            buffered.filter(is_open), batch_id, clock=to_epoch_micros(stream_time)
        )

    return runner.carrying(events, publish_followups)
