"""Streaming jobs that forward records from the raw topic without decoding them as events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.json_shapes import with_well_formed
from editpulse.operators.lateness import with_lateness
from editpulse.operators.skew import lookup_join
from editpulse.operators.throttle import throttle
from editpulse.rules import ALERTS, FEED_GAP, WINDOWS, Windowing
from editpulse.session import cached
from editpulse.sources.tables import Table
from editpulse.sources.topics import Topic
from editpulse.streaming.runner import Runner, advance_stream_time, union_with_state


def start_live_feed(
    records: DataFrame, output: Topic, runner: Runner, gap: timedelta = FEED_GAP
) -> StreamingQuery:
    """Publish records at least ``gap`` apart, keeping the last admitted record's time as state.

    Validation runs after throttling, so a malformed record still counts against the rate limit.
    """

    def throttle_batch(batch_df: DataFrame, batch_id: int, state: Table) -> None:
        last_admitted_at = (
            advance_stream_time(state.read(), "record_time") if state.parts else None
        )
        admitted = throttle(
            batch_df,
            "record_time",
            ["partition_no", "record_offset"],
            gap,
            last_admitted_at,
        )
        with cached(admitted):
            valid_records = with_well_formed(admitted, "record_value").filter(
                "well_formed"
            )
            output.publish(valid_records.select(batch_df.columns), batch_id)
            times = union_with_state(admitted.select("record_time"), state)
            state.overwrite(
                times.selectExpr("max(record_time) AS record_time"), batch_id
            )

    return runner.carrying(records, throttle_batch)


def start_late_quarantine(
    records: DataFrame,
    on_time: Topic,
    quarantine: Topic,
    runner: Runner,
    windowing: Windowing = WINDOWS[ALERTS],
) -> StreamingQuery:
    """Route late records to ``quarantine`` and the rest to ``on_time``.

    A record is late if its window had already closed according to its partition's stream time,
    which is kept as state across micro-batches.
    """

    def route_batch(batch_df: DataFrame, batch_id: int, state: Table) -> None:
        flagged = with_lateness(
            batch_df, windowing, ["partition_no"], "record_offset", "record_time"
        )
        is_late = F.col("late")
        if state.parts:
            flagged = lookup_join(
                flagged, state.read(), ["partition_no"], "left", "record_offset"
            )
            is_late |= (
                windowing.closes_at("record_time") <= F.col("clock")
            ).eqNullSafe(True)
        on_time.publish(flagged.filter(~is_late).select(batch_df.columns), batch_id)
        quarantine.publish(flagged.filter(is_late).select(batch_df.columns), batch_id)
        times = union_with_state(
            batch_df.selectExpr("partition_no", "record_time AS clock"), state
        )
        state.overwrite(
            times.groupBy("partition_no").agg(F.max("clock").alias("clock")), batch_id
        )

    return runner.carrying(records, route_batch)
