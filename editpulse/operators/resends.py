"""Deduplication of events that were resent after a retry or reconnect."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import (
    MINUTE,
    floor_time,
    duration_to_micros,
    micros_between,
)
from editpulse.operators.skew import lookup_join

CHANGE_KEY = ["site", "change_id"]
DEDUP_GAP = 10 * MINUTE


def extract_dedup_state(events: DataFrame) -> DataFrame:
    """Return the change keys and event times needed to detect duplicates in later batches."""
    return events.filter("change_id IS NOT NULL").select(*CHANGE_KEY, "event_time")


def deduplicate_changes(
    events: DataFrame, dedup_state: DataFrame | None = None, gap: timedelta = DEDUP_GAP
) -> DataFrame:
    """Drop each occurrence of a change that follows another, dropped or not, within ``gap``.

    ``dedup_state`` is the :func:`extract_dedup_state` output of earlier batches. Emitted rows
    cannot be retracted, so an original that arrives after its duplicate is dropped as well. Events
    without a change id are always kept.

    Only the first occurrence in each ``gap``-sized time slot can be kept, so each change is
    aggregated to one row per slot before adjacent slots are compared.
    """
    occurrences = events.filter("change_id IS NOT NULL").select(
        *CHANGE_KEY, "event_time", "seq"
    )
    if dedup_state is not None:
        matched_state = lookup_join(
            dedup_state,
            occurrences.select(CHANGE_KEY).distinct(),
            CHANGE_KEY,
            "left_semi",
            "event_time",
        )
        occurrences = occurrences.unionByName(matched_state, allowMissingColumns=True)
    slot = floor_time("event_time", gap)
    slot_key = [*CHANGE_KEY, "slot"]
    slots = occurrences.groupBy(*CHANGE_KEY, slot.alias("slot")).agg(
        *build_aggregates(
            first="min(struct(event_time, seq))",
            copies="count(seq)",
            last_at="max(event_time)",
            seen_at="min(event_time) FILTER (WHERE seq IS NULL)",
        )
    )
    change_window = Window.partitionBy(CHANGE_KEY).orderBy("slot")
    min_gap_micros = F.least(
        micros_between(F.lag("last_at").over(change_window), "first.event_time"),
        micros_between(
            "first.event_time",
            F.coalesce("seen_at", F.lead("seen_at").over(change_window)),
        ),
    )
    original_seq = F.when(
        F.coalesce(min_gap_micros > duration_to_micros(gap), F.lit(True)),
        F.col("first.seq"),
    )
    slot_originals = slots.select(*slot_key, "copies", original_seq.alias("original"))
    # Join only the few slots that contain duplicates back to the wide event rows.
    duplicate_slots = slot_originals.filter("copies > if(original IS NULL, 0, 1)")
    return (
        lookup_join(
            events.withColumn("slot", slot),
            duplicate_slots,
            slot_key,
            "left",
            spread_by="seq",
        )
        .filter("copies IS NULL OR seq = original")
        .select(events.columns)
    )
