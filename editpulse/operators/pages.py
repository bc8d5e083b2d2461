"""Page-level analyses. Pages are keyed by site and title; events without a title are excluded."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import HOUR, MINUTE, floor_time, duration_to_micros
from editpulse.operators.ordered import (
    build_balanced_ordering,
    previous_row,
    running_sum,
    with_running_aggregates,
)
from editpulse.operators.ranking import top_n
from editpulse.operators.skew import lookup_join
from editpulse.sources.scratch import materialize

PAGE_KEY = ["site", "title"]
FOLLOWUP_SPAN = 30 * MINUTE


def top_pages(events: DataFrame, n: int = 10, period: timedelta = HOUR) -> DataFrame:
    """Return each period's ``n`` most edited pages across sites, counting users only for those."""
    keys = ["hour_start", *PAGE_KEY]
    page_events = events.filter("title IS NOT NULL").withColumn(
        keys[0], floor_time("event_time", period)
    )
    counts = page_events.groupBy(keys).agg(*build_aggregates(edits="count(*)"))
    ranked = top_n(counts, ["hour_start"], [F.desc("edits"), *PAGE_KEY], n)
    return (
        lookup_join(page_events, ranked, keys, "inner", spread_by="seq")
        .groupBy("hour_start", "rank_no", *PAGE_KEY, "edits")
        .agg(
            *build_aggregates(
                bot_edits="count_if(is_bot)", unique_users="count(DISTINCT editor)"
            )
        )
    )


def edit_wars(events: DataFrame, min_reverts: int = 3) -> DataFrame:
    """Find pages where at least ``min_reverts`` edits undo another user's preceding length change."""
    edits = events.filter("""title IS NOT NULL AND change_type = 'edit'
        AND page_length.new_len IS NOT NULL AND page_length.old_len IS NOT NULL""")
    ordering = build_balanced_ordering(edits, PAGE_KEY, ["event_time", "seq"])
    is_revert = """length_new <> length_old AND editor <> before.editor
        AND length_new = before.length_old AND length_old = before.length_new"""
    measures = {
        "reverts": "count(*)",
        "reverting_users": "count(DISTINCT editor)",
        "first_revert_at": "min(event_time)",
        "last_revert_at": "max(event_time)",
    }
    war_pages = (
        with_running_aggregates(
            edits, ordering, before=previous_row("editor", "length_new", "length_old")
        )
        .filter(is_revert)
        .groupBy(PAGE_KEY)
        .agg(*build_aggregates(**measures))
        .filter(F.col("reverts") >= min_reverts)
    )
    war_page_edits = lookup_join(edits, war_pages, PAGE_KEY, "inner", spread_by="seq")
    totals = war_page_edits.groupBy(war_pages.columns).agg(
        *build_aggregates(edits="count(*)")
    )
    return totals.select(*PAGE_KEY, "edits", *measures)


def count_length_mismatches(events: DataFrame) -> DataFrame:
    """Count edits per site and hour whose old length differs from the previous edit's new length.

    A mismatch means that an intermediate edit was never delivered. Resent events are deduplicated
    to their first occurrence, and an edit is checked only if both lengths are known.
    """
    order_cols = ["event_time", "seq"]
    edits = events.filter(
        "title IS NOT NULL AND change_type IN ('edit', 'new')"
    ).selectExpr(
        *PAGE_KEY,
        *order_cols,
        "change_id",
        "if(change_id IS NULL, seq, NULL) AS own_id",
        "page_length.new_len",
        "if(change_type = 'edit', page_length.old_len, NULL) AS old_len",
    )
    deduped = materialize(
        top_n(edits, ["site", "change_id", "own_id"], order_cols, 1).select(
            *PAGE_KEY, *order_cols, "new_len", "old_len"
        )
    )
    return (
        with_running_aggregates(
            deduped,
            build_balanced_ordering(deduped, PAGE_KEY, order_cols),
            before=previous_row("new_len"),
        )
        .withColumn("gap", F.expr("abs(bigint(old_len) - before.new_len)"))
        .filter("gap IS NOT NULL")
        .groupBy("site", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            *build_aggregates(
                checked_edits="count(*)",
                breaks="count_if(gap > 0)",
                broken_pages="count(DISTINCT if(gap > 0, title, NULL))",
                unexplained_bytes="sum(gap)",
            )
        )
    )


def page_states(events: DataFrame) -> DataFrame:
    """Return each page's event count, last editor and current length.

    ``last_seq``, ``length_at`` and ``length_seq`` identify the source events of those values, so
    states can be merged in any order.
    """
    return merge_page_states(
        events.filter("title IS NOT NULL").selectExpr(
            *PAGE_KEY,
            "1L AS edits",
            "event_time AS last_event_at",
            "seq AS last_seq",
            "editor AS last_user",
            "event_time AS length_at",
            "seq AS length_seq",
            "page_length.new_len AS current_length",
        )
    )


def merge_page_states(states: DataFrame) -> DataFrame:
    """Merge states computed from disjoint sets of events into one state per page."""
    length_sql = "struct(length_at, length_seq, current_length)"
    return (
        states.groupBy(PAGE_KEY)
        .agg(
            *build_aggregates(
                edits="sum(edits)",
                last="max(struct(last_event_at, last_seq, last_user))",
                length=f"max({length_sql}) FILTER (WHERE current_length IS NOT NULL)",
            )
        )
        .select(*PAGE_KEY, "edits", "last.*", "length.*")
    )


def creation_followups(events: DataFrame, span: timedelta = FOLLOWUP_SPAN) -> DataFrame:
    """For each page creation, count the edits that other users made to the page within ``span``.

    A range join would pair every creation of a busy page with every edit. Instead, start and end
    markers for each span are added to the page's timeline, which is scanned newest first. The
    follow-up count is the difference in running edit counts between the two markers, excluding
    the creator's own edits.
    """
    page_events = events.filter("title IS NOT NULL").selectExpr(
        *PAGE_KEY,
        "seq",
        "editor",
        "event_time",
        "change_type",
        "-unix_micros(event_time) AS age",
    )
    creations = page_events.filter("change_type = 'new'")
    created_pages = creations.select(PAGE_KEY).distinct()
    edits = lookup_join(
        page_events.filter("change_type = 'edit'"),
        created_pages,
        PAGE_KEY,
        "left_semi",
        spread_by="seq",
    )
    common_cols = [*PAGE_KEY, "seq", "editor", "event_time"]
    # On equal timestamps, the end marker (-1) sorts first, then edits (0), then the start (1).
    markers = creations.selectExpr(
        *common_cols,
        f"stack(2, age - {duration_to_micros(span)}L, -1, age, 1) AS (age, mark)",
    )
    timeline = materialize(
        markers.unionByName(edits.selectExpr(*common_cols, "age", "0 AS mark"))
    )

    page_ordering = build_balanced_ordering(timeline, PAGE_KEY, ["age", "mark", "seq"])
    is_edit = F.col("mark") == 0
    with_page_counts = with_running_aggregates(
        timeline,
        page_ordering,
        all_edits=running_sum(is_edit),
        next=previous_row("editor", "event_time", where=is_edit),
    )
    with_editor_counts = with_running_aggregates(
        with_page_counts,
        replace(page_ordering, keys=[*PAGE_KEY, "editor"]),
        own_edits=running_sum(is_edit),
        handover=previous_row(
            "next.event_time", where=is_edit & F.expr("next.editor <> editor")
        ),
    )
    followups_sql = "sum(mark * (all_edits - own_edits))"
    # If the next edit is the creator's, the first follow-up comes after their consecutive edits.
    first_followup_sql = (
        "max_by(if(next.editor <> editor, next.event_time, handover.event_time), mark)"
    )
    return (
        with_editor_counts.filter(~is_edit)
        .groupBy("seq", *PAGE_KEY, F.col("event_time").alias("created_at"))
        .agg(
            *build_aggregates(
                followups=followups_sql, first_followup_at=first_followup_sql
            )
        )
        .withColumn(
            "first_followup_at", F.expr("if(followups > 0, first_followup_at, NULL)")
        )
    )
