"""Data quality audits of the feed, the raw topic and the published results."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.events import EVENT_SCHEMA, decode_events
from editpulse.functions.feed import decode_lines, with_payload
from editpulse.functions.json_shapes import parse_variant
from editpulse.functions.measures import build_aggregates, percentage
from editpulse.functions.results import decode_results
from editpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    duration_to_micros,
    micros_between,
)
from editpulse.operators.history import MESSAGE_ORDER
from editpulse.operators.ordered import (
    build_balanced_ordering,
    ordering_by_block,
    previous_row,
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from editpulse.operators.ranking import newest
from editpulse.operators.skew import lookup_join
from editpulse.rules import BOT_RATIO, PROGRESS_STEP, STATS, WINDOWS


def audit_connections(lines: DataFrame) -> DataFrame:
    """Return each feed connection's time range and line counts by outcome."""
    outcome_aggs = {
        f"{outcome}_lines": f"count_if(outcome = '{outcome}')"
        for outcome in ("empty", "skipped", "rejected", "accepted")
    }
    time_range_aggs = {"first_at": "min(received_at)", "last_at": "max(received_at)"}
    return (
        decode_lines(lines)
        .groupBy("connection_id")
        .agg(
            *build_aggregates(**time_range_aggs, total_lines="count(*)", **outcome_aggs)
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """List the feed's top-level fields and JSON types, flagging the fields in the event schema."""
    json_type = """CASE substring(schema_of_variant(value), 1, 4)
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'OBJE' THEN 'object'
        WHEN 'ARRA' THEN 'array' WHEN 'VOID' THEN 'null' ELSE 'number' END"""
    documents = parse_variant(with_payload(lines), "payload", "document")
    fields = lines.sparkSession.tvf.variant_explode(F.col("document").outer())
    return (
        documents.lateralJoin(fields)
        .selectExpr("key AS field_name", f"{json_type} AS value_kind", "received_at")
        .groupBy("field_name", "value_kind")
        .agg(
            *build_aggregates(
                line_count="count(*)",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
        .withColumn("known", F.col("field_name").isin(*EVENT_SCHEMA.fields))
    )


def get_progress_milestones(events: DataFrame, step: int = PROGRESS_STEP) -> DataFrame:
    """Return every ``step``-th event in arrival order, with its row number in ``published``."""
    event_seqs = events.select("seq")
    numbered = with_running_aggregates(
        event_seqs,
        build_balanced_ordering(event_seqs, [], ["seq"]),
        published=running_count(),
    )
    return lookup_join(
        events, numbered.filter(f"published % {step} = 0"), ["seq"], "inner"
    ).select("published", "seq", "event_time", "wiki", "change_type", "user_name")


def detect_outages(events: DataFrame, gap_threshold: timedelta = MINUTE) -> DataFrame:
    """Find event gaps longer than ``gap_threshold`` and count the fully empty minutes in each.

    Events are bucketed by ``gap_threshold``. An outage cannot fit within one bucket, so only each
    bucket's first and last events are needed.
    """
    buckets = events.groupBy(floor_time("event_time", gap_threshold).alias("slot")).agg(
        *build_aggregates(gap_end="min(event_time)", last_at="max(event_time)")
    )
    ordering = ordering_by_block([], ["slot"], floor_time("slot", DAY))
    gap_micros = micros_between("gap_start", "gap_end")
    aligned_gap_micros = micros_between(
        floor_time("gap_start", MINUTE), floor_time("gap_end", MINUTE)
    )
    return (
        with_running_aggregates(buckets, ordering, before=previous_row("last_at"))
        .selectExpr("before.last_at AS gap_start", "gap_end")
        .filter(gap_micros > duration_to_micros(gap_threshold))
        .withColumns(
            {
                "gap_seconds": gap_micros / duration_to_micros(SECOND),
                "empty_minutes": F.round(
                    aligned_gap_micros / duration_to_micros(MINUTE)
                ).cast("bigint")
                - 1,
            }
        )
    )


def compute_publish_lag(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact per-site percentiles of the lag in seconds from a change to its publication.

    Uses a cumulative histogram to avoid collecting all of a site's lag values in memory.
    """
    histogram = (
        events.selectExpr(
            "site",
            "unix_seconds(event_time) AS published",
            "if(change_epoch > 0, change_epoch, NULL) AS happened",
        )
        .groupBy("site", F.expr("published - happened AS lag"))
        .agg(
            *build_aggregates(
                rows="count(*)",
                moved="count_if(published - pmod(published, 60) <> happened - happened % 60)",
            )
        )
    )
    site_aggs = {
        "timed": "sum(if(lag IS NULL, 0, rows))",
        "untimed": "sum(if(lag IS NULL, rows, 0))",
        "lag_max": "max(lag)",
        "other_minute": "sum(moved)",
    }
    # A sentinel lag sorts each site's totals row first, so the running max forward-fills the total.
    site_totals = (
        histogram.groupBy("site")
        .agg(*build_aggregates(**site_aggs))
        .withColumn("lag", F.lit(-(2**63)))
    )
    cumulative = with_running_aggregates(
        site_totals.unionByName(
            histogram.filter("lag IS NOT NULL"), allowMissingColumns=True
        ),
        ordering_by_block(["site"], ["lag"], F.shiftright("lag", 20)),
        reached=running_sum(F.col("rows")),
        total=running_max("timed"),
    )
    percentile_aggs = {
        f"lag_p{percentile}": f"min(lag) FILTER (WHERE reached * 100 >= total * {percentile})"
        for percentile in percentiles
    }
    return (
        cumulative.groupBy("site")
        .agg(
            *build_aggregates(
                **percentile_aggs, **{name: f"max({name})" for name in site_aggs}
            )
        )
        .select("site", "timed", "untimed", *percentile_aggs, "lag_max", "other_minute")
    )


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report load and data quality per topic partition and hour.

    Counts duplicates, invalid values, mismatched keys and out-of-order records.
    """
    group_cols = ["partition_no", "hour_start"]
    hourly_records = records.withColumn("hour_start", floor_time("record_time", HOUR))
    # Scan separately: the order check needs only narrow columns, and validation needs no sort.
    # Deduplicate first, because duplicates tie on their offset and cannot be split across blocks.
    deduplicated = hourly_records.groupBy(
        *group_cols, "record_offset", "record_time"
    ).count()
    ordering = build_balanced_ordering(
        hourly_records, ["partition_no"], ["record_offset"]
    )
    delivery_stats = (
        with_running_aggregates(
            deduplicated, ordering, stream_time=running_max("record_time")
        )
        .groupBy(group_cols)
        .agg(
            *build_aggregates(
                records="count(*)",
                extra_copies="sum(count - 1)",
                out_of_order="count_if(record_time < stream_time)",
            )
        )
    )
    error_counts = (
        decode_events(hourly_records, "record_value")
        .filter("NOT valid OR record_key IS DISTINCT FROM site")
        .select(*group_cols, "record_offset", "valid")
        .distinct()
        .groupBy(group_cols)
        .agg(
            *build_aggregates(
                invalid_values="count_if(NOT valid)", wrong_keys="count_if(valid)"
            )
        )
    )
    load_percentage = percentage(
        "records", F.sum("records").over(Window.partitionBy("hour_start"))
    )
    return (
        delivery_stats.join(error_counts, group_cols, "left")
        .fillna(0, ["invalid_values", "wrong_keys"])
        .select(
            *group_cols,
            "records",
            "extra_copies",
            load_percentage.alias("load_percentage"),
            "invalid_values",
            "wrong_keys",
            "out_of_order",
        )
    )


def compute_result_delays(
    messages: DataFrame, overdue_threshold: timedelta = MINUTE
) -> DataFrame:
    """Summarize, per deployment, the delay from a stats window's close to its first publication.

    ``missing_minutes`` counts the unpublished minutes between the first and last published ones.
    """
    stats_window = WINDOWS[STATS]
    delay_seconds = micros_between(
        stats_window.closes_at("minute"), "first_at"
    ) / duration_to_micros(SECOND)
    expected_minutes = f"(unix_micros(max(minute)) - unix_micros(min(minute))) div {duration_to_micros(stats_window.size)} + 1"
    return (
        decode_results(messages, STATS)
        .filter("unix_micros(window_start) <> 0")
        .groupBy("deployment_id", stats_window.start("window_start").alias("minute"))
        .agg(*build_aggregates(first_at="min(record_time)"))
        .withColumn("delay", delay_seconds)
        .groupBy("deployment_id")
        .agg(
            *build_aggregates(
                published_minutes="count(*)",
                missing_minutes=f"{expected_minutes} - count(*)",
                overdue_minutes=f"count_if(delay > {overdue_threshold.total_seconds()})",
                mean_delay_seconds="avg(delay)",
                max_delay_seconds="max(delay)",
            )
        )
    )


def reconcile_results(messages: DataFrame) -> DataFrame:
    """Compare each published bot ratio with the published stats of the minutes it covers.

    A sum that overflows 64 bits becomes null and is never reported as equal.
    """
    ratio_window_size = WINDOWS[BOT_RATIO].size

    def get_edit_totals(channel: str, edits_sql: str) -> DataFrame:
        return decode_results(messages, channel).select(
            "deployment_id",
            *MESSAGE_ORDER,
            F.lit(channel == STATS).alias("is_stats"),
            WINDOWS[channel].start("window_start").alias("slot"),
            F.expr(edits_sql).alias("edits"),
        )

    edit_totals = get_edit_totals(STATS, "total_edits").union(
        get_edit_totals(BOT_RATIO, "try_add(bot_edits, human_edits)")
    )
    status_sql = f"""CASE
        WHEN stats_minutes < {ratio_window_size // WINDOWS[STATS].size} OR ratio_edits IS NULL
            THEN 'incomplete'
        WHEN stats_edits = ratio_edits THEN 'equal'
        ELSE 'differs' END"""
    return (
        newest(edit_totals, ["deployment_id", "is_stats", "slot"], MESSAGE_ORDER)
        .groupBy(
            "deployment_id", floor_time("slot", ratio_window_size).alias("window_start")
        )
        .agg(
            *build_aggregates(
                stats_minutes="int(count_if(is_stats))",
                stats_edits="try_sum(if(is_stats, edits, 0))",
                ratio_edits="sum(if(is_stats, NULL, edits))",
            )
        )
        .selectExpr("*", f"{status_sql} AS verdict")
    )
