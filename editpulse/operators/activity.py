"""Views of activity over time that combine or extend the windowed metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates, percentage
from editpulse.functions.times import DAY, HOUR, MINUTE, floor_time, duration_to_micros
from editpulse.operators.metrics import edit_stats, count_site_edits
from editpulse.operators.ordered import (
    ordering_by_block,
    previous_row,
    running_sum,
    with_running_aggregates,
)
from editpulse.operators.ranking import top_n
from editpulse.operators.spikes import with_severity
from editpulse.rules import BOT_RATIO, CRITICAL, TOP_SITES, WARNING, WINDOWS


def build_dashboard(events: DataFrame) -> DataFrame:
    """Combine edit stats, top site, bot ratio and spike counts into one row per minute."""
    minute_metrics = (
        with_severity(count_site_edits(events))
        .groupBy("window_start")
        .agg(
            *build_aggregates(
                total_edits="sum(edits)",
                bot_edits="sum(bot_edits)",
                top_site="min_by(site, struct(-edits, site))",
                top_edits="max(edits)",
                warnings=f"count_if(severity = '{WARNING}')",
                criticals=f"count_if(severity = '{CRITICAL}')",
            )
        )
    )
    ratio_window = Window.partitionBy(WINDOWS[BOT_RATIO].start("window_start"))
    bot_edits, total_edits = (
        F.sum(name).over(ratio_window) for name in ("bot_edits", "total_edits")
    )
    user_counts = edit_stats(events).select("window_start", "unique_users")
    return minute_metrics.join(user_counts, "window_start").select(
        "window_start",
        "total_edits",
        "unique_users",
        "top_site",
        percentage("top_edits", "total_edits").alias("top_percentage"),
        percentage(bot_edits, total_edits).alias("bot_percentage"),
        "warnings",
        "criticals",
    )


def build_hourly_rollup(events: DataFrame) -> DataFrame:
    """Aggregate edit stats and bot share by hour, site and change type, with all subtotals.

    A cube would shuffle eight copies of every row to count distinct users. Instead, events are
    pre-aggregated and repartitioned by editor, so the grouping sets expand within each task.
    """
    dimensions = ["hour_start", "site", "change_type"]
    editor_stats = events.groupBy(
        floor_time("event_time", HOUR).alias("hour_start"),
        "site",
        F.expr("coalesce(change_type, 'unknown') AS change_type"),
        "editor",
    ).agg(
        *build_aggregates(
            rows="count(*)", bot_rows="count_if(is_bot)", size="sum(double(edit_size))"
        )
    )
    grouping_sets = f"explode(sequence(0, {2 ** len(dimensions) - 1})) AS subset"
    masked_dimensions = [
        F.expr(f"if(getbit(subset, {bit}) = 1, {name}, NULL) AS {name}")
        for bit, name in enumerate(dimensions)
    ]
    return (
        editor_stats.repartition("editor")
        .selectExpr("*", grouping_sets)
        .groupBy("editor", *masked_dimensions)
        .agg(
            *build_aggregates(
                rows="sum(rows)", bot_rows="sum(bot_rows)", size="sum(size)"
            )
        )
        .groupBy(dimensions)
        .agg(
            *build_aggregates(edits="sum(rows)", unique_users="count(*)"),
            percentage(F.sum("bot_rows"), F.sum("rows")).alias("bot_percentage"),
            *build_aggregates(avg_edit_size="sum(size) / sum(rows)"),
        )
    )


def count_rolling_unique_users(
    events: DataFrame, window_sizes: Sequence[int] = (5, 60)
) -> DataFrame:
    """Count exact distinct users per non-empty minute and over trailing ``window_sizes`` minutes.

    Each active minute adds a user to a window's count. The user is subtracted one window length
    later or at their next activity, whichever is first. The counts are running sums of these
    deltas, so the cost does not grow with the window size.
    """
    minute = F.unix_micros(floor_time("event_time", MINUTE)).alias("minute")
    next_minute = F.lead("minute").over(Window.partitionBy("editor").orderBy("minute"))
    boundary_structs = ["named_struct('minute', minute, 'leaves', 0)"] + [
        f"named_struct('minute', least(minute + {duration_to_micros(size * MINUTE)}L, next), 'leaves', {size})"
        for size in window_sizes
    ]
    delta_aggs = {
        f"users_{size}m": f"count_if(leaves = 0) - count_if(leaves = {size})"
        for size in window_sizes
    }
    minute_deltas = (
        events.select("editor", minute)
        .distinct()
        .withColumn("next", next_minute)
        .selectExpr(f"inline(array({', '.join(boundary_structs)}))")
        .groupBy(F.timestamp_micros("minute").alias("window_start"))
        .agg(*build_aggregates(users_1m="count_if(leaves = 0)", **delta_aggs))
    )
    ordering = ordering_by_block([], ["window_start"], floor_time("window_start", DAY))
    running_totals = {name: running_sum(F.col(name)) for name in delta_aggs}
    return with_running_aggregates(minute_deltas, ordering, **running_totals).filter(
        "users_1m > 0"
    )


def compute_site_rank_changes(counts: DataFrame, n: int = TOP_SITES) -> DataFrame:
    """Compare consecutive top-``n`` rankings and label the rank change of each site in either."""
    rankings = (
        top_n(counts, ["window_start"], [F.desc("edits"), "site"], n)
        .groupBy("window_start")
        .agg(
            *build_aggregates(
                sites="sort_array(collect_list(struct(rank_no, site))).site"
            )
        )
    )
    ordering = ordering_by_block([], ["window_start"], floor_time("window_start", DAY))
    rank_change = """CASE
        WHEN previous_rank IS NULL THEN 'entered'
        WHEN rank_no IS NULL THEN 'left'
        WHEN rank_no < previous_rank THEN 'up'
        WHEN rank_no > previous_rank THEN 'down'
        ELSE 'same' END"""
    return (
        with_running_aggregates(rankings, ordering, before=previous_row("sites"))
        .selectExpr(
            "*", "explode(array_union(sites, coalesce(before.sites, sites))) AS site"
        )
        .selectExpr(
            "window_start",
            "site",
            "nullif(int(array_position(sites, site)), 0) AS rank_no",
            "nullif(int(array_position(before.sites, site)), 0) AS previous_rank",
        )
        .selectExpr("*", f"{rank_change} AS movement")
    )
