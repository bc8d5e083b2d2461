"""Windowed metrics: edit stats, top sites and bot ratio.

The aggregations accept batch or streaming events. On a stream they wait for a window's grace
period, emit the window once, and drop events that arrive for it later. A row with only an
``event_time`` is a heartbeat: it advances the watermark but is not counted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates, percentage
from editpulse.functions.times import MINUTE, format_interval, duration_to_micros
from editpulse.operators.ranking import top_n_with_share
from editpulse.rules import (
    ALERTS,
    BOT_RATIO,
    STATS,
    TOP_SITES,
    TOP_WIKIS,
    WINDOWS,
    Windowing,
)


def with_watermark(
    events: DataFrame, grace: timedelta, counted: Column | None = None
) -> DataFrame:
    """Filter on ``counted`` and, on a stream, set a ``grace`` watermark that all rows advance."""
    if not events.isStreaming:
        return events if counted is None else events.filter(counted)
    watermarked = events.withWatermark("event_time", format_interval(grace))
    # Referencing the event-time column stops Spark from pushing the filter below the watermark.
    return (
        watermarked
        if counted is None
        else watermarked.filter(counted | F.isnull("event_time"))
    )


def edit_stats(events: DataFrame, windowing: Windowing = WINDOWS[STATS]) -> DataFrame:
    """Compute each window's edit count, exact distinct users, mean edit size and edit rate.

    Grouping by editor first distributes a window, and its streaming state, across all tasks.
    """
    return (
        with_watermark(events, windowing.grace, counted=F.isnotnull("editor"))
        .groupBy(_window_column(events, windowing), "editor")
        .agg(*build_aggregates(edits="count(*)", size="sum(edit_size)"))
        .groupBy("window")
        .agg(
            *build_aggregates(
                total_edits="sum(edits)", unique_users="count(*)", size="sum(size)"
            )
        )
        .selectExpr("*", _window_start(events))
        .selectExpr(
            "window_start",
            f"timestamp_micros(unix_micros(window_start) + {duration_to_micros(windowing.size)}) AS window_end",
            "total_edits",
            "unique_users",
            "size / total_edits AS avg_edit_size",
            f"total_edits / {windowing.size / MINUTE}D AS edits_per_minute",
        )
    )


def count_site_edits(
    events: DataFrame, windowing: Windowing = WINDOWS[TOP_WIKIS]
) -> DataFrame:
    """Count ``edits`` and ``bot_edits`` per site and non-empty window."""
    return (
        with_watermark(events, windowing.grace, counted=F.isnotnull("site"))
        .groupBy(_window_column(events, windowing), "site")
        .agg(*build_aggregates(edits="count(*)", bot_edits="count_if(is_bot)"))
        .selectExpr("site", _window_start(events), "edits", "bot_edits")
    )


def rank_top_sites(counts: DataFrame, n: int = TOP_SITES) -> DataFrame:
    """Return each window's ``n`` busiest sites and their share of edits, breaking ties by name."""
    return top_n_with_share(counts, ["window_start"], "site", n).selectExpr(
        "window_start", "rank_no", "site AS wiki", "edits", "percentage"
    )


def collect_top_sites(ranked: DataFrame) -> DataFrame:
    """Collect :func:`rank_top_sites` rows into one ``entries`` array per window, in rank order."""
    entries_sql = """transform(
        sort_array(collect_list(struct(rank_no, struct(wiki, edits, percentage) AS entry))),
        ranked -> ranked.entry)"""
    return ranked.groupBy("window_start").agg(*build_aggregates(entries=entries_sql))


def summarize_windows(counts: DataFrame) -> DataFrame:
    """Return each window's active site count, total edits and top site."""
    return counts.groupBy("window_start").agg(
        *build_aggregates(
            active_sites="count(*)",
            total_edits="sum(edits)",
            top_site="min_by(site, struct(-edits, site))",
            top_edits="max(edits)",
        )
    )


def bot_ratio(
    events: DataFrame, windowing: Windowing = WINDOWS[BOT_RATIO]
) -> DataFrame:
    """Compute each window's bot edits, human edits and bot percentage."""
    return (
        with_watermark(events, windowing.grace, counted=F.isnotnull("is_bot"))
        .groupBy(_window_column(events, windowing))
        .agg(
            *build_aggregates(
                bot_edits="count_if(is_bot)", human_edits="count_if(NOT is_bot)"
            )
        )
        .selectExpr(_window_start(events), "bot_edits", "human_edits")
        .transform(_with_bot_percentage)
    )


def bot_ratio_from_counts(
    counts: DataFrame, windowing: Windowing = WINDOWS[BOT_RATIO]
) -> DataFrame:
    """Roll up :func:`count_site_edits` to the bot ratio. Its window size must divide this one."""
    return (
        counts.groupBy(windowing.start("window_start").alias("window_start"))
        .agg(
            *build_aggregates(
                bot_edits="sum(bot_edits)", human_edits="sum(edits - bot_edits)"
            )
        )
        .transform(_with_bot_percentage)
    )


def sliding_site_rates(
    events: DataFrame, span: timedelta = 5 * MINUTE, step: Windowing = WINDOWS[ALERTS]
) -> DataFrame:
    """Compute each site's edit rate and bot share over ``span``-long windows sliding by ``step``."""
    return (
        with_watermark(events, step.grace)
        .groupBy(
            F.window("event_time", format_interval(span), format_interval(step.size)),
            "site",
        )
        .agg(*build_aggregates(edits="count(*)", bot_edits="count_if(is_bot)"))
        .withColumn("bot_percentage", percentage("bot_edits", "edits"))
        .selectExpr(
            "site",
            "window.start AS window_start",
            "window.end AS window_end",
            "edits",
            f"edits / {span / MINUTE}D AS edits_per_minute",
            "bot_percentage",
        )
    )


def _with_bot_percentage(counts: DataFrame) -> DataFrame:
    bot_percentage = percentage("bot_edits", F.expr("bot_edits + human_edits"))
    return counts.withColumn("bot_percentage", bot_percentage)


def _window_column(events: DataFrame, windowing: Windowing) -> Column:
    """Return a window struct for streams (needed to close windows), else the start (faster)."""
    if events.isStreaming:
        return F.window("event_time", format_interval(windowing.size))
    return windowing.start("event_time").alias("window")


def _window_start(events: DataFrame) -> str:
    return (
        "window.start AS window_start"
        if events.isStreaming
        else "window AS window_start"
    )
