"""Detection of spikes: windows in which a site's edit count far exceeds its recent baseline.

Detection runs on counts aggregated by site and window, so a site's ordered history has one row
per window regardless of event volume.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import format_interval, shift_time
from editpulse.operators.metrics import count_site_edits
from editpulse.operators.skew import lookup_join
from editpulse.rules import CRITICAL, SPIKE_RULE, WARNING, SpikeRule

# Format arguments: severity, site, edit count, baseline and ratio to the baseline.
ALERT_MESSAGE = "%s: %s had %d edits/min (baseline: %.1f) — %.1fx normal"


def with_baseline(
    counts: DataFrame, rule: SpikeRule = SPIKE_RULE, keys: Sequence[str] = ("site",)
) -> DataFrame:
    """Add ``baseline``, the mean of the preceding counts (0 if there are none).

    The added ``baseline_windows`` column holds the number of windows averaged.
    """
    trailing_window = _trailing_window(keys, rule.baseline_windows)
    return counts.withColumns(
        {
            "baseline_windows": F.count("edits").over(trailing_window).cast("int"),
            "baseline": F.coalesce(F.avg("edits").over(trailing_window), F.lit(0.0)),
        }
    )


def with_severity(
    counts: DataFrame, rule: SpikeRule = SPIKE_RULE, keys: Sequence[str] = ("site",)
) -> DataFrame:
    """Add the baseline columns and ``severity``, which is null for windows without a spike."""
    severity = f"""CASE
        WHEN baseline = 0 THEN NULL
        WHEN edits > {rule.critical}D * baseline THEN '{CRITICAL}'
        WHEN edits > {rule.warning}D * baseline THEN '{WARNING}' END"""
    return with_baseline(counts, rule, keys).selectExpr("*", f"{severity} AS severity")


def detect_spikes(
    counts: DataFrame, rule: SpikeRule = SPIKE_RULE, keys: Sequence[str] = ("site",)
) -> DataFrame:
    """Return the windows that exceed a spike threshold, with their baseline and severity."""
    return with_severity(counts, rule, keys).filter("severity IS NOT NULL")


def build_alerts(spikes: DataFrame, rule: SpikeRule = SPIKE_RULE) -> DataFrame:
    """Convert spikes to alerts.

    The alert ID and detection time derive from the site and window, so reruns are deterministic.
    """
    return spikes.select(
        F.col("site").alias("wiki"),
        "window_start",
        F.expr("md5(concat(unix_micros(window_start), ' ', site)) AS alert_id"),
        "severity",
        F.col("edits").alias("edit_count"),
        "baseline",
        rule.windowing.closes_at("window_start").alias("detected_at"),
        F.format_string(
            ALERT_MESSAGE,
            "severity",
            "site",
            "edits",
            "baseline",
            F.expr("edits / baseline"),
        ).alias("message"),
    )


def merge_into_incidents(
    spikes: DataFrame,
    rule: SpikeRule = SPIKE_RULE,
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Sessionize each site's spikes into incidents, allowing ``max_gap`` between spike starts."""
    return (
        spikes.groupBy(
            "site", F.session_window("window_start", format_interval(max_gap))
        )
        .agg(
            F.min("window_start").alias("started_at"),
            shift_time(F.max("window_start"), rule.windowing.size).alias("ended_at"),
            *build_aggregates(
                alerts="count(*)",
                peak_edits="max(edits)",
                opening_baseline="min_by(baseline, window_start)",
                severity=f"if(bool_or(severity = '{CRITICAL}'), '{CRITICAL}', '{WARNING}')",
            ),
        )
        .drop("session_window")
    )


def attribute_spikes(events: DataFrame, rule: SpikeRule = SPIKE_RULE) -> DataFrame:
    """Return each spike's total and bot edits, distinct users, top user and top page."""
    keys = ["site", "window_start"]
    spikes = detect_spikes(count_site_edits(events, rule.windowing), rule).select(keys)
    windowed = events.withColumn("window_start", rule.windowing.start("event_time"))
    counts = (
        lookup_join(windowed, spikes, keys, "left_semi", spread_by="seq")
        .groupingSets([[*keys, "editor"], [*keys, "title"]], *keys, "editor", "title")
        .agg(*build_aggregates(rows="count(*)", bot_rows="count_if(is_bot)"))
    )
    user_filter = "FILTER (WHERE editor IS NOT NULL)"
    page_filter = "FILTER (WHERE title IS NOT NULL)"
    return counts.groupBy(keys).agg(
        *build_aggregates(
            edits=f"sum(rows) {user_filter}",
            bot_edits=f"sum(bot_rows) {user_filter}",
            unique_users="count(editor)",
            top_user=f"min_by(editor, struct(-rows, editor)) {user_filter}",
            top_user_edits=f"max(rows) {user_filter}",
            top_title=f"min_by(title, struct(-rows, title)) {page_filter}",
            top_title_edits=f"coalesce(max(rows) {page_filter}, 0)",
        )
    )


def backtest_thresholds(
    counts: DataFrame,
    baseline_lengths: Sequence[int] = (3, 5, 10),
    threshold_percents: Sequence[int] = (200, 250, 300, 400, 500),
) -> DataFrame:
    """Count alerts per baseline length and threshold in one pass, with exact integer arithmetic."""
    param_cols = ["baseline_windows", "threshold_percent"]
    grid = [
        (length, percent)
        for length in baseline_lengths
        for percent in threshold_percents
    ]
    trailing_aggs = {}
    for length in baseline_lengths:
        trailing_window = _trailing_window(["site"], length)
        trailing_aggs[f"sum_{length}"] = F.sum("edits").over(trailing_window)
        trailing_aggs[f"count_{length}"] = F.count("edits").over(trailing_window)
    checks_sql = ", ".join(
        f"({length}, {percent}, edits * 100 * count_{length} > {percent} * sum_{length})"
        for length, percent in grid
    )
    alerts = (
        counts.withColumns(trailing_aggs)
        .selectExpr(
            "*", f"inline(array({checks_sql})) AS ({', '.join(param_cols)}, alerting)"
        )
        .filter("alerting")
        .select(*param_cols, "site", "window_start")
    )
    # Add a null-site row per parameter combination so those with no alerts are still reported.
    placeholders = counts.sparkSession.sql(
        f"VALUES {', '.join(map(str, grid))} AS settings({', '.join(param_cols)})"
    )
    return (
        alerts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(param_cols)
        .agg(
            *build_aggregates(
                alerts="count(site)",
                alerted_sites="count(DISTINCT site)",
                alerted_minutes="count(DISTINCT window_start)",
            )
        )
    )


def damped_baseline(
    counts: DataFrame, alpha: float = 0.2, cap: float = 2.5
) -> DataFrame:
    """Compute each site's baseline as an exponentially weighted moving average (EWMA).

    Each count is clipped to ``cap`` times the current average. This makes each value depend on the
    previous one, which a window function cannot express, so the sorted counts are streamed through
    a sequential scan that keeps only the running average.
    """

    def add_ewma(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_site, ewma = None, 0.0
        for batch in batches:
            baselines = []
            for site, edits in zip(
                batch["site"].to_pylist(), batch["edits"].to_pylist()
            ):
                if site != current_site:
                    current_site, ewma = site, float(edits)
                baselines.append(ewma)
                ewma = (1 - alpha) * ewma + alpha * min(edits, cap * ewma)
            yield batch.append_column("baseline", pa.array(baselines, pa.float64()))

    return (
        counts.select("site", "window_start", "edits")
        .repartition("site")
        .sortWithinPartitions("site", "window_start")
        .mapInArrow(
            add_ewma,
            "site string, window_start timestamp, edits bigint, baseline double",
        )
        .selectExpr("*", "edits / baseline AS multiple")
    )


def _trailing_window(keys: Sequence[str], num_windows: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys).orderBy("window_start").rowsBetween(-num_windows, -1)
    )
