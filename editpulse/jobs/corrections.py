"""A persisted table of per-minute stats that supports merging late-arriving events."""

from pyspark.sql import Column, DataFrame, SparkSession

from editpulse.functions.measures import build_aggregates
from editpulse.operators.skew import lookup_join
from editpulse.rules import STATS, WINDOWS, Windowing
from editpulse.session import cached
from editpulse.sources.tables import Table, partition_by_time


class CorrectableStats:
    """Per-minute stats under ``base_path``, plus the state needed to correct them exactly.

    Distinct user counts are not additive, so on-time totals per minute and editor are stored
    alongside the stats. Late events are deduplicated into a separate table. Affected minutes are
    recomputed from these two tables, which makes merging idempotent.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, windowing: Windowing = WINDOWS[STATS]
    ) -> None:
        self._windowing = windowing
        self.stats, self._on_time, self._late = (
            Table(spark, f"{base_path}/{name}", partition_by_time("window_start"))
            for name in ("stats", "on-time", "late")
        )

    def load(self, on_time_df: DataFrame) -> None:
        """Write the initial stats from on-time events, unless they already exist."""
        totals_df = on_time_df.groupBy(self._window_start(), "editor").agg(
            *build_aggregates(edits="count(*)", total_size="sum(edit_size)")
        )
        self._on_time.create(totals_df)
        self.stats.create(
            _aggregate_stats(self._on_time.read().selectExpr("*", "false AS late"))
        )

    def merge(self, late_df: DataFrame) -> None:
        """Recompute the minutes that have late events, leaving all others unchanged."""
        incoming_df = late_df.select(self._window_start(), "seq", "editor", "edit_size")
        with cached(incoming_df):
            partitions = self._late.parts_of(incoming_df)
            if not partitions:
                return
            self._late.append(self._late.unseen(incoming_df, ["seq"]))
            late_totals_df = self._late.read(partitions).selectExpr(
                "window_start",
                "editor",
                "1L AS edits",
                "edit_size AS total_size",
                "true AS late",
            )
            totals_df = self._on_time.read(partitions).selectExpr("*", "false AS late")
            windows_df = incoming_df.select("window_start").distinct()
            affected_df = lookup_join(
                totals_df, windows_df, ["window_start"], "left_semi", spread_by="editor"
            )
            corrected_df = _aggregate_stats(affected_df.unionByName(late_totals_df))
            unchanged_df = self.stats.read(partitions).join(
                windows_df, "window_start", "left_anti"
            )
            self.stats.replace(unchanged_df.unionByName(corrected_df), partitions)

    def _window_start(self) -> Column:
        return self._windowing.start("event_time").alias("window_start")


def _aggregate_stats(totals_df: DataFrame) -> DataFrame:
    merge_action_expr = """CASE
        WHEN NOT bool_or(late) THEN 'unchanged'
        WHEN bool_and(late) THEN 'inserted'
        ELSE 'updated' END"""
    return totals_df.groupBy("window_start").agg(
        *build_aggregates(
            total_edits="sum(edits)",
            unique_users="count(DISTINCT editor)",
            avg_edit_size="sum(total_size) / sum(edits)",
            late_edits="count_if(late)",
            merge_action=merge_action_expr,
        )
    )
