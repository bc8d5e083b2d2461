"""Editor analyses: most active users, edit rates and cohort retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates, percentage
from editpulse.functions.times import HOUR, MINUTE, floor_time, duration_to_micros
from editpulse.operators.ordered import (
    build_balanced_ordering,
    running_sum,
    with_running_aggregates,
)
from editpulse.operators.ranking import top_n_with_share


def top_editors(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each site's ``n`` most active users, with their share of the site's events."""
    counts = events.groupBy("site", F.col("editor").alias("user_name")).agg(
        *build_aggregates(
            edits="count(*)", bot_edits="count_if(is_bot)", total_size="sum(edit_size)"
        )
    )
    return top_n_with_share(counts, ["site"], "user_name", n).select(
        "site", "rank_no", "user_name", "edits", "bot_edits", "total_size", "percentage"
    )


def find_unflagged_fast_editors(
    events: DataFrame, min_edits: int = 10, window_size: timedelta = MINUTE
) -> DataFrame:
    """Find named users with at least ``min_edits`` non-bot edits in less than ``window_size``.

    Each edit emits +1 at its event time and -1 after ``window_size``, so the sliding window count
    is a running sum and needs no self-join.
    """
    deltas = events.filter("user_name IS NOT NULL AND NOT is_bot").selectExpr(
        "user_name",
        "seq",
        f"""stack(2, unix_micros(event_time), 1, unix_micros(event_time) + {duration_to_micros(window_size)}L, -1)
            AS (time, step)""",
    )
    ordering = build_balanced_ordering(deltas, ["user_name"], ["time", "step", "seq"])
    return (
        with_running_aggregates(deltas, ordering, pace=running_sum(F.col("step")))
        .filter("step = 1")
        .groupBy("user_name")
        .agg(
            *build_aggregates(
                peak_edits="max(pace)",
                peak_at="timestamp_micros(min_by(time, struct(-pace, time)))",
                unflagged_edits="count(*)",
            )
        )
        .filter(F.col("peak_edits") >= min_edits)
    )


def compute_editor_cohorts(events: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Count each period's distinct users by cohort, the period in which they were first seen."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_hour"))
    return (
        events.select("editor", floor_time("event_time", period).alias("hour_start"))
        .distinct()
        .withColumn(
            "cohort_hour", F.min("hour_start").over(Window.partitionBy("editor"))
        )
        .groupBy("cohort_hour", "hour_start")
        .agg(*build_aggregates(active_users="count(*)"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("percentage", percentage("active_users", "cohort_users"))
    )
