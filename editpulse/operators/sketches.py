"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import HOUR, floor_time

# A frequent-items sketch that tracks m items undercounts by at most about 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_FAN_IN = 256


def user_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact ``edits`` count and a HyperLogLog sketch of users per site and hour.

    A sketch has ``2 ** precision`` registers; the default gives a standard error below 1%.
    User names are hashed first because the sketch ignores empty strings.
    """
    return events.groupBy(
        "site", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        *build_aggregates(
            edits="count(*)", users=f"hll_sketch_agg(xxhash64(editor), {precision})"
        )
    )


def unique_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per site and hour, per site, per hour and overall."""
    return sketches.cube("site", "hour_start").agg(
        *build_aggregates(
            edits="sum(edits)", approx_users="hll_sketch_estimate(hll_union_agg(users))"
        )
    )


def edit_size_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate edit size percentiles per hour, separately for bots and humans."""
    fractions_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles_sql = (
        f"percentile_approx(edit_size, array({fractions_sql}), {round(1 / rank_error)})"
    )
    return (
        events.groupBy(floor_time("event_time", HOUR).alias("hour_start"), "is_bot")
        .agg(*build_aggregates(edits="count(*)", sizes=quantiles_sql))
        .selectExpr(
            "hour_start",
            "is_bot AS bot",
            "edits",
            *(
                f"sizes[{index}] AS size_p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def hot_pages(
    events: DataFrame, min_share: float = 0.0005, max_error: float = 0.00005
) -> DataFrame:
    """Find the heavy hitters: pages with at least ``min_share`` of the events that have a title.

    Counts are accurate to within ``max_error`` as a fraction of those events, so pages up to twice
    that error below ``min_share`` may also be returned. Only sketches are shuffled, and they are
    merged in two stages so that no single task receives them all.
    """
    max_items_tracked = round(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = round(1 / (min_share - 2 * max_error))
    partial_sketches = (
        events.filter("title IS NOT NULL")
        .selectExpr(
            f"spark_partition_id() % {_MERGE_FAN_IN} AS branch",
            "concat(length(site), ' ', site, title) AS page",
        )
        .groupBy("branch")
        .agg(
            *build_aggregates(
                rows="count(*)",
                pages=f"approx_top_k_accumulate(page, {max_items_tracked})",
            )
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(pages, {max_items_tracked}), {top_k})"
    # Grouping by a constant returns no rows on empty input, where a global aggregate would fail.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(*build_aggregates(titled_rows="sum(rows)", top=top_k_sql))
        .selectExpr("titled_rows", "inline(top) AS (page, approx_edits)")
        .filter(f"approx_edits >= {min_share - max_error}D * titled_rows")
        .selectExpr(
            "*",
            "int(substring_index(page, ' ', 1)) AS site_length",
            "substring(page, instr(page, ' ') + 1) AS name",
        )
        .selectExpr(
            "left(name, site_length) AS site",
            "substring(name, site_length + 1) AS title",
            "approx_edits",
            "titled_rows",
        )
    )
