"""A global rate limiter that passes a row only if it is at least ``gap`` after the last to pass.

Each decision depends on the previous one, and a busy feed has no idle periods to partition on.
However, only the first few timestamps of a time block can be its entry point (the first to pass),
so all blocks can compute the exit point (the last to pass) for each candidate entry in parallel.
These results are composed recursively into parent blocks. A short sequential scan at the root
resolves the actual entry point of each child, and the entry points propagate down until every leaf
block can list the timestamps that pass.

At every level, a block holds spans sorted by time: if ``firsts[i]`` is the next timestamp to pass,
``lasts[i]`` is the last to pass in that child block. In a leaf block, each span is one timestamp.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates, percentage
from editpulse.functions.times import timestamp_lit, duration_to_micros
from editpulse.operators.ranking import top_n
from editpulse.operators.skew import lookup_join
from editpulse.rules import FEED_GAP
from editpulse.session import shuffle_partitions
from editpulse.sources.scratch import materialize

# Blocks are sized to stay within these limits on spans and traversal steps per block.
MAX_SPANS = 2_000_000
MAX_STEPS = 500


def throttle(
    df: DataFrame,
    time_col: str,
    tiebreakers: Sequence[str],
    gap: timedelta = FEED_GAP,
    last_passed: datetime | None = None,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the rows that pass the rate limit.

    Rows are evaluated in order of ``time_col``, then ``tiebreakers``. To resume a previous run, set
    ``last_passed`` to the timestamp of the last row that passed.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    if last_passed is not None:
        df = df.filter(F.col(time_col) >= timestamp_lit(last_passed + gap))
    timestamps = df.dropna(subset=time_col).selectExpr(
        f"unix_micros({time_col}) AS first"
    )
    start, end, ms_aligned = timestamps.selectExpr(
        "min(first)", "max(first)", "bool_and(first % 1000 = 0)"
    ).first()
    if start is None:
        return df
    sizes = _block_sizes(
        end - start, 1000 if ms_aligned else 1, duration_to_micros(gap), max_steps
    )
    blocks = (
        timestamps.selectExpr(f"first - {start}L AS first")
        .groupBy(_block(sizes[0]))
        .agg(*build_aggregates(firsts="sort_array(collect_set(first))"))
        # Repartition explicitly: AQE sizes by bytes, but blocks are small and costly to traverse.
        .repartition(shuffle_partitions(df.sparkSession), F.hash("block"))
        .selectExpr(
            "*",
            "firsts AS lasts",
            f"{_leaf_block_links_sql(duration_to_micros(gap))} AS links",
        )
    )
    passing_spans = _resolve_passing_spans(
        blocks, sizes, duration_to_micros(gap), max_steps
    )
    passing_times = passing_spans.selectExpr(
        f"timestamp_micros(first + {start}L) AS {time_col}"
    )
    candidates = lookup_join(
        df, passing_times, [time_col], "left_semi", spread_by=tiebreakers[-1]
    )
    return top_n(candidates, [time_col], tiebreakers, 1).select(df.columns)


def feed_coverage(events: DataFrame, gap: timedelta = FEED_GAP) -> DataFrame:
    """Compare each site's share of the throttled feed with its share of all events."""
    throttled = throttle(
        events.select("event_time", "seq", "site"), "event_time", ["seq"], gap
    )
    site_counts = materialize(
        events.selectExpr("site", "false AS passed")
        .unionByName(throttled.selectExpr("site", "true AS passed"))
        .groupBy("site")
        .agg(*build_aggregates(edits="count_if(NOT passed)", shown="count_if(passed)"))
    )
    return site_counts.withColumns(
        {
            "event_percentage": percentage(
                "edits", site_counts.selectExpr("sum(edits)").scalar()
            ),
            "feed_percentage": percentage(
                "shown", site_counts.selectExpr("sum(shown)").scalar()
            ),
        }
    )


def _block_sizes(duration: int, resolution: int, gap: int, max_steps: int) -> list[int]:
    """Return the block size of each level in microseconds, from leaf to root.

    Each size is a multiple of the previous one, and the last covers the whole ``duration``.
    """
    max_entry_points = gap // resolution + 2
    fan_in = max(2, min(max_steps, MAX_SPANS // max_entry_points))
    sizes = [min(max_steps * gap, MAX_SPANS * resolution)]
    while sizes[-1] <= duration:
        sizes.append(sizes[-1] * fan_in)
    return sizes


def _block(size: int) -> Column:
    # Make the column non-nullable, or the join adds a null filter that prevents shuffle reuse
    # between the two passes.
    return F.expr(f"coalesce(first div {size}, 0) AS block")


def _resolve_passing_spans(
    blocks: DataFrame, sizes: Sequence[int], gap: int, max_steps: int
) -> DataFrame:
    """Return the ``first`` value of each span that passes the rate limit.

    A block's ``links`` map each span to the next one to pass, or to itself if there is none.
    """
    steps = f"sequence(1, least(size(firsts), {max_steps}))"
    if len(sizes) == 1:
        resolved_blocks = blocks.selectExpr("*", "0 AS entry")
    else:
        # Rows that passed earlier can only suppress timestamps within one gap of the block's start.
        max_entry = _lower_bound_sql(
            f"firsts[0] + {gap}L", "0", otherwise="size(firsts) - 1"
        )
        exit_index = f"aggregate({steps}, way_in, (at, step) -> links[at])"
        link = _lower_bound_sql(f"last + {gap}L", "at", otherwise="at")
        span = f"struct(firsts[way_in] AS first, lasts[{exit_index}] AS last)"
        parents = (
            blocks.selectExpr(
                f"inline(transform(sequence(0, {max_entry}), way_in -> {span}))"
            )
            .groupBy(_block(sizes[1]))
            .agg(
                *build_aggregates(spans="sort_array(collect_list(struct(first, last)))")
            )
            .selectExpr(
                "block", "inline(array((spans.first AS firsts, spans.last AS lasts)))"
            )
            .selectExpr("*", f"transform(lasts, (last, at) -> {link}) AS links")
        )
        entries = _resolve_passing_spans(parents, sizes[1:], gap, max_steps).select(
            "first", _block(sizes[0])
        )
        # There is at most one entry point per block.
        join_hint = (
            "broadcast" if sizes[-1] // sizes[0] <= MAX_SPANS else "shuffle_hash"
        )
        resolved_blocks = blocks.join(entries.hint(join_hint), "block").selectExpr(
            "*", "int(array_position(firsts, first)) - 1 AS entry"
        )
    current_index = "element_at(taken, -1)"
    next_index = _lower_bound_sql(
        f"lasts[{current_index}] + {gap}L", current_index, otherwise="NULL"
    )
    indices = f"""array_compact(aggregate({steps}, array(entry),
        (taken, step) -> if({current_index} IS NULL, taken, array_append(taken, {next_index}))))"""
    return resolved_blocks.selectExpr(
        f"explode(transform({indices}, at -> firsts[at])) AS first"
    )


def _leaf_block_links_sql(gap: int) -> str:
    """Return SQL for a leaf block's links, using one merge instead of a search per timestamp.

    The next allowed times (timestamp + gap) are encoded as even numbers and the timestamps as odd
    numbers, then both are sorted into one array.
    """
    merged = f"""sort_array(concat(
        transform(firsts, time -> 2 * (time + {gap}L)), transform(firsts, time -> 2 * time + 1)))"""
    indices = f"array_remove(transform({merged}, (time, place) -> if(time % 2 = 0, place, -1)), -1)"
    return f"transform({indices}, (place, at) -> if(place - at < size(firsts), place - at, at))"


def _lower_bound_sql(target_time: str, after_index: str, otherwise: str) -> str:
    """Return SQL for the index of the first span starting at or after ``target_time``.

    Runs a binary search past ``after_index`` and falls back to ``otherwise`` if there is no match.
    """
    probe_index = "place + shiftleft(1, bit)"
    return f"""aggregate(
        sequence(int(log2(size(firsts))), 0, -1),
        {after_index},
        (place, bit) -> if(get(firsts, {probe_index}) < {target_time}, {probe_index}, place),
        place -> if(place + 1 < size(firsts), place + 1, {otherwise}))"""
