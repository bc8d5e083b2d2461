"""Test running aggregates and throttling against sequential reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from editpulse.functions.times import MICROSECOND
from editpulse.operators.ordered import (
    BlockOrdering,
    build_balanced_ordering,
    ordering_by_block,
    previous_row,
    running_count,
    running_max,
    with_running_aggregates,
)
from editpulse.operators.throttle import throttle
from tests.helpers import at, make_change, events, collect_sorted_tuples


def make_skewed_df(spark, count):
    """Return skewed rows and their DataFrame: a third share one key and half tie on the first sort column."""
    rng = random.Random(0)
    rows = [
        {
            "key": rng.choice([None, str(rng.randrange(500)), str(rng.randrange(500))]),
            "major": rng.choice([7, rng.randrange(-1000, 1000)]),
            "minor": minor,
            "value": rng.choice([None, rng.randrange(10**6)]),
        }
        for minor in [-(2**63), 2**63 - 1, *range(count)]
    ]
    return rows, spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize("cut", ["whole", "fixed", "balanced"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_reference(spark, cut, keys):
    rows, df = make_skewed_df(spark, 8000)
    order_by = ["major", "minor"]
    ordering = {
        "whole": lambda: BlockOrdering(keys, order_by),
        "fixed": lambda: ordering_by_block(keys, order_by, F.shiftright("major", 3)),
        "balanced": lambda: build_balanced_ordering(df, keys, order_by),
    }[cut]()
    aggregated = with_running_aggregates(
        df,
        ordering,
        number=running_count(),
        greatest=running_max("value"),
        before=previous_row("value"),
        rare=previous_row("minor", where=F.expr("value % 97 = 0")),
    )

    expected = []
    state_by_key = defaultdict(lambda: (0, None, None, None))
    for row in sorted(rows, key=lambda row: (row["major"], row["minor"])):
        key, value = tuple(row[name] for name in keys), row["value"]
        row_count, max_value, prev_value, prev_match = state_by_key[key]
        max_value = max((v for v in (max_value, value) if v is not None), default=None)
        expected.append(
            (row["minor"], row_count + 1, max_value, prev_value, prev_match)
        )
        matches_filter = value is not None and value % 97 == 0
        state_by_key[key] = (
            row_count + 1,
            max_value,
            value,
            row["minor"] if matches_filter else prev_match,
        )
    actual = aggregated.selectExpr(
        "minor", "number", "greatest", "before.value", "rare.minor AS rare"
    )
    assert collect_sorted_tuples(actual) == sorted(expected)


def reference_throttle(times, min_gap):
    emitted = []
    for time, seq in sorted((time, seq) for seq, time in enumerate(times, 1)):
        if not emitted or time - emitted[-1][0] >= min_gap:
            emitted.append((time, seq))
    return sorted((seq,) for _, seq in emitted)


def test_throttle_measures_gap_from_last_emitted_row(spark):
    events_df = events(
        spark, [make_change(ms / 1000) for ms in (0, 150, 200, 390, 410, 600, 610)]
    )
    assert collect_sorted_tuples(throttle(events_df, "event_time", ["seq"]), "seq") == [
        (1,),
        (3,),
        (5,),
        (7,),
    ]
    resumed = throttle(events_df, "event_time", ["seq"], last_passed=at(-0.05))
    assert collect_sorted_tuples(resumed, "seq") == [(2,), (4,), (6,)]


@pytest.mark.parametrize(
    ("gap_micros", "step_micros", "max_steps"),
    [
        (200_000, 1000, 500),
        (200_000, 1, 500),
        (200_000, 50_000, 7),
        (2_500_001, 1000, 20),
    ],
)
def test_throttle_matches_reference_on_continuous_feed(
    spark, gap_micros, step_micros, max_steps
):
    rng = random.Random(gap_micros)
    times = [
        rng.randrange(-150_000_000, 150_000_000, step_micros) for _ in range(20_000)
    ]
    times += [10**10, 10**10 + step_micros, -(10**11)]
    events_df = events(spark, [make_change(time / 10**6) for time in times])
    throttled = throttle(
        events_df, "event_time", ["seq"], gap_micros * MICROSECOND, max_steps=max_steps
    )
    assert collect_sorted_tuples(throttled, "seq") == reference_throttle(
        times, gap_micros
    )


def test_throttle_rejects_zero_gap(spark):
    with pytest.raises(ValueError, match="gap"):
        throttle(events(spark, []), "event_time", ["seq"], timedelta(0))
