"""Test the four analyses against hand-computed cases: window boundaries, ties and thresholds."""

import pytest

from editpulse.functions.times import MINUTE, SECOND
from editpulse.operators import lateness, metrics, spikes
from editpulse.rules import SpikeRule, Windowing
from tests.helpers import at, make_change, events, collect_sorted_tuples


@pytest.fixture(scope="module")
def sample(spark):
    return events(
        spark,
        [
            make_change(0, "en", "u1", 5000, 4800, bot=False),
            make_change(10, "en", "u1", 100, 400, bot=False),
            make_change(20, "de", None, bot=True),
            make_change(59.999999, None, "anonymous", 50),
            make_change(60, "de", "u2", 10000, 8500, bot=True),
            make_change(300, "en", "u3", 7, 7, bot=False),
        ],
    )


def test_edit_stats(sample):
    assert collect_sorted_tuples(metrics.edit_stats(sample)) == [
        (at(0), at(60), 4, 2, 137.5, 4.0),
        (at(60), at(120), 1, 1, 1500.0, 1.0),
        (at(300), at(360), 1, 1, 0.0, 1.0),
    ]


def test_edit_rate_is_per_minute_regardless_of_window_size(sample):
    stats = metrics.edit_stats(sample, Windowing(2 * MINUTE, SECOND))
    assert collect_sorted_tuples(stats, "total_edits", "edits_per_minute") == [
        (1, 0.5),
        (5, 2.5),
    ]


def test_top_sites_computes_shares_over_all_sites_and_breaks_ties_by_name(sample):
    top_sites = metrics.rank_top_sites(metrics.count_site_edits(sample), n=2)
    assert collect_sorted_tuples(top_sites)[:2] == [
        (at(0), 1, "en", 2, 50.0),
        (at(0), 2, "de", 1, 25.0),
    ]


def test_null_bot_flag_counts_as_human(sample):
    assert collect_sorted_tuples(metrics.bot_ratio(sample)) == [
        (at(0), 2, 3, 40.0),
        (at(300), 0, 1, 0.0),
    ]


def test_spike_thresholds_are_exclusive_and_baselines_skip_empty_windows(spark):
    counts_by_site = {
        "first": [30],
        "at warning": [10, 25],
        "at critical": [10, 40],
        "above critical": [10, 41],
        "after silence": [10, *[0] * 60, 30],
        "long": [100, 10, 10, 10, 10, 10, 26, 53],
        "en": [1, 1, 1, 2, 4],
    }
    changes = [
        make_change(60 * minute, site)
        for site, counts in counts_by_site.items()
        for minute, count in enumerate(counts)
        for _ in range(count)
    ]
    alerts = spikes.build_alerts(
        spikes.detect_spikes(metrics.count_site_edits(events(spark, changes)))
    )
    assert collect_sorted_tuples(
        alerts, "wiki", "edit_count", "severity", "baseline"
    ) == [
        ("above critical", 41, "CRITICAL", 10.0),
        ("after silence", 30, "WARNING", 10.0),
        ("at critical", 40, "WARNING", 10.0),
        ("en", 4, "WARNING", 1.25),
        ("long", 26, "WARNING", 10.0),
        ("long", 53, "CRITICAL", 13.2),
    ]
    assert collect_sorted_tuples(
        alerts.filter("wiki = 'en'"), "detected_at", "message"
    ) == [(at(330), "WARNING: en had 4 edits/min (baseline: 1.3) — 3.2x normal")]


def test_window_closes_exactly_at_end_plus_grace_period(spark):
    events_df = events(
        spark, [make_change(second) for second in (1, 65, 69.999999, 2, 70, 3, 900)]
    )
    replayed = lateness.replay_edit_stats(events_df)
    assert collect_sorted_tuples(
        replayed, "window_start", "closed_by_seq", "total_edits"
    ) == [
        (at(0), 5, 2),
        (at(60), 7, 3),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Windowing(0 * MINUTE, SECOND),
        lambda: Windowing(MINUTE, -SECOND),
        lambda: SpikeRule(warning=5),
        lambda: SpikeRule(baseline_windows=0),
    ],
)
def test_invalid_rules_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
