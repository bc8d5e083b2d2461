"""Sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from editpulse.operators import sketches
from editpulse.plans import activity
from editpulse.sources.inputs import read_changes
from tests.helpers import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def archive(request, spark, data_root, awkward_dir):
    input_dir = (
        awkward_dir if request.param == "awkward" else str(data_root / request.param)
    )
    columns = ["site", "title", "editor", "is_bot", "edit_size"]
    hour_expr = "date_trunc('hour', event_time) AS hour"
    return input_dir, collect_dicts(
        read_changes(spark, input_dir).selectExpr(*columns, hour_expr)
    )


def test_unique_users_at_every_grouping_level(spark, archive):
    input_dir, rows = archive
    editors = defaultdict(list)
    for row in rows:
        for site in (row["site"], None):
            for hour in (row["hour"], None):
                editors[site, hour].append(row["editor"])
    estimates = collect_sorted_tuples(activity.approx_unique_users(spark, input_dir))
    assert len(estimates) == len(editors)
    for site, hour, edits, approx_users in estimates:
        assert edits == len(editors[site, hour])
        assert (
            1
            <= approx_users
            == pytest.approx(len(set(editors[site, hour])), rel=0.05, abs=2)
        )


def test_edit_size_quantiles(spark, archive):
    input_dir, rows = archive
    sizes_by_group = defaultdict(list)
    for row in rows:
        sizes_by_group[row["hour"], row["is_bot"]].append(row["edit_size"])
    estimates = collect_sorted_tuples(
        activity.approx_edit_size_quantiles(spark, input_dir)
    )
    assert len(estimates) == len(sizes_by_group)
    for hour, is_bot, edits, *quantiles in estimates:
        sizes = sorted(sizes_by_group[hour, is_bot])
        assert edits == len(sizes) and quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            assert size in sizes
            assert bisect_left(sizes, size) <= (probability + 0.005) * edits + 1
            assert bisect_right(sizes, size) >= (probability - 0.005) * edits - 1


def assert_hot_pages(result_df, exact_counts: Counter):
    total = exact_counts.total()
    estimates = {
        (site, title): (edits, titled_edits)
        for site, title, edits, titled_edits in collect_sorted_tuples(result_df)
    }
    assert estimates.keys() >= {
        page for page, count in exact_counts.items() if count >= 0.0005 * total
    }
    for page, (edits, titled_edits) in estimates.items():
        assert titled_edits == total
        assert exact_counts[page] >= 0.0004 * total
        assert abs(edits - exact_counts[page]) <= 0.0001 * total


def test_hot_pages(spark, archive):
    input_dir, rows = archive
    exact_counts = Counter(
        (row["site"], row["title"]) for row in rows if row["title"] is not None
    )
    assert_hot_pages(activity.approx_hot_pages(spark, input_dir), exact_counts)


def test_hot_pages_when_cardinality_far_exceeds_sketch_capacity(spark):
    df = spark.range(0, 600_000, 1, 4).selectExpr(
        "'en' AS site", "string(if(id % 10 = 0, -floor(sqrt(id / 10)), id)) AS title"
    )
    exact_counts = Counter(
        ("en", str(-int((n // 10) ** 0.5) if n % 10 == 0 else n))
        for n in range(600_000)
    )
    assert_hot_pages(sketches.hot_pages(df), exact_counts)
