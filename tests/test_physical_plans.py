"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from editpulse.plans import catalog


@pytest.fixture
def explained(spark, data_dir, capsys):
    def explain(name: str) -> str:
        catalog()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("bot_ratio", "event_time bot"),
        ("top_wikis", "event_time server_name"),
        ("spike_alerts", "event_time server_name"),
        ("edit_stats", "event_time user_name page_length new_len old_len"),
        ("late_changes", "seq event_time partition_no"),
        ("feed_outages", "event_time"),
    ],
)
def test_plan_prunes_columns_and_avoids_python_udfs_and_cross_joins(
    explained, name, columns
):
    plan = explained(name)
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert set(re.findall(r"(\w+):", schemas)) == set(columns.split())
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)


def test_latest_stats_pushes_down_channel_and_time_filters(explained):
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", explained("latest_stats"))
    assert "EqualTo(channel,stats)" in pushed_filters
    assert (
        "GreaterThan(record_time" in pushed_filters
        and "LessThanOrEqual(record_time" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["alert_log", "top_wikis_history", "feed_connection_audit"]
)
def test_json_is_parsed_once(explained, name):
    assert explained(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["stats_history", "newest_stats_snapshot", "top_editors"]
)
def test_window_group_limit_is_applied_before_shuffle(explained, name):
    assert re.search(r"row_number\(\), \d+, Partial", explained(name))
