"""Test that every plan expressible in SQL returns the same rows as its equivalent DuckDB query."""

import pytest

from editpulse.plans import catalog, load_equivalent_sql
from editpulse.session import default_settings
from tests.helpers import NO_BROADCASTS, assert_same, run_sql

PLANS = catalog()
SQL_STATEMENTS = load_equivalent_sql()


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_plan_matches_equivalent_sql(side_by_side, data_dir, awkward_dir, tables, name):
    def check(spark, tables, name):
        input_dir = data_dir if tables == "data_dir" else awkward_dir
        expected = run_sql(input_dir, SQL_STATEMENTS[name])
        assert expected.num_rows > 0
        assert_same(PLANS[name](spark, input_dir), expected)

    side_by_side(check)


@pytest.mark.parametrize(
    "name",
    [
        "edit_wars",
        "grace_backtest",
        "live_feed",
        "spike_alerts_replay",
        "spike_attribution",
        "stats_correction_merge",
        "stream_dedup_changes",
        "stream_late_quarantine",
        "stream_new_page_followups",
        "top_pages",
    ],
)
def test_salted_joins_match_broadcast_joins(side_by_side, awkward_dir, name):
    def check(spark, name):
        with default_settings(spark, NO_BROADCASTS):
            assert_same(
                PLANS[name](spark, awkward_dir),
                run_sql(awkward_dir, SQL_STATEMENTS[name]),
            )

    side_by_side(check)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_runs_on_empty_tables(side_by_side, empty_dir, name):
    def check(spark, name):
        fixed_row_counts = {"grace_backtest": 10, "spike_threshold_backtest": 15}
        assert len(PLANS[name](spark, empty_dir).collect()) == fixed_row_counts.get(
            name, 0
        )

    side_by_side(check)
