"""Test history, latest-value and audit queries on small tables against hand-computed results."""

import pytest

from editpulse.jobs.requests import handle_request
from editpulse.plans import audits, history, lateness, serving
from editpulse.streaming.serving import ServingStore
from tests.helpers import (
    at,
    make_change,
    make_df,
    append_input_file,
    make_message,
    with_sequence_numbers,
    collect_sorted_tuples,
)

# Snapshot n is recorded in minute n and counts n edits. Only the even ones have window bounds.
SNAPSHOTS = [
    {
        "snapshot_id": 100 - n,
        "deployment_id": 1,
        "recorded_at": at(60 * n),
        "window_start": None if n % 2 else at(0),
        "window_end": None if n % 2 else at(60),
        "total_edits": n,
        "bot_edits": n,
    }
    for n in range(1, 26)
]
MESSAGES = [
    make_message(
        1, 70, {"botEdits": 1, "humanEdits": 3, "botPercentage": 25}, "bot-ratio"
    ),
    make_message(2, 60, {"botEdits": 9}, "bot-ratio"),
    make_message(3, 80, "{", "bot-ratio"),
    make_message(4, 70, [{"wiki": "old", "edits": 1}], "top-wikis"),
    make_message(5, 70, [{"wiki": "en", "edits": 5}, {"wiki": "de"}], "top-wikis"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("served")
    append_input_file(input_dir, "stats_snapshots", SNAPSHOTS)
    append_input_file(input_dir, "ratio_snapshots", SNAPSHOTS)
    append_input_file(input_dir, "result_records", MESSAGES)
    return str(input_dir)


def test_history_returns_latest_20_snapshots(spark, tables):
    stats = collect_sorted_tuples(
        history.stats_history(spark, tables), "position_no", "total_edits"
    )
    assert stats == [(n - 5, n) for n in range(6, 26)]
    ratios = collect_sorted_tuples(
        history.bot_ratio_history(spark, tables), "position_no", "window_start"
    )
    assert ratios == [(n - 5, at(60 * n)) for n in range(6, 26)]
    assert collect_sorted_tuples(
        history.newest_stats_snapshot(spark, tables), "total_edits"
    ) == [(25,)]


def test_range_is_inclusive_and_fills_null_window_bounds(spark, tables):
    stats_df = history.stats_history_range(spark, tables, at(120), at(180))
    assert collect_sorted_tuples(
        stats_df, "position_no", "window_start", "window_end"
    ) == [
        (1, at(0), at(60)),
        (2, at(180), at(180)),
    ]
    ratios_df = history.bot_ratio_history_range(spark, tables, at(120.000001), at(240))
    assert collect_sorted_tuples(ratios_df, "position_no", "bot_edits") == [
        (1, 3),
        (2, 4),
    ]


def test_latest_valid_value_is_served_until_five_minute_ttl_expires(spark, tables):
    ratio_df = serving.latest_bot_ratio(spark, tables, at(369.999999))
    assert collect_sorted_tuples(
        ratio_df, "message_id", "bot_percentage", "expires_at"
    ) == [(1, 25.0, at(370))]
    top_wikis_df = serving.latest_top_wikis(spark, tables, at(70))
    assert collect_sorted_tuples(top_wikis_df, "rank_no", "wiki", "edits") == [
        (1, "en", 5),
        (2, "de", 0),
    ]
    for plan in (serving.latest_bot_ratio, serving.latest_top_wikis):
        assert plan(spark, tables, at(370)).isEmpty()


def test_range_request_prunes_hourly_partitions_and_is_read_only(spark, tmp_path):
    store = ServingStore(str(tmp_path))
    hourly_snapshots = [
        {**row, "recorded_at": at(3600 * row["total_edits"])} for row in SNAPSHOTS
    ]
    store.seed_history(make_df(spark, "stats_snapshots", hourly_snapshots), "stats")
    files_before = sorted(tmp_path.rglob("*"))
    range_df = handle_request(
        spark, store, "stats", "range", start=at(7200), end=at(10800)
    )
    assert collect_sorted_tuples(range_df, "position_no", "total_edits") == [
        (1, 2),
        (2, 3),
    ]
    assert len(range_df.inputFiles()) == 2
    as_of_df = handle_request(spark, store, "stats", "last-20", as_of=at(7200))
    assert collect_sorted_tuples(as_of_df, "position_no", "total_edits") == [
        (1, 1),
        (2, 2),
    ]
    assert handle_request(spark, store, "top-wikis", "latest").isEmpty()
    assert sorted(tmp_path.rglob("*")) == files_before
    with pytest.raises(ValueError, match="does not answer"):
        handle_request(spark, store, "top-wikis", "last-20")


def test_reconciliation_tolerates_bigint_overflow(spark, tmp_path):
    max_bigint = 2**63 - 1
    messages = [
        make_message(n, 0, {"totalEdits": max_bigint, "windowStart": 60000 * n})
        for n in range(5)
    ]
    messages.append(
        make_message(5, 0, {"botEdits": max_bigint, "humanEdits": 1}, "bot-ratio")
    )
    append_input_file(tmp_path, "result_records", messages)
    reconciliation_df = audits.result_reconciliation(spark, str(tmp_path))
    assert collect_sorted_tuples(
        reconciliation_df, "stats_edits", "ratio_edits", "verdict"
    ) == [(None, None, "incomplete")]


def test_progress_counts_events_rather_than_sequence_numbers(spark, tmp_path):
    append_input_file(
        tmp_path,
        "wiki_changes",
        [make_change(-n, seq=3 * n) for n in range(2500, 0, -1)],
    )
    progress_df = audits.ingest_progress(spark, str(tmp_path))
    assert collect_sorted_tuples(progress_df, "published", "seq") == [
        (1000, 3000),
        (2000, 6000),
    ]


def test_each_analysis_drops_late_events_by_its_own_grace_period_and_stream_time(
    spark, tmp_path
):
    changes = [
        make_change(70),
        make_change(1),
        make_change(90),
        make_change(2, partition_no=1),
        make_change(3),
    ]
    append_input_file(tmp_path, "wiki_changes", with_sequence_numbers(changes))
    late_df = lateness.late_changes(spark, str(tmp_path))
    assert collect_sorted_tuples(
        late_df.filter("analysis <> 'top-wikis'"), "seq", "analysis", "stream_time"
    ) == [
        (2, "stats", at(70)),
        (4, "stats", at(90)),
        (5, "alerts", at(90)),
        (5, "stats", at(90)),
    ]


def test_missed_edit_audit_detects_length_mismatches_and_ignores_duplicates(
    spark, tmp_path
):
    edits = [
        make_change(0, new=10, title="A", change_type="new"),
        make_change(1, new=20, old=10, title="A", change_id="sent twice"),
        make_change(2, new=20, old=10, title="A", change_id="sent twice"),
        make_change(3, new=-(2**31), old=25, title="A"),
        make_change(3600, old=2**31 - 1, title="A"),
        make_change(3601, old=1, title="A"),
    ]
    append_input_file(tmp_path, "wiki_changes", with_sequence_numbers(edits))
    assert collect_sorted_tuples(audits.missed_edit_audit(spark, str(tmp_path))) == [
        ("en", at(0), 2, 1, 1, 5),
        ("en", at(3600), 1, 1, 1, 2**32 - 1),
    ]
