"""Test streaming queries across micro-batches, restarts and mid-batch failures."""

import json
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from editpulse.functions.results import explode_ranked_entries, decode_results
from editpulse.jobs.history import HISTORY_TABLES
from editpulse.plans import catalog, load_equivalent_sql, history, ingest, live, serving
from editpulse.sources.inputs import SCHEMAS, stream_changes, stream_table
from editpulse.sources.topics import Folder
from editpulse.streaming.analytics import start_analytics
from editpulse.streaming.chain import serving_store, start_application
from editpulse.streaming.changes import read_page_states, start_page_states
from editpulse.streaming.ingest import PROGRESS_SCHEMA, REJECTED_SCHEMA
from editpulse.streaming.runner import QueryGroup, Runner
from editpulse.streaming.serving import (
    DELIVERY_SCHEMA,
    SKIPPED_SCHEMA,
    ServingStore,
    start_routing,
    start_serving,
    wall_clock,
    with_heartbeats,
)
from tests import plain_json
from tests.failures import despite_stops
from tests.helpers import (
    assert_same,
    at,
    make_change,
    append_input_file,
    make_line,
    make_message,
    make_record,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
)


def run_batches_with_failures(spark, base_dir, plan, table, *batches):
    """Run the plan with injected failures after appending each batch, and return the final result."""
    for rows in batches:
        append_input_file(base_dir / "data", table, rows)
        result_df = despite_stops(
            base_dir, lambda: plan(spark, f"{base_dir}/data", f"{base_dir}/work")
        )
    return result_df


def run_batches(spark, base_dir, plan, table, *batches):
    """Run the plan after appending each batch, and return the final result."""
    for rows in batches:
        append_input_file(base_dir / "data", table, rows)
        result_df = plan(spark, f"{base_dir}/data", f"{base_dir}/work")
    return result_df


@pytest.mark.parametrize(
    ("name", "table", "arrival_order"),
    [
        ("stream_edit_stats", "change_records", "record_time"),
        ("stream_top_wikis", "change_records", "record_time"),
        ("stream_bot_ratio", "change_records", "record_time"),
        ("stream_spike_alerts", "change_records", "record_time"),
        (
            "stream_live_feed",
            "change_records",
            "record_time partition_no record_offset",
        ),
        ("stream_late_quarantine", "change_records", "record_offset"),
        ("stream_dedup_changes", "wiki_changes", "event_time seq"),
        ("stream_page_state_upsert", "wiki_changes", ""),
        ("stream_new_page_followups", "wiki_changes", "event_time"),
        ("stream_sliding_site_rates", "wiki_changes", "event_time"),
        ("stream_site_silence", "wiki_changes", "event_time"),
        ("stream_editor_sessions", "wiki_changes", "event_time"),
        ("stream_latest_upsert", "result_records", ""),
        ("stream_stats_snapshots", "result_records", ""),
        ("stream_serving_fanout", "result_records", "message_id"),
        ("feed_to_history", "feed_lines", "received_at"),
    ],
)
def test_failures_and_restarts_do_not_change_results(
    side_by_side, awkward_dir, tmp_path_factory, name, table, arrival_order
):
    def check(spark, name, table, arrival_order):
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        base_dir = tmp_path_factory.mktemp(name)
        rows = read_table_rows(awkward_dir, table)
        rows.sort(key=lambda row: [row[column] for column in arrival_order.split()])
        append_input_file(
            base_dir / "data",
            "latest_cache",
            read_table_rows(awkward_dir, "latest_cache"),
        )
        first_split = len(rows) // 5
        second_split = len(rows) * 3 // 4
        batches = (
            rows[:first_split],
            rows[first_split:second_split],
            rows[second_split:],
        )
        result_df = run_batches_with_failures(
            spark, base_dir, catalog()[name], table, *batches
        )
        assert_same(result_df, run_sql(awkward_dir, load_equivalent_sql()[name]))

    side_by_side(check)


@pytest.mark.parametrize(
    ("name", "table", "arrival_order"),
    [
        ("stream_feed_to_dashboard", "feed_lines", "received_at"),
        ("stream_serving_timers", "result_records", "message_id"),
    ],
)
def test_multi_stage_jobs_recover_from_failure_at_every_sink(
    side_by_side, awkward_dir, tmp_path_factory, name, table, arrival_order
):
    def check(spark, name, table, arrival_order):
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        base_dir = tmp_path_factory.mktemp(name)
        for history_table in HISTORY_TABLES.values():
            append_input_file(
                base_dir / "data",
                history_table,
                read_table_rows(awkward_dir, history_table),
            )
        rows = sorted(
            read_table_rows(awkward_dir, table), key=lambda row: row[arrival_order]
        )
        run_batches(spark, base_dir, catalog()[name], table, rows[: len(rows) // 3])
        result_df = run_batches_with_failures(
            spark, base_dir, catalog()[name], table, rows[len(rows) // 3 :]
        )
        assert_same(result_df, run_sql(awkward_dir, load_equivalent_sql()[name]))

    side_by_side(check)


def test_accepts_out_of_order_backlog_but_drops_late_events_for_closed_windows(
    spark, tmp_path
):
    backlog = [
        make_record(1, 70),
        make_record(2, 0),
        make_record(3, 9999, "invalid, so it closes nothing"),
    ]
    next_batch = [make_record(4, 1), make_record(5, 61), make_record(6, 130)]
    stats_df = run_batches_with_failures(
        spark, tmp_path, live.stream_edit_stats, "change_records", backlog, next_batch
    )
    assert collect_sorted_tuples(stats_df, "window_start", "total_edits") == [
        (at(0), 1),
        (at(60), 2),
    ]


def test_fanout_output_matches_all_four_analyses(spark, awkward_dir, tmp_path):
    rows = sorted(
        read_table_rows(awkward_dir, "change_records"),
        key=lambda row: row["record_time"],
    )
    late_records = [
        make_record(n, 0, {"server_name": "hot"}, partition=9) for n in range(50)
    ]
    batches = rows[:2000], rows[2000:] + late_records
    published_df = run_batches_with_failures(
        spark, tmp_path, live.stream_analytics_fanout, "change_records", *batches
    )
    messages_df = published_df.selectExpr(
        "*", "0 AS message_id", "0 AS deployment_id", "available_at AS record_time"
    )
    decoded_by_plan = {
        "stream_edit_stats": decode_results(messages_df, "stats"),
        "stream_bot_ratio": decode_results(messages_df, "bot-ratio"),
        "stream_top_wikis": explode_ranked_entries(
            decode_results(messages_df, "top-wikis", "window_start")
        ),
        "stream_spike_alerts": decode_results(messages_df, "alerts", "window_start"),
    }
    for name, result_df in decoded_by_plan.items():
        expected = run_sql(awkward_dir, load_equivalent_sql()[name])
        assert_same(result_df.select(expected.column_names), expected)

    delays = {"stats": 70, "top-wikis": 70, "bot-ratio": 330, "alerts": 90}
    for (
        channel,
        key,
        window_start,
        available_at,
        edits,
        payload_json,
    ) in collect_sorted_tuples(published_df):
        payload = json.loads(payload_json)
        assert key == (payload["wiki"] if channel == "alerts" else channel)
        assert (available_at - window_start).total_seconds() == delays[channel]
        assert edits == get_edit_count(payload)


def test_results_rebuilt_from_archive_match_streaming_replay(
    spark, awkward_dir, tmp_path
):
    ingest.republish_changes(spark, awkward_dir, f"{tmp_path}/records")
    records_df = Folder(f"{tmp_path}/records").stream(spark, SCHEMAS["change_records"])
    sink = Folder(f"{tmp_path}/results")
    start_analytics(
        records_df, sink, Runner(f"{tmp_path}/checkpoint")
    ).await_termination()
    assert not list(tmp_path.glob("checkpoint/events/*"))
    rebuilt_df = serving.rebuilt_result_messages(spark, awkward_dir)
    assert len(set(collect_sorted_tuples(rebuilt_df, "channel"))) == 4
    assert_same(rebuilt_df, sink.read(spark, SCHEMAS["result_records"]))


def test_restart_publishes_pending_closed_windows_without_new_input(spark, tmp_path):
    append_input_file(
        tmp_path / "data", "change_records", [make_record(1, 0), make_record(2, 330)]
    )
    early_stop_session = spark.newSession()
    early_stop_session.conf.set(
        "spark.sql.streaming.noDataMicroBatches.enabled", "false"
    )
    for session, channels in (early_stop_session, []), (
        spark,
        ["bot-ratio", "stats", "top-wikis"],
    ):
        published_df = live.stream_analytics_fanout(
            session, f"{tmp_path}/data", f"{tmp_path}/work"
        )
        assert collect_sorted_tuples(published_df, "channel") == [
            (channel,) for channel in channels
        ]
        assert not list(tmp_path.glob("work/checkpoint/events/*"))


def get_edit_count(payload: dict | list) -> int:
    if isinstance(payload, list):
        return sum(entry["edits"] for entry in payload)
    return sum(
        payload.get(name, 0)
        for name in ("totalEdits", "botEdits", "humanEdits", "editCount")
    )


def test_analytics_queries_process_new_files_until_stopped(spark, tmp_path):
    append_input_file(tmp_path, "change_records", [make_record(1, 0)])
    sink = Folder(str(tmp_path / "results"))
    runner = Runner(str(tmp_path / "checkpoint"), every=timedelta(seconds=1))
    records_df = stream_table(spark, str(tmp_path), "change_records")
    expected = [("bot-ratio", 7), ("stats", 7), ("top-wikis", 7)]
    with start_analytics(records_df, sink, runner, deployment_id=7) as group:
        append_input_file(tmp_path, "change_records", [make_record(2, 330)])
        deadline = time.monotonic() + 180
        while (
            collect_sorted_tuples(
                sink.read(spark, "channel string, deployment_id bigint")
            )
            != expected
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)
    assert not any(query.isActive for query in group.queries)


def test_one_failing_query_stops_its_group(spark, tmp_path):
    append_input_file(tmp_path, "change_records", [make_record(1, 0)])
    records_df = stream_table(spark, str(tmp_path), "change_records")
    runner = Runner(str(tmp_path), every=timedelta(seconds=1))
    group = QueryGroup()
    group.add(
        (runner / "healthy").each_batch(records_df, lambda batch_df, batch_id: None)
    )
    group.add(
        (runner / "failing").each_batch(records_df, lambda batch_df, batch_id: 1 / 0)
    )
    with pytest.raises(StreamingQueryException):
        group.await_termination()
    assert not any(query.isActive for query in group.queries)


def test_ingest_quarantines_malformed_lines_and_keeps_running_count(spark, tmp_path):
    truncated_line = 'data: {"comment":"' + "x" * 300
    first_batch = [
        make_line(1, 0, "{}"),
        make_line(2, 1, truncated_line),
        make_line(3, 2, ": ping"),
    ]
    second_batch = [make_line(4, 3, "{}"), make_line(5, 4, '{"user":"ann"}')]
    records_df = run_batches_with_failures(
        spark,
        tmp_path,
        ingest.stream_feed_ingest,
        "feed_lines",
        first_batch,
        second_batch,
    )
    reports = Folder(str(tmp_path / "work"))
    assert collect_sorted_tuples(records_df, "line_id") == [(1,), (4,), (5,)]
    rejected_df = (reports / "rejected").read(spark, REJECTED_SCHEMA)
    assert collect_sorted_tuples(rejected_df, "line_id", "excerpt") == [
        (2, truncated_line[:200])
    ]
    progress_df = (reports / "progress").read(spark, PROGRESS_SCHEMA)
    assert collect_sorted_tuples(
        progress_df, "published_total", "latest.user_name"
    ) == [(1, None), (3, "ann")]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_routing_delivers_each_valid_message_once_with_defaults(
    spark, request, tmp_path, tables
):
    def fill_defaults(value, schema):
        if isinstance(schema, list):
            return [fill_defaults(entry, schema[0]) for entry in value]
        return {
            name: field_value if schema[name] == "text" else field_value or 0
            for name, field_value in value.items()
        }

    rows = read_table_rows(request.getfixturevalue(tables), "result_records")
    expected, skipped_ids = {}, []
    for row in rows:
        schema = plain_json.MESSAGE_SCHEMAS.get(row["channel"])
        value = plain_json.decode(row["record_value"], schema)
        if value is None:
            skipped_ids.append((row["message_id"],))
        else:
            payload = fill_defaults(value, schema)
            destination = f"/topic/{row['channel']}"
            delivery = (
                row["deployment_id"],
                destination,
                row["record_time"],
                payload,
                get_edit_count(payload),
            )
            expected[row["message_id"]] = delivery
    plan = serving.stream_result_routing
    delivered = collect_sorted_tuples(
        run_batches_with_failures(
            spark, tmp_path, plan, "result_records", rows[::2], rows[1::2]
        )
    )
    assert len(delivered) == len(expected)
    for message_id, *envelope, payload, edits in delivered:
        assert (*envelope, json.loads(payload), edits) == expected[message_id]
    store = ServingStore(str(tmp_path / "work"))
    assert collect_sorted_tuples(
        store.skipped.read(spark, SKIPPED_SCHEMA), "message_id"
    ) == sorted(skipped_ids)
    alerts_df = (store.delivered / "alerts").read(spark, DELIVERY_SCHEMA)
    assert set(collect_sorted_tuples(alerts_df, "destination")) == {("/topic/alerts",)}


@pytest.mark.parametrize("backlog", [0, 1])
def test_routing_skips_backlog_only_on_first_start(spark, tmp_path, backlog):
    (tmp_path / "result_records.parquet").mkdir()
    store = ServingStore(str(tmp_path / "store"))
    runner = Runner(str(tmp_path / "checkpoint"))
    for message_id in (1, 2, 3):
        if backlog or message_id > 1:
            append_input_file(
                tmp_path, "result_records", [make_message(message_id, 0, {})]
            )
        messages_df = stream_table(spark, str(tmp_path), "result_records")
        start_routing(messages_df, store, runner, new_only=True).awaitTermination()
    assert collect_sorted_tuples(
        store.delivered.read(spark, DELIVERY_SCHEMA), "message_id"
    ) == [(2,), (3,)]


def test_dedup_drops_original_that_arrives_after_its_duplicate(spark, tmp_path):
    first_batch = [make_change(3700, seq=1, change_id="a")]
    second_batch = [
        make_change(3500, seq=2, change_id="a"),
        make_change(2899, seq=3, change_id="a", title="Kept"),
    ]
    deduplicated_df = run_batches_with_failures(
        spark,
        tmp_path,
        live.stream_dedup_changes,
        "wiki_changes",
        first_batch,
        second_batch,
    )
    assert collect_sorted_tuples(deduplicated_df, "seq") == [(1,), (3,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/work/output"), "title"
    ) == [(None,), ("Kept",)]


def test_null_user_event_closes_sessions_without_starting_one(spark, tmp_path):
    changes = [
        make_change(0, seq=1),
        make_change(1800, seq=2),
        make_change(3630, user=None, seq=3),
    ]
    sessions_df = run_batches_with_failures(
        spark, tmp_path, live.stream_editor_sessions, "wiki_changes", changes
    )
    assert collect_sorted_tuples(sessions_df, "user_name", "edits") == [("ann", 2)]


def test_keep_alive_lines_close_windows_and_repeat_the_last_snapshot(spark, tmp_path):
    batches = [make_line(1, 0, "{}")], [make_line(2, 180, ": ping")]
    snapshots_df = run_batches_with_failures(
        spark, tmp_path, history.feed_to_history, "feed_lines", *batches
    )
    assert collect_sorted_tuples(snapshots_df) == [
        (at(120), at(0), 1, 1, 0.0),
        (at(180), at(0), 1, 1, 0.0),
    ]


def test_running_application_appends_to_both_history_tables_on_keep_alive_lines(
    spark, tmp_path
):
    append_input_file(tmp_path, "feed_lines", [make_line(1, 0, '{"bot":true}')])
    lines_df = stream_table(spark, str(tmp_path), "feed_lines")
    store = serving_store(str(tmp_path))
    with start_application(
        lines_df, str(tmp_path), every=timedelta(seconds=1)
    ) as group:
        append_input_file(tmp_path, "feed_lines", [make_line(2, 900, ": ping")])
        deadline = time.monotonic() + 300
        while [
            store.history(spark, name).read().count() for name in HISTORY_TABLES
        ] != [14, 2]:
            assert time.monotonic() < deadline and all(
                query.isActive for query in group.queries
            )
            time.sleep(1)
    ratios_df = store.history(spark, "bot-ratio").read()
    assert collect_sorted_tuples(ratios_df, "recorded_at", "bot_percentage") == [
        (at(600), 100),
        (at(900), 100),
    ]


def test_wall_clock_heartbeats_trigger_snapshots_without_new_messages(spark, tmp_path):
    sent_seconds = (datetime.now(timezone.utc) - at(180)).total_seconds()
    append_input_file(tmp_path, "result_records", [make_message(1, sent_seconds, {})])
    messages_df = with_heartbeats(
        stream_table(spark, str(tmp_path), "result_records"), wall_clock(spark)
    )
    store = ServingStore(f"{tmp_path}/store")
    runner = Runner(str(tmp_path), timedelta(seconds=1))
    with QueryGroup() as group:
        group.add(start_serving(messages_df, store, runner))
        deadline = time.monotonic() + 180
        while store.history(spark, "stats").read().count() < 3:
            assert time.monotonic() < deadline
            time.sleep(1)


def test_dedup_still_drops_duplicates_after_far_future_event(spark, tmp_path):
    batches = [
        [make_change(seconds, seq=seq, change_id=change_id)]
        for seq, (seconds, change_id) in enumerate(
            [(0, "a"), (3 * 86400, "b"), (60, "a")]
        )
    ]
    deduplicated_df = run_batches(
        spark, tmp_path, live.stream_dedup_changes, "wiki_changes", *batches
    )
    assert collect_sorted_tuples(deduplicated_df, "seq") == [(0,), (1,)]


def test_small_batch_writes_only_updated_pages_even_with_compaction(spark, tmp_path):
    batches = [range(5000), range(100), range(50, 150)]
    rows_written = []
    for batch_id, pages in enumerate(batches):
        changes = [
            make_change(batch_id, title=str(page), seq=5000 * batch_id + page)
            for page in pages
        ]
        append_input_file(tmp_path, "wiki_changes", changes)
        files_before = set(tmp_path.glob("pages/**/*.parquet"))
        events_df = stream_changes(spark, str(tmp_path))
        runner = Runner(f"{tmp_path}/checkpoint")
        start_page_states(
            events_df, f"{tmp_path}/pages", runner, max_folders=2
        ).awaitTermination()
        new_files = set(tmp_path.glob("pages/**/*.parquet")) - files_before
        rows_written.append(sum(pq.read_metadata(file).num_rows for file in new_files))
    assert rows_written == [5000, 100, 100 + 150]
    expected_edits = Counter(str(page) for pages in batches for page in pages)
    assert (
        dict(
            collect_sorted_tuples(
                read_page_states(spark, f"{tmp_path}/pages"), "title", "edits"
            )
        )
        == expected_edits
    )


def test_page_creations_in_arrival_order_are_emitted_or_quarantined_after_window_closes(
    spark, tmp_path
):
    first_batch = [
        make_change(0, seq=1, title="A", change_type="new"),
        make_change(7200, seq=2),
    ]
    late_batch = [
        make_change(60, seq=3, title="B", change_type="new"),
        make_change(7300, seq=4),
    ]
    followups_df = run_batches(
        spark,
        tmp_path,
        live.stream_new_page_followups,
        "wiki_changes",
        first_batch,
        late_batch,
    )
    assert collect_sorted_tuples(followups_df, "seq") == [(1,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/work/output-too-late"), "seq"
    ) == [(3,)]


def test_sliding_window_drops_only_events_arriving_after_it_closes(
    spark, data_dir, tmp_path
):
    rows = sorted(read_table_rows(data_dir, "wiki_changes"), key=lambda row: row["seq"])
    batches = rows[:4000], rows[4000:8000], rows[8000:]
    expected, max_event_time, dropped_count = Counter(), 0, 0
    for batch in batches:
        for row in batch:
            minute = row["event_time"].timestamp() // 60 * 60
            window_starts = [
                minute - 60 * n
                for n in range(5)
                if minute - 60 * n + 330 > max_event_time
            ]
            expected.update(window_starts)
            dropped_count += 5 - len(window_starts)
        max_event_time = max(
            max_event_time, *(row["event_time"].timestamp() for row in batch)
        )
    rates_df = run_batches_with_failures(
        spark, tmp_path, live.stream_sliding_site_rates, "wiki_changes", *batches
    )
    totals = collect_sorted_tuples(rates_df.groupBy("window_start").sum("edits"))
    assert dropped_count and [
        (start.timestamp(), edits) for start, edits in totals
    ] == sorted(
        (start, edits)
        for start, edits in expected.items()
        if start + 330 <= max_event_time
    )


@pytest.mark.parametrize("early", [0, 1])
@pytest.mark.parametrize(
    ("name", "wait"), [("stream_editor_sessions", 1830), ("stream_site_silence", 630)]
)
def test_inactivity_timeouts_have_microsecond_precision(
    side_by_side, tmp_path_factory, name, wait, early
):
    def check(spark, name, wait, early):
        changes = [
            make_change(0.0005, seq=1),
            make_change(wait + 0.0005 - early / 1e6, "de", "bob", seq=2),
        ]
        base_dir = tmp_path_factory.mktemp(name)
        assert (
            run_batches(
                spark, base_dir, catalog()[name], "wiki_changes", changes
            ).count()
            == 1 - early
        )

    side_by_side(check)
