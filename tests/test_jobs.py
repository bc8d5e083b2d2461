"""Test the jobs that maintain stored tables: their output, crash recovery and idempotency."""

import json

import pyarrow.parquet as pq
import pytest

from editpulse.functions.results import decode_results
from editpulse.functions.times import MINUTE
from editpulse.jobs import archive, history
from editpulse.jobs.archive import Archive
from editpulse.jobs.corrections import CorrectableStats
from editpulse.operators.history import sample_and_hold
from editpulse.plans import ingest
from editpulse.session import default_settings
from editpulse.sources.captures import read_captures, write_captures
from tests import plain_json
from tests.failures import despite_stops
from tests.helpers import (
    assert_same,
    at,
    make_change,
    events,
    make_df,
    make_line,
    make_message,
    with_sequence_numbers,
    make_record,
    read_table_rows,
    collect_sorted_tuples,
)

DAY = 86400


def make_snapshots(spark, table_name, rows):
    rows = [{"deployment_id": 1, **row} for row in rows]
    return make_df(spark, table_name, with_sequence_numbers(rows, "snapshot_id"))


def to_wire_format(event: dict) -> dict:
    length = event["length"] or {}
    return {
        **event,
        "bot": bool(event["bot"]),
        "timestamp": event["timestamp"] or 0,
        "lengthNew": length.get("new") or 0,
        "lengthOld": length.get("old") or 0,
    }


def get_site(event: dict) -> str:
    return "unknown" if event["server_name"] is None else event["server_name"]


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_ingest_publishes_each_event_in_wire_format(spark, folder):
    expected = {}
    for row in read_table_rows(folder, "feed_lines"):
        if event := plain_json.decode(
            plain_json.payload(row["line_text"]), plain_json.EVENT
        ):
            payload = to_wire_format(event)
            extracted_fields = [
                payload[name] for name in ("id", "bot", "lengthNew", "lengthOld")
            ]
            expected[row["line_id"]] = [
                row["received_at"],
                get_site(payload),
                payload,
                *extracted_fields,
            ]
    published = collect_sorted_tuples(ingest.stream_feed_ingest(spark, folder))
    assert len(published) == len(expected)
    for line_id, time, key, value, *extracted_fields in published:
        assert [time, key, json.loads(value), *extracted_fields] == expected[line_id]


def test_archive_stores_each_valid_record_once(spark, folder):
    expected = {}
    for row in read_table_rows(folder, "change_records"):
        if event := plain_json.decode(row["record_value"], plain_json.EVENT):
            payload = to_wire_format(event)
            field_names = "id type wiki title user bot server_name timestamp lengthNew lengthOld".split()
            edit_size = abs(payload["lengthNew"] - payload["lengthOld"])
            values = [
                *(payload[name] for name in field_names),
                edit_size,
                payload["comment"],
                payload["meta"],
            ]
            expected[row["partition_no"], row["record_offset"]] = [
                row["record_time"],
                *values,
            ]
    archived = collect_sorted_tuples(ingest.archive_change_records(spark, folder))
    assert len(archived) == len(expected)
    for partition, offset, *values, meta in archived:
        assert [*values, meta and json.loads(meta)] == expected[partition, offset]


def test_republished_events_match_archived_events(spark, folder):
    archived = {row["seq"]: row for row in read_table_rows(folder, "wiki_changes")}
    records = collect_sorted_tuples(ingest.republish_changes(spark, folder))
    assert len(records) == len(archived)
    for seq, time, key, value, *lengths in records:
        row = archived[seq]
        length = row["page_length"]
        payload = to_wire_format(
            {
                **{name: row[name] for name in ("wiki", "title", "bot", "server_name")},
                "id": row["change_id"],
                "type": row["change_type"],
                "user": row["user_name"],
                "timestamp": row["change_epoch"],
                "length": length
                and {"new": length["new_len"], "old": length["old_len"]},
                "comment": row["edit_comment"],
                "meta": plain_json.decode(row["meta"], "object"),
            }
        )
        assert (time, key, json.loads(value)) == (
            row["event_time"],
            get_site(payload),
            payload,
        )
        assert lengths == [payload["lengthNew"], payload["lengthOld"]]


def test_archive_rerun_adds_only_new_records(spark, tmp_path):
    first_batch = [
        make_record(1, 0),
        make_record(1, 0),
        make_record(2, 1, "{"),
        make_record(1, 4000, partition=1),
    ]
    for batch in (
        first_batch,
        [*first_batch, make_record(3, 2), make_record(4, 3, "[]")],
    ):
        records = make_df(spark, "change_records", batch)
        store = despite_stops(
            tmp_path, lambda: Archive(spark, str(tmp_path)).add_records(records)
        )
    assert collect_sorted_tuples(store.events(), "partition_no", "record_offset") == [
        (0, 1),
        (0, 3),
        (1, 1),
    ]
    rejected = store.rejected()
    assert collect_sorted_tuples(rejected, "raw_text", "fault") == [
        ("[]", "mistyped"),
        ("{", "malformed"),
    ]


def test_compaction_sorts_each_day_into_few_files_and_preserves_events(spark, tmp_path):
    seconds = [n * 7919 % 500 for n in range(300)] + [250] * 200 + [DAY, 3 * DAY]
    changes = make_df(
        spark,
        "wiki_changes",
        with_sequence_numbers(make_change(s, meta=f"{s}") for s in seconds),
    )
    for batch_id in range(3):
        Archive(spark, str(tmp_path)).add_changes(
            changes.filter(f"seq % 3 = {batch_id}"), batch_id
        )
    store = despite_stops(tmp_path, lambda: Archive(spark, str(tmp_path)).compact(100))
    assert_same(store.events().select(changes.columns), changes)

    files = sorted(tmp_path.rglob("*.parquet"))
    assert 3 < len(files) <= 3 + len(seconds) / 100
    times_per_file = sorted(
        pq.read_table(file)["event_time"].to_pylist() for file in files
    )
    assert sum(times_per_file, []) == sorted(map(at, seconds))
    store.compact(100)
    assert sorted(tmp_path.rglob("*.parquet")) == files

    store.add_changes(
        make_df(spark, "wiki_changes", [make_change(DAY + 1, seq=0)]), 3
    ).compact(100)
    assert len(set(tmp_path.rglob("*.parquet")) ^ set(files)) == 2


def test_compaction_range_partitions_large_day_without_small_files(spark, tmp_path):
    changes = spark.range(210_000).selectExpr(
        "id AS seq",
        "timestamp_seconds(id % 2) AS event_time",
        "repeat('x', 400) AS meta",
    )
    with default_settings(spark, {"spark.editpulse.sortBytes": str(32 << 20)}):
        store = Archive(spark, str(tmp_path)).add_changes(changes).compact()
    seqs_per_file = sorted(
        pq.read_table(file)["seq"].to_pylist() for file in tmp_path.rglob("*.parquet")
    )
    assert (
        store.events().select("file_name").distinct().count() == len(seqs_per_file) == 3
    )
    assert max(map(len, seqs_per_file)) < 100_000
    seqs_per_file.sort(key=lambda seqs: seqs[0] % 2)
    assert sum(seqs_per_file, []) == [*range(0, 210_000, 2), *range(1, 210_000, 2)]


def test_compaction_plan_returns_all_events_in_one_file_per_day(spark, awkward_dir):
    rows = read_table_rows(awkward_dir, "wiki_changes")
    compacted = collect_sorted_tuples(ingest.archive_compaction(spark, awkward_dir))
    columns = ("seq", "event_time", "server_name", "title", "user_name", "bot")
    page_lengths = [
        (row["page_length"] or dict.fromkeys("ab")).values() for row in rows
    ]
    expected = [
        (*map(row.get, columns), *lengths) for row, lengths in zip(rows, page_lengths)
    ]
    assert [row[:-1] for row in compacted] == sorted(expected)
    assert len({row[-1] for row in compacted}) == len(
        {row["event_time"].date() for row in rows}
    )


def test_quarantine_is_idempotent(spark, tmp_path):
    lines = make_df(
        spark,
        "feed_lines",
        [make_line(1, 0, "{"), make_line(2, 0, "{"), make_line(3, 0, "{}")],
    )
    quarantine = despite_stops(
        tmp_path, lambda: archive.quarantine_lines(lines, str(tmp_path))
    )
    assert collect_sorted_tuples(quarantine.read(), "line_id") == [(1,), (2,)]


def test_captures_split_on_line_breaks_and_require_valid_timestamps(spark, tmp_path):
    texts = [
        'data: {"timestamp":61}\r{"timestamp":253402300799}\n{}\r\n: ping',
        '{"timestamp":-1}',
        '{"timestamp":253402300800}',
        '{"user":\n"ann"}',
        None,
    ]
    lines = make_df(
        spark, "feed_lines", [make_line(n, 0, text) for n, text in enumerate(texts)]
    )
    write_captures(lines, f"{tmp_path}/captures")
    captures = read_captures(spark, f"{tmp_path}/captures")
    store = despite_stops(
        tmp_path, lambda: Archive(spark, str(tmp_path)).add_captures(captures)
    )
    seconds = store.events().selectExpr("unix_seconds(event_time)")
    assert collect_sorted_tuples(seconds) == [(0,), (61,), (253402300799,)]
    assert collect_sorted_tuples(store.rejected(), "fault") == [
        ("malformed",),
        ("undated",),
        ("undated",),
    ]
    assert (
        len(
            set(
                collect_sorted_tuples(
                    store.add_captures(captures, batch_id=1).events(), "seq"
                )
            )
        )
        == 6
    )


def test_snapshots_forward_fill_latest_result_and_skip_superseded_results(spark):
    messages = [
        make_message(n, second, {}) for n, second in enumerate([70, 130, 170, 300], 1)
    ]
    results = decode_results(make_df(spark, "result_records", messages), "stats")
    assert collect_sorted_tuples(
        sample_and_hold(results, MINUTE, at(360)), "recorded_at", "message_id"
    ) == [
        (at(120), 1),
        (at(180), 3),
        (at(240), 3),
        (at(300), 4),
        (at(360), 4),
    ]


def test_record_snapshots_preserves_existing_rows_and_assigns_unique_ids(
    spark, tmp_path
):
    existing_rows = [
        {"recorded_at": at(300), "bot_edits": 99},
        {"recorded_at": at(-DAY), "bot_edits": 98},
    ]
    history.get_history_table(spark, str(tmp_path), "bot-ratio").create(
        make_snapshots(spark, "ratio_snapshots", existing_rows)
    )
    messages = make_df(
        spark, "result_records", [make_message(1, -9999, {"botEdits": 5}, "bot-ratio")]
    )

    def record_snapshots():
        table = history.get_history_table(spark, str(tmp_path), "bot-ratio")
        return table, history.record_snapshots(
            messages, table, "bot-ratio", at(0), at(600)
        )

    table, added_by_rerun = despite_stops(tmp_path, record_snapshots)
    assert added_by_rerun.count() == 0
    assert collect_sorted_tuples(table.read(), "recorded_at", "bot_edits") == [
        (at(-DAY), 98),
        (at(0), 5),
        (at(300), 99),
        (at(600), 5),
    ]
    assert collect_sorted_tuples(table.read(), "snapshot_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize(
    "run", [lambda _, job: job(), despite_stops], ids=["straight", "stopped"]
)
def test_retention_purges_only_rows_older_than_one_day(spark, tmp_path, run):
    ages = [3 * DAY, DAY + 0.000001, DAY, 0, -DAY]
    original_snapshots = {}
    for channel, table_name in history.HISTORY_TABLES.items():
        rows = [
            {"recorded_at": at(600 - age), "total_edits": 7, "bot_edits": 7}
            for age in ages
        ]
        original_snapshots[channel] = make_snapshots(spark, table_name, rows)
        history.get_history_table(spark, str(tmp_path), channel).create(
            original_snapshots[channel]
        )
    purged_tables = run(
        tmp_path, lambda: history.apply_history_retention(spark, str(tmp_path), at(600))
    )
    for channel, table in purged_tables.items():
        assert (
            collect_sorted_tuples(table.read())
            == collect_sorted_tuples(original_snapshots[channel])[2:]
        )
        files = (tmp_path / channel).rglob("*.parquet")
        ids_on_disk = [
            n for file in files for n in pq.read_table(file)["snapshot_id"].to_pylist()
        ]
        assert sorted(ids_on_disk) == [3, 4, 5]


def test_history_compaction_upserts_hours_and_preserves_totals_after_retention(
    spark, tmp_path
):
    def compact(*minute_counts):
        rows = [
            {"recorded_at": at(60 * minute), "total_edits": edits}
            for minute, edits in minute_counts
        ]
        hourly = history.compact_history(
            make_snapshots(spark, "stats_snapshots", rows), str(tmp_path)
        )
        return collect_sorted_tuples(
            hourly.read(), "hour_start", "minutes_covered", "total_edits"
        )

    assert compact((0, 1), (1, 2), (60, 4)) == [(at(0), 2, 3), (at(3600), 1, 4)]
    assert compact((1, 2), (60, 8)) == [(at(0), 2, 3), (at(3600), 1, 8)]
    compact(*((minute, 1) for minute in range(40)))
    assert compact(*((minute, 1) for minute in range(40, 60)))[0] == (at(0), 60, 60)


def test_late_event_merge_is_idempotent_and_counts_distinct_users(spark, tmp_path):
    def open_stats():
        return CorrectableStats(spark, str(tmp_path))

    edits = [(0, "ann"), (7200, "ann"), (1, "ann"), (61, "bob"), (2, "bob")]
    events_df = events(
        spark, [make_change(second, user=user, new=second) for second, user in edits]
    )
    despite_stops(tmp_path, lambda: open_stats().load(events_df.filter("seq <= 2")))
    for late_filter in ("seq IN (3, 4)", "seq >= 3"):
        despite_stops(
            tmp_path, lambda: open_stats().merge(events_df.filter(late_filter))
        )
    assert collect_sorted_tuples(open_stats().stats.read()) == [
        (at(0), 3, 2, 1.0, 2, "updated"),
        (at(60), 1, 1, 61.0, 1, "inserted"),
        (at(7200), 1, 1, 7200.0, 0, "unchanged"),
    ]
