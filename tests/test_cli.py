"""Test the CLI commands end to end, chained as documented in the README."""

import json
import re
import shutil

import pytest

from editpulse import cli
from editpulse.plans import catalog
from editpulse.sources.tables import Table
from editpulse.streaming.serving import ServingStore
from tests.helpers import (
    at,
    make_df,
    append_input_file,
    make_line,
    make_message,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_list_prints_every_plan_with_description(run, capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_commands_have_valid_arguments(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text()
    commands = re.findall(r"^python -m editpulse ([^#\n]+)", readme, re.MULTILINE)
    assert len(commands) > 10
    for command in commands:
        cli.build_parser().parse_args(command.split())


def test_plan_accepts_only_supported_options(spark, run, data_dir, tmp_path):
    run(
        f"run latest_stats {data_dir} --as-of 2025-04-13T14:10:00+02:00 --output ~/latest"
    )
    expiries = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/latest"), "expires_at"
    )
    assert expiries and all(at(600) < expiry <= at(900) for (expiry,) in expiries)
    with pytest.raises(SystemExit, match="--as-of"):
        run(f"run edit_stats {data_dir} --as-of 2025-04-13")


def test_pipeline_runs_end_to_end(spark, run, tmp_path):
    event = "data: " + json.dumps({"server_name": "en", "user": "ann"})
    seconds = [0, 60, 60.1, 61, 330]
    append_input_file(
        tmp_path,
        "feed_lines",
        [make_line(n, second, event) for n, second in enumerate(seconds)],
    )
    run("ingest ~/feed_lines.parquet ~/records ~/reports --checkpoint ~/state/ingest")
    run("analyze ~/records ~/results --checkpoint ~/state/analyze --deployment 7")
    run("serve ~/results ~/store --checkpoint ~/state/serve")
    store = ServingStore(f"{tmp_path}/store")
    assert collect_sorted_tuples(
        store.summary(spark), "deployment_id", "channel", "delivered", "snapshots"
    ) == [
        (7, "alerts", 1, 0),
        (7, "bot-ratio", 1, 0),
        (7, "stats", 2, 4),
        (7, "top-wikis", 2, 0),
    ]

    run("feed ~/records ~/feed --checkpoint ~/state/feed")
    feed = spark.read.parquet(f"{tmp_path}/feed")
    assert collect_sorted_tuples(feed, "record_offset") == [(0,), (1,), (3,), (4,)]
    for checkpoint in ("first", "second"):
        run(f"archive ~/records ~/archive --checkpoint ~/state/{checkpoint}")
    run("compact-archive ~/archive")
    run("run edit_stats ~/archive --output ~/stats")
    stats = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/stats"), "window_start", "total_edits"
    )
    assert stats == [(at(0), 1), (at(60), 3), (at(300), 1)]

    run("run stats_history ~/store --output ~/history")
    run("request ~/store stats last-20 --deployment 7 --output ~/answer")
    for output in ("history", "answer"):
        served = collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/{output}"), "position_no", "total_edits"
        )
        assert served == [(1, 1), (2, 3), (3, 3), (4, 3)]

    run("compact ~/store/history ~/hourly")
    run("sweep ~/store/history --as-of 2025-04-14T12:04:00Z")
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/hourly").read(), "total_edits"
    ) == [(4,)]
    assert collect_sorted_tuples(
        store.history(spark, "stats").read(), "recorded_at"
    ) == [(at(240),), (at(300),)]


def test_serve_reports_expired_files_from_previous_run(spark, run, tmp_path, capsys):
    append_input_file(tmp_path, "result_records", [make_message(1, 0, {})])
    old_snapshots = make_df(
        spark, "stats_snapshots", [{"deployment_id": 9, "recorded_at": at(-86400)}]
    )
    ServingStore(f"{tmp_path}/earlier").seed_history(old_snapshots, "stats")
    shutil.copytree(tmp_path / "earlier", tmp_path / "store")
    (expired_partition,) = tmp_path.glob("store/history/stats/data/*/part=*")
    run(
        "serve ~/result_records.parquet ~/store --checkpoint ~/state --until 2025-04-13T13:00:00Z"
    )
    history = ServingStore(f"{tmp_path}/store").history(spark, "stats").read()
    assert collect_sorted_tuples(history, "recorded_at") == [
        (at(60 * minute),) for minute in range(61)
    ]
    assert capsys.readouterr().out.split() == [str(expired_partition)]


def test_backfill_loads_each_capture_file_once(spark, run, tmp_path):
    (tmp_path / "captures").mkdir()
    for name in ("first", "second"):
        (tmp_path / "captures" / name).write_text(
            f'event: message\ndata: {{"id": "{name}"}}\n\n'
        )
        run("backfill ~/captures ~/loaded --checkpoint ~/state")
    loaded = collect_sorted_tuples(
        Table(spark, f"{tmp_path}/loaded/events").read(), "change_id", "capture_file"
    )
    assert [(change_id, file.rpartition("/")[2]) for change_id, file in loaded] == [
        ("first", "first"),
        ("second", "second"),
    ]
