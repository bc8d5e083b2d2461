"""Command-line interface. Run ``python -m editpulse <command> --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from editpulse import plans
from editpulse.functions.times import HOUR, SECOND
from editpulse.jobs import history, requests
from editpulse.jobs.archive import Archive
from editpulse.rules import HISTORY_RETENTION, STATS, Retention
from editpulse.session import build_session
from editpulse.sources.captures import stream_captures
from editpulse.sources.inputs import SCHEMAS
from editpulse.sources.topics import Folder, resolve_topic
from editpulse.streaming.analytics import start_analytics
from editpulse.streaming.chain import serving_store, start_application
from editpulse.streaming.ingest import start_ingest
from editpulse.streaming.records import start_live_feed
from editpulse.streaming.runner import Runner
from editpulse.streaming.serving import (
    ServingStore,
    start_serving,
    wall_clock,
    with_heartbeats,
)

_TIMESTAMP_ARGS = ("as_of", "start", "end", "split")
_TOPIC_HELP = "a folder, or kafka://host:port/topic"


def list_plans(args: argparse.Namespace) -> None:
    """List the built-in plans."""
    for name, plan in plans.catalog().items():
        print(f"{name:28}{inspect.getdoc(plan)}")


def run(args: argparse.Namespace) -> None:
    """Run a built-in plan on a data folder and show or write the result."""
    plan = plans.catalog()[args.plan]
    arg_values = {name: getattr(args, name) for name in ("work_dir", *_TIMESTAMP_ARGS)}
    options = {name: value for name, value in arg_values.items() if value is not None}
    for name in options.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.plan} does not take --{name.replace('_', '-')}")
    _show_or_write(plan(build_session(), args.data_dir, **options), args.output)


def ingest(args: argparse.Namespace) -> None:
    """Parse feed lines into event records keyed by site."""
    lines = Folder(args.lines).stream(
        build_session(), SCHEMAS["feed_lines"], in_slices=True
    )
    records = resolve_topic(args.records)
    reports = Folder(args.reports)
    start_ingest(lines, records, reports, _build_runner(args)).awaitTermination()


def analyze(args: argparse.Namespace) -> None:
    """Run the four analyses on event records and publish their results."""
    records = _read_record_stream(args)
    queries = start_analytics(
        records, resolve_topic(args.results), _build_runner(args), args.deployment
    )
    queries.await_termination()


def feed(args: argparse.Namespace) -> None:
    """Downsample event records to a live feed of at most five per second."""
    records = _read_record_stream(args)
    start_live_feed(
        records, resolve_topic(args.output), _build_runner(args)
    ).awaitTermination()


def serve(args: argparse.Namespace) -> None:
    """Deliver results and store latest values and history. Print unused folders on exit."""
    spark = build_session()
    store = ServingStore(args.store)
    messages = resolve_topic(args.results).stream(
        spark, SCHEMAS["result_records"], in_slices=True
    )
    if args.wall_clock:
        messages = with_heartbeats(messages, wall_clock(spark))
    retention = Retention(every=HOUR)
    query = start_serving(
        messages, store, _build_runner(args), args.new_only, retention, args.until
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
        _print_unused_folders(store.unused_folders(spark))


def start(args: argparse.Namespace) -> None:
    """Run ingest, the four analyses and serving together. Print unused folders on exit."""
    spark = build_session()
    lines = Folder(args.lines).stream(spark, SCHEMAS["feed_lines"], in_slices=True)
    try:
        start_application(
            lines, args.outputs, _get_trigger_interval(args), args.deployment
        ).await_termination()
    finally:
        _print_unused_folders(serving_store(args.outputs).unused_folders(spark))


def request(args: argparse.Namespace) -> None:
    """Query a serving store for history or the latest value."""
    request_args = args.channel, args.request, args.as_of, args.start, args.end
    try:
        entries = requests.handle_request(
            build_session(), ServingStore(args.store), *request_args
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error
    if args.deployment is not None:
        entries = entries.filter(entries.deployment_id == args.deployment)
    _show_or_write(entries.orderBy("deployment_id", "position_no"), args.output)


def archive_records(args: argparse.Namespace) -> None:
    """Add new event records to an archive, loading each record only once."""

    def load_batch(records: DataFrame, batch_id: int) -> None:
        Archive(records.sparkSession, args.archive).add_records(records)

    _build_runner(args).each_batch(
        _read_record_stream(args, in_slices=True), load_batch
    ).awaitTermination()


def backfill(args: argparse.Namespace) -> None:
    """Backfill an archive from text captures of the feed, loading each file only once."""

    def load_batch(captures: DataFrame, batch_id: int) -> None:
        Archive(captures.sparkSession, args.archive).add_captures(captures, batch_id)

    capture_stream = stream_captures(build_session(), args.captures)
    _build_runner(args).each_batch(capture_stream, load_batch).awaitTermination()


def compact_archive(args: argparse.Namespace) -> None:
    """Compact an archive's small files into time-ordered ones and print unused folders."""
    _print_unused_folders(
        Archive(build_session(), args.archive).compact().table.unused_folders()
    )


def compact(args: argparse.Namespace) -> None:
    """Roll up the stats history into an hourly table."""
    stats = history.get_history_table(build_session(), args.history, STATS)
    history.compact_history(stats.read(), args.hourly)


def sweep(args: argparse.Namespace) -> None:
    """Drop expired snapshots and print unused folders from earlier runs."""
    tables = history.apply_history_retention(
        build_session(), args.history, args.as_of, args.keep_hours * HOUR
    )
    for table in tables.values():
        _print_unused_folders(table.unused_folders())


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("editpulse").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.action(args)


def _read_record_stream(args: argparse.Namespace, in_slices: bool = False) -> DataFrame:
    return resolve_topic(args.records).stream(
        build_session(), SCHEMAS["change_records"], in_slices
    )


def _build_runner(args: argparse.Namespace) -> Runner:
    return Runner(args.checkpoint, _get_trigger_interval(args))


def _get_trigger_interval(args: argparse.Namespace) -> timedelta | None:
    return args.every * SECOND if args.every else None


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _print_unused_folders(folders: Sequence[str]) -> None:
    for folder in folders:
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="editpulse")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    def add_stream_command(
        name: str, action: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_periodic_command(name, action, **path_args)
        subparser.add_argument(
            "--checkpoint", required=True, help="the job's own checkpoint folder"
        )
        return subparser

    def add_periodic_command(
        name: str, action: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action, **path_args)
        subparser.add_argument(
            "--every",
            type=float,
            metavar="SECONDS",
            help="keep running at this interval, instead of ending after what has arrived",
        )
        return subparser

    add_command("list", list_plans)
    run_parser = add_command("run", run)
    run_parser.add_argument(
        "plan", choices=plans.catalog(), metavar="plan", help="see 'list'"
    )
    run_parser.add_argument(
        "data_dir", help="a folder of input tables, an archive or a store"
    )
    run_parser.add_argument("--output", help="a new folder for the result as Parquet")
    run_parser.add_argument(
        "--work-dir", help="where the plan keeps tables and checkpoints"
    )
    for name in _TIMESTAMP_ARGS:
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", type=datetime.fromisoformat
        )

    add_stream_command(
        "ingest", ingest, lines="a folder", records=_TOPIC_HELP, reports="a folder"
    )
    analyze_parser = add_stream_command(
        "analyze", analyze, records=_TOPIC_HELP, results=_TOPIC_HELP
    )
    analyze_parser.add_argument(
        "--deployment", type=int, default=0, help="this installation's id"
    )
    add_stream_command("feed", feed, records=_TOPIC_HELP, output=_TOPIC_HELP)
    serve_parser = add_stream_command(
        "serve", serve, results=_TOPIC_HELP, store="a folder"
    )
    serve_parser.add_argument(
        "--new-only", action="store_true", help="skip the backlog at first start"
    )
    serve_parser.add_argument(
        "--until", type=datetime.fromisoformat, help="run the clock on to then"
    )
    serve_parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="follow the real time; fixed per checkpoint",
    )
    start_parser = add_periodic_command(
        "start", start, lines="a folder", outputs="a folder for all it keeps"
    )
    start_parser.add_argument(
        "--deployment", type=int, default=0, help="this installation's id"
    )

    request_parser = add_command(
        "request", request, store="the folder that 'serve' keeps"
    )
    request_parser.add_argument("channel", choices=requests.SUPPORTED_REQUESTS)
    request_parser.add_argument("request", choices=requests.SUPPORTED_REQUESTS[STATS])
    request_parser.add_argument(
        "--deployment", type=int, help="answer for this installation only"
    )
    request_parser.add_argument(
        "--output", help="a new folder for the answer as Parquet"
    )
    for name in ("as-of", "start", "end"):
        request_parser.add_argument(f"--{name}", type=datetime.fromisoformat)

    add_stream_command(
        "archive", archive_records, records=_TOPIC_HELP, archive="a folder"
    )
    add_command("compact-archive", compact_archive, archive="a folder")
    add_stream_command(
        "backfill", backfill, captures="a folder of text files", archive="a folder"
    )
    add_command(
        "compact", compact, history="the store's history folder", hourly="a folder"
    )
    sweep_parser = add_command("sweep", sweep, history="the store's history folder")
    sweep_parser.add_argument("--as-of", required=True, type=datetime.fromisoformat)
    sweep_parser.add_argument(
        "--keep-hours", type=float, default=HISTORY_RETENTION / HOUR
    )
    return parser
