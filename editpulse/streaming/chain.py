"""End-to-end pipeline in one job: feed lines to event records, results and the serving store."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from editpulse.functions.events import decode_valid_events
from editpulse.functions.times import HOUR
from editpulse.rules import STATS, Retention
from editpulse.sources.inputs import SCHEMAS
from editpulse.sources.topics import Folder
from editpulse.streaming.analytics import (
    ANALYSIS_INPUT_SCHEMA,
    add_analyses,
    prepare_analysis_input,
    start_edit_stats,
)
from editpulse.streaming.ingest import PROGRESS_SCHEMA, start_ingest
from editpulse.streaming.relay import Relay
from editpulse.streaming.runner import QueryGroup, Runner
from editpulse.streaming.serving import (
    ServingStore,
    start_serving,
    start_snapshots,
    with_heartbeats,
)


def serving_store(output_dir: str) -> ServingStore:
    """Return the serving store of the pipeline that writes to ``output_dir``."""
    return ServingStore(f"{output_dir}/serving")


def start_application(
    lines: DataFrame,
    output_dir: str,
    every: timedelta | None = None,
    deployment_id: int = 0,
    retention: Retention | None = Retention(every=HOUR),
) -> QueryGroup:
    """Run ingest, the four analyses and serving on streaming feed lines, writing to ``output_dir``.

    The backlog is processed one stage at a time so that none of it is treated as late data. If
    ``every`` is set, all stages then run at that trigger interval until the returned group is
    stopped. Ingest progress reports act as heartbeats, so keep-alive lines alone are enough to
    close windows and extend both histories.
    """
    spark = lines.sparkSession
    outputs = Folder(output_dir)
    records = outputs / "records"
    reports = outputs / "ingest"
    results = outputs / "results"
    relay = Relay(spark, outputs / "events", ANALYSIS_INPUT_SCHEMA)
    progress = (reports / "progress").stream(spark, PROGRESS_SCHEMA)

    def decode_batch(progress_df: DataFrame, batch_id: int) -> None:
        """Decode the batches listed in the progress reports, so no heartbeat precedes its events."""
        paths = [
            records.batch(row.batch_id).path
            for row in progress_df.select("batch_id").collect()
        ]
        events = prepare_analysis_input(
            spark.read.schema(SCHEMAS["change_records"]).parquet(*paths)
        )
        heartbeats = progress_df.selectExpr("last_received_at AS event_time").dropna()
        relay.publish(
            heartbeats.unionByName(events, allowMissingColumns=True), batch_id
        )

    def start_stages(runner: Runner) -> QueryGroup:
        with QueryGroup().starting() as group:
            await_stage = (
                group.await_termination if runner.every is None else lambda: None
            )
            group.add(start_ingest(lines, records, reports, runner / "ingest"))
            await_stage()
            decode_query = (runner / "decode").each_batch(progress, decode_batch)
            add_analyses(group, decode_query, relay, results, runner, deployment_id)
            await_stage()
            messages = results.stream(spark, SCHEMAS["result_records"])
            messages = with_heartbeats(messages, progress.select("last_received_at"))
            store = serving_store(output_dir)
            group.add(
                start_serving(messages, store, runner / "serve", retention=retention)
            )
            await_stage()
        return group

    runner = Runner(f"{output_dir}/checkpoints")
    backlog_group = start_stages(runner)
    return start_stages(replace(runner, every=every)) if every else backlog_group


def run_feed_to_history(
    lines: DataFrame, output_dir: str, deployment_id: int = 0
) -> ServingStore:
    """Process the available feed lines into the stats history only, writing to ``output_dir``.

    Each stage reads the previous stage's output and has its own checkpoint, so a rerun resumes
    where the last run stopped. Ingest progress reports act as heartbeats: a feed that sends only
    keep-alive lines still closes windows and produces snapshots.
    """
    spark = lines.sparkSession
    outputs = Folder(output_dir)
    runner = Runner(f"{output_dir}/checkpoints")
    records = outputs / "records"
    reports = outputs / "ingest"
    stats = outputs / STATS
    store = serving_store(output_dir)

    start_ingest(lines, records, reports, runner / "ingest").awaitTermination()
    progress = (reports / "progress").stream(spark, PROGRESS_SCHEMA)

    events = decode_valid_events(
        records.stream(spark, "record_time timestamp, record_value string")
    )
    heartbeats = progress.selectExpr("last_received_at AS event_time").dropna()
    stats_input = events.unionByName(heartbeats, allowMissingColumns=True)
    start_edit_stats(
        stats_input, stats, runner / STATS, deployment_id
    ).awaitTermination()

    messages = with_heartbeats(
        stats.stream(spark, SCHEMAS["result_records"]), heartbeats
    )
    start_snapshots(messages, store, runner / "snapshots", STATS).awaitTermination()
    return store
