"""The four live analyses: from events to keyed JSON results, each once its window has closed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from editpulse.functions.events import decode_valid_events
from editpulse.functions.results import build_messages
from editpulse.operators import metrics, spikes
from editpulse.operators.ranking import top_n
from editpulse.rules import (
    ALERTS,
    BOT_RATIO,
    SPIKE_RULE,
    STATS,
    TOP_SITES,
    TOP_WIKIS,
    WINDOWS,
    SpikeRule,
    Windowing,
)
from editpulse.session import cached
from editpulse.sources.tables import Table
from editpulse.sources.topics import Folder, Topic
from editpulse.streaming.relay import Relay
from editpulse.streaming.runner import QueryGroup, Runner, union_with_state

ANALYSIS_INPUT_SCHEMA = """
    event_time timestamp, site string, editor string, is_bot boolean, edit_size bigint"""


def start_edit_stats(
    events: DataFrame,
    output: Topic,
    runner: Runner,
    deployment_id: int = 0,
    windowing: Windowing = WINDOWS[STATS],
) -> StreamingQuery:
    """Publish each closed window's edit count, exact distinct users and mean edit size."""
    stats = metrics.edit_stats(events, windowing)
    return runner.into(build_messages(stats, STATS, windowing, deployment_id), output)


def start_bot_ratio(
    events: DataFrame,
    output: Topic,
    runner: Runner,
    deployment_id: int = 0,
    windowing: Windowing = WINDOWS[BOT_RATIO],
) -> StreamingQuery:
    """Publish each closed window's bot and human edit counts."""
    ratios = metrics.bot_ratio(events, windowing)
    return runner.into(
        build_messages(ratios, BOT_RATIO, windowing, deployment_id), output
    )


def start_top_sites(
    events: DataFrame,
    output: Topic,
    runner: Runner,
    deployment_id: int = 0,
    windowing: Windowing = WINDOWS[TOP_WIKIS],
    n: int = TOP_SITES,
) -> StreamingQuery:
    """Publish each closed window's busiest sites as one ranked list.

    All counts of a window leave the state in the same micro-batch, where they can be ranked.
    """

    def rank(closed: DataFrame, batch_id: int) -> None:
        with cached(closed):
            if closed.count():
                lists = metrics.collect_top_sites(metrics.rank_top_sites(closed, n))
                output.publish(
                    build_messages(lists, TOP_WIKIS, windowing, deployment_id), batch_id
                )

    return runner.each_batch(
        metrics.count_site_edits(events, windowing).drop("bot_edits"), rank
    )


def start_spike_alerts(
    events: DataFrame,
    output: Topic,
    runner: Runner,
    deployment_id: int = 0,
    rule: SpikeRule = SPIKE_RULE,
) -> StreamingQuery:
    """Publish an alert for each closed window that is a spike. Carries each site's last counts."""

    def detect(closed: DataFrame, batch_id: int, recent: Table) -> None:
        with cached(closed):
            if not closed.count():
                return
            counts = union_with_state(closed.withColumn("is_new", F.lit(True)), recent)
            alerts = spikes.build_alerts(
                spikes.detect_spikes(counts, rule).filter("is_new"), rule
            )
            output.publish(
                build_messages(alerts, ALERTS, rule.windowing, deployment_id), batch_id
            )
            last = top_n(
                counts, ["site"], [F.desc("window_start")], rule.baseline_windows
            )
            recent.overwrite(last.select(closed.columns), batch_id)

    return runner.carrying(
        metrics.count_site_edits(events, rule.windowing).drop("bot_edits"), detect
    )


ANALYSES = {
    STATS: start_edit_stats,
    TOP_WIKIS: start_top_sites,
    BOT_RATIO: start_bot_ratio,
    ALERTS: start_spike_alerts,
}


def start_analytics(
    records: DataFrame, outputs: Topic, runner: Runner, deployment_id: int = 0
) -> QueryGroup:
    """Run all four analyses on raw records and publish each to ``outputs / channel``.

    Streaming queries cannot share a scan, and JSON is most of their cost. So one query decodes the
    records into a narrow folder beside the checkpoints, where a batch stays until all four have it.
    """
    decoded = Relay(
        records.sparkSession,
        Folder(f"{runner.checkpoint}/events"),
        ANALYSIS_INPUT_SCHEMA,
    )
    with QueryGroup().starting() as group:
        decoding = (runner / "decode").each_batch(
            prepare_analysis_input(records), decoded.publish
        )
        add_analyses(group, decoding, decoded, outputs, runner, deployment_id)
    return group


def prepare_analysis_input(records: DataFrame) -> DataFrame:
    """The few columns that the four analyses need, of the valid events among raw records."""
    return decode_valid_events(records).select(
        StructType.fromDDL(ANALYSIS_INPUT_SCHEMA).names
    )


def add_analyses(
    group: QueryGroup,
    decoding: StreamingQuery,
    decoded: Relay,
    outputs: Topic,
    runner: Runner,
    deployment_id: int,
) -> None:
    """Add a query that relays :func:`analysis_input`, and start the four analyses behind it."""
    group.add(decoding)
    if runner.every is None:
        group.await_termination()
    decoded.wake_readers()
    events, analyses = decoded.stream(), []
    for channel, start in ANALYSES.items():
        analyses.append(
            start(events, outputs / channel, runner / channel, deployment_id)
        )
        group.add(analyses[-1])
    decoded.is_read_by(analyses)
    group.after_stop(partial(decoded.release_after, decoding))
