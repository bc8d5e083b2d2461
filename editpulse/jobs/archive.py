"""Jobs that archive raw events in typed tables, quarantine invalid input and republish events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.events import decode_events, encode_events, with_defaults
from editpulse.functions.feed import decode_lines, with_rejection_reason
from editpulse.functions.measures import build_aggregates
from editpulse.functions.times import DAY, from_micros, timestamp_lit
from editpulse.operators.skew import lookup_join
from editpulse.session import cached
from editpulse.sources.inputs import REJECTED_PARTITION, SCHEMAS, STORAGE_PATHS
from editpulse.sources.scratch import materialize
from editpulse.sources.tables import Table, partition_by_time, get_time_partition
from editpulse.sources.topics import Topic

REPUBLISHED_SCHEMA = """
    seq bigint, record_time timestamp, record_key string, record_value string, length_new int,
    length_old int"""
ROWS_PER_FILE = 5_000_000

_ARCHIVE_SCHEMA = f"""{SCHEMAS["wiki_changes"]},
    record_offset bigint, capture_file string, fault string, raw_text string"""
_RECORD_KEY = ["partition_no", "record_offset"]
_MAX_EPOCH_SECONDS = 253402300799


class Archive:
    """Typed events from all sources, stored under ``base_path`` and partitioned by day.

    Invalid input goes to a dedicated partition of the same table. A load therefore decodes and
    writes once, needs no caching, and commits valid and rejected rows atomically.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        partition_expr = f"if(fault IS NULL, {partition_by_time('event_time', DAY)}, {REJECTED_PARTITION})"
        path = f"{base_path}/{STORAGE_PATHS['wiki_changes']}"
        self.table = Table(spark, path, partition_expr, _ARCHIVE_SCHEMA, gathers=False)

    def events(self) -> DataFrame:
        """Return the archived events, ready for analysis, with each row's source ``file_name``."""
        events_df = self.table.read(self._days).drop("fault", "raw_text")
        return with_defaults(
            events_df.selectExpr("*", "_metadata.file_path AS file_name")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records and lines with their source and rejection reason."""
        source_cols = [*_RECORD_KEY, "event_time", "capture_file"]
        return self.table.read({REJECTED_PARTITION}).select(
            *source_cols, "fault", "raw_text"
        )

    def add_records(self, records_df: DataFrame) -> "Archive":
        """Load raw records idempotently, using ``record_time`` as the event time.

        Duplicates are detected on the two key columns, so only duplicated rows are shuffled with
        their JSON payload. ``seq`` follows the offsets, i.e. arrival order within each partition.
        """
        duplicate_keys_df = materialize(self._repeated_keys(records_df))
        unique_df = lookup_join(
            records_df, duplicate_keys_df.select(_RECORD_KEY), _RECORD_KEY, "left_anti"
        )
        new_keys_df = duplicate_keys_df.filter("NOT is_stored").select(_RECORD_KEY)
        deduplicated_df = lookup_join(
            records_df, new_keys_df, _RECORD_KEY, "left_semi"
        ).dropDuplicates(_RECORD_KEY)
        self._append(
            decode_events(unique_df.unionByName(deduplicated_df), "record_value"),
            seq="shiftleft(record_offset, 16) + partition_no",
            event_time="record_time",
            fault="CASE WHEN valid THEN NULL WHEN well_formed THEN 'mistyped' ELSE 'malformed' END",
            raw_text="if(valid, NULL, record_value)",
        )
        return self

    def add_captures(self, captures_df: DataFrame, batch_id: int = 0) -> "Archive":
        """Load captured lines, unless this ``batch_id`` is already committed for captures.

        Captures have no arrival time, so ``event_time`` is the event's own timestamp, and events
        with an out-of-range one are rejected. ``seq`` is negative, as captures precede live records.
        """
        existing_df = self.table.read().filter("capture_file IS NOT NULL")
        first_seq = existing_df.selectExpr(
            f"coalesce(max(seq) + 1, {-(2**62)})"
        ).first()[0]
        undated_reason = F.when(
            F.expr(f"change_epoch NOT BETWEEN 0 AND {_MAX_EPOCH_SECONDS}"), "undated"
        )
        lines_df = with_rejection_reason(
            decode_lines(captures_df).filter("payload IS NOT NULL")
        )
        self._append(
            lines_df.withColumn("fault", F.coalesce("fault", undated_reason)),
            ("captures", batch_id),
            seq=f"monotonically_increasing_id() + {first_seq}",
            event_time="timestamp_seconds(if(fault IS NULL, coalesce(change_epoch, 0), NULL))",
            raw_text="if(fault IS NULL, NULL, line_text)",
        )
        return self

    def add_changes(self, changes_df: DataFrame, batch_id: int = 0) -> "Archive":
        """Load typed events as is, unless this ``batch_id`` is already committed for changes."""
        self._append(changes_df, ("changes", batch_id))
        return self

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> "Archive":
        """Compact each daily partition with new data into fewer files, sorted by ``event_time``."""
        self.table.sort_parts(self._days, ["event_time", "seq"], rows_per_file)
        self.table.vacuum()
        return self

    @property
    def _days(self) -> set[int]:
        return self.table.parts - {REJECTED_PARTITION}

    def _append(
        self, df: DataFrame, batch: tuple[str, int] | None = None, **derived_exprs: str
    ) -> None:
        """Append rows, skipping a replayed batch: one at or below its source's last batch id."""
        if batch and batch[1] <= self.table.notes.get(batch[0], -1):
            return
        column_exprs = {**{name: name for name in df.columns}, **derived_exprs}
        columns = [
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in self.table.read(()).dtypes
        ]
        self.table.append(df.selectExpr(*columns), **dict([batch] if batch else []))

    def _repeated_keys(self, records_df: DataFrame) -> DataFrame:
        """Return the keys that are duplicated in the input or already archived.

        Duplicates share a timestamp, so only the days in the input's time range are scanned.
        """
        keys_df = records_df.selectExpr(*_RECORD_KEY, "false AS is_stored")
        bounds_df = records_df.selectExpr(
            "unix_micros(min(record_time))", "unix_micros(max(record_time))"
        )
        if self.table.parts and None not in (bounds := bounds_df.first()):
            start, end = map(from_micros, bounds)
            days = range(
                get_time_partition(start, DAY), get_time_partition(end, DAY) + 1
            )
            existing_df = self.table.read(
                {REJECTED_PARTITION, *filter(days.__contains__, self._days)}
            )
            existing_df = existing_df.filter(
                F.col("event_time").between(timestamp_lit(start), timestamp_lit(end))
            )
            keys_df = keys_df.union(existing_df.selectExpr(*_RECORD_KEY, "true"))
        return (
            keys_df.groupBy(_RECORD_KEY)
            .agg(*build_aggregates(copies="count(*)", is_stored="bool_or(is_stored)"))
            .filter("copies > 1")
        )


def quarantine_lines(lines_df: DataFrame, path: str) -> Table:
    """Append feed lines with invalid events to a quarantine table, skipping those already in it."""
    quarantine_table = Table(
        lines_df.sparkSession, path, partition_by_time("received_at", DAY)
    )
    rejected_df = with_rejection_reason(
        decode_lines(lines_df).filter("outcome = 'rejected'")
    ).select("line_id", "connection_id", "received_at", "excerpt", "fault")
    with cached(rejected_df):
        quarantine_table.append(quarantine_table.unseen(rejected_df, ["line_id"]))
    return quarantine_table


def republish(events_df: DataFrame, output_topic: Topic, batch_id: int = 0) -> None:
    """Republish archived events to ``output_topic`` as keyed JSON records in batch ``batch_id``."""
    records_df = encode_events(events_df).selectExpr(
        "seq",
        "event_time AS record_time",
        "record_key",
        "record_value",
        "length_new",
        "length_old",
    )
    output_topic.publish(records_df, batch_id)
