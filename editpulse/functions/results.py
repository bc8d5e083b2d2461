"""Schemas and JSON serialization for the four result message types.

On the wire, names are camelCase and times are epoch milliseconds. In DataFrames, names are
snake_case and times are timestamps. Missing numbers default to 0 and missing strings to null.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.events import to_json_with_nulls
from editpulse.functions.json_shapes import (
    Array,
    Double,
    EpochMillis,
    Integer,
    Object,
    Text,
    decode,
    decode_by_selector,
    named_struct_sql,
    with_well_formed,
)
from editpulse.rules import (
    ALERTS,
    BOT_RATIO,
    DESTINATION_PREFIX,
    STATS,
    TOP_WIKIS,
    Windowing,
)

# Wire schemas for each channel's messages.
SITE_SHARE_SCHEMA = Object({"wiki": Text(), "edits": Integer(), "percentage": Double()})
CHANNEL_SCHEMAS = {
    STATS: Object(
        {
            "windowStart": EpochMillis(),
            "windowEnd": EpochMillis(),
            "totalEdits": Integer(),
            "uniqueUsers": Integer(),
            "avgEditSize": Double(),
            "editsPerMinute": Double(),
        }
    ),
    TOP_WIKIS: Array(SITE_SHARE_SCHEMA),
    BOT_RATIO: Object(
        {
            "botEdits": Integer(),
            "humanEdits": Integer(),
            "botPercentage": Double(),
            "windowStart": EpochMillis(),
        }
    ),
    ALERTS: Object(
        {
            "alertId": Text(),
            "wiki": Text(),
            "severity": Text(),
            "editCount": Integer(),
            "baseline": Double(),
            "detectedAt": EpochMillis(),
            "message": Text(),
        }
    ),
}

# Edit count per message. A 64-bit overflow yields null instead of failing the stream.
_EDIT_COUNT_EXPRS = {
    STATS: "{0}.totalEdits",
    TOP_WIKIS: "aggregate({0}, 0L, (total, item) -> try_add(total, item.edits))",
    BOT_RATIO: "try_add({0}.botEdits, {0}.humanEdits)",
    ALERTS: "{0}.editCount",
}


def decode_results(
    messages: DataFrame, channel: str, *passthrough_cols: str
) -> DataFrame:
    """Decode a channel's valid messages into one column per field, keeping ``passthrough_cols``.

    The top sites list is returned as the array column ``entries``.
    """
    schema = CHANNEL_SCHEMAS[channel]
    channel_messages = messages.filter(F.col("channel") == channel)
    if isinstance(schema, Array):
        columns = [f"{_coalesce_struct(schema, 'decoded')} AS entries"]
    else:
        columns = []
        for name, value in _coalesce_fields(schema, "decoded").items():
            if isinstance(schema.fields[name], EpochMillis):
                value = f"timestamp_millis({value})"
            columns.append(f"{value} AS {_to_snake_case(name)}")
    return (
        decode(channel_messages, "record_value", schema)
        .filter("valid")
        .selectExpr(
            "message_id", "deployment_id", "record_time", *passthrough_cols, *columns
        )
    )


def filter_valid_messages(messages: DataFrame, channels: tuple[str, ...]) -> DataFrame:
    """Return the messages on ``channels`` that pass schema validation, unchanged."""
    channel_messages = messages.filter(F.col("channel").isin(*channels))
    schemas = {channel: CHANNEL_SCHEMAS[channel] for channel in channels}
    return (
        decode_by_selector(channel_messages, "record_value", "channel", schemas)
        .filter("valid")
        .select(messages.columns)
    )


def filter_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation for their channel, unchanged."""
    decoded = decode_by_selector(messages, "record_value", "channel", CHANNEL_SCHEMAS)
    return decoded.filter("NOT valid").select(messages.columns)


def with_message_rejection_reason(invalid_df: DataFrame) -> DataFrame:
    """Add ``fault`` to invalid messages: misrouted, empty, malformed or mistyped."""
    reason = (
        F.when(~F.col("channel").isin(*CHANNEL_SCHEMAS), "misrouted")
        .when(F.expr("coalesce(record_value, '') = ''"), "empty")
        .when(F.col("well_formed"), "mistyped")
        .otherwise("malformed")
    )
    return with_well_formed(invalid_df, "record_value").select(
        *invalid_df.columns, reason.alias("fault")
    )


def with_delivery_columns(messages: DataFrame) -> DataFrame:
    """Add ``valid`` and the columns used to deliver valid messages to subscribers.

    ``destination`` is the channel's address, ``payload`` is the message normalized to its schema's
    fields and types, and ``edits`` is the number of edits it reports.
    """
    coalesced_exprs = {
        channel: f"if(`{channel}` IS NULL, NULL, {_coalesce_struct(schema, f'`{channel}`')})"
        for channel, schema in CHANNEL_SCHEMAS.items()
    }
    payloads = [
        to_json_with_nulls(F.col(f"`{channel}`")) for channel in CHANNEL_SCHEMAS
    ]
    edit_counts = [
        F.expr(_EDIT_COUNT_EXPRS[channel].format(f"`{channel}`"))
        for channel in CHANNEL_SCHEMAS
    ]
    return (
        decode_by_selector(messages, "record_value", "channel", CHANNEL_SCHEMAS)
        .withColumns({channel: F.expr(sql) for channel, sql in coalesced_exprs.items()})
        .withColumns(
            {
                "destination": F.concat(F.lit(DESTINATION_PREFIX), "channel"),
                "payload": F.coalesce(*payloads),
                "edits": F.coalesce(*edit_counts),
            }
        )
        .drop(*CHANNEL_SCHEMAS)
    )


def encode_result(channel: str) -> Column:
    """Serialize the columns that :func:`decode_results` produces for ``channel`` as JSON."""
    schema = CHANNEL_SCHEMAS[channel]
    if isinstance(schema, Array):
        return to_json_with_nulls(F.col("entries"))
    field_exprs = {
        name: (
            f"unix_millis({_to_snake_case(name)})"
            if isinstance(field, EpochMillis)
            else _to_snake_case(name)
        )
        for name, field in schema.fields.items()
    }
    return to_json_with_nulls(F.expr(named_struct_sql(field_exprs)))


def build_messages(
    results: DataFrame, channel: str, windowing: Windowing, deployment_id: int = 0
) -> DataFrame:
    """Convert results to keyed messages for the serving layer, keeping ``window_start``.

    The message time is the window close time and the id is a hash, so retries give identical rows.
    """
    key = F.col("wiki") if channel == ALERTS else F.lit(channel)
    deployment = F.lit(deployment_id).cast("bigint")
    return results.select(
        F.xxhash64(deployment, F.lit(channel), key, "window_start").alias("message_id"),
        deployment.alias("deployment_id"),
        F.lit(channel).alias("channel"),
        windowing.closes_at("window_start").alias("record_time"),
        key.alias("record_key"),
        encode_result(channel).alias("record_value"),
        "window_start",
    )


def explode_ranked_entries(rankings: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per element, with a 1-based ``rank_no`` in array order."""
    return (
        rankings.selectExpr("*", "posexplode(entries) AS (place, entry)")
        .selectExpr("*", "place + 1 AS rank_no", "entry.*")
        .drop("entries", "place", "entry")
    )


def _to_snake_case(name: str) -> str:
    return re.sub("([A-Z])", r"_\1", name).lower()


def _coalesce_fields(schema: Object, value: str) -> dict[str, str]:
    return {
        name: (
            f"{value}.{name}"
            if isinstance(field, Text)
            else f"coalesce({value}.{name}, 0)"
        )
        for name, field in schema.fields.items()
    }


def _coalesce_struct(schema: Object | Array, value: str) -> str:
    if isinstance(schema, Array):
        return f"transform({value}, item -> {_coalesce_struct(schema.entry, 'item')})"
    return named_struct_sql(_coalesce_fields(schema, value))
