"""Schema, JSON serialization and default values for change events.

Decoded events have the same columns as the archive, so every analysis runs on either.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.json_shapes import (
    AnyObject,
    Boolean,
    Integer,
    Object,
    SkippedObject,
    Text,
    lossless_json_sql,
    decode,
    named_struct_sql,
    parse_variant,
)
from editpulse.rules import ANONYMOUS_USER, UNKNOWN_SITE

# Wire schema of a change event.
EVENT_SCHEMA = Object(
    {
        "id": Text(),
        "type": Text(),
        "wiki": Text(),
        "title": Text(),
        "user": Text(),
        "bot": Boolean(),
        "server_name": Text(),
        "timestamp": Integer(),
        "length": Object({"new": Integer("int"), "old": Integer("int")}),
        "comment": Text(),
        "meta": AnyObject(),
    }
)

# Accepts the same input as EVENT_SCHEMA, but validates ``meta`` without keeping its content.
EVENT_SCHEMA_WITHOUT_META = Object({**EVENT_SCHEMA.fields, "meta": SkippedObject()})

_JSON_TO_COLUMNS = {
    "change_id": "decoded.id",
    "change_type": "decoded.type",
    "wiki": "decoded.wiki",
    "title": "decoded.title",
    "user_name": "decoded.user",
    "bot": "decoded.bot",
    "server_name": "decoded.server_name",
    "change_epoch": "decoded.timestamp",
    "page_length": "CAST(decoded.length AS struct<new_len: int, old_len: int>)",
    "edit_comment": "decoded.comment",
}

_COLUMNS_TO_JSON = {
    "id": "change_id",
    "type": "change_type",
    "wiki": "wiki",
    "title": "title",
    "user": "user_name",
    "bot": "is_bot",
    "server_name": "server_name",
    "timestamp": "coalesce(change_epoch, 0)",
    "length": "CAST(page_length AS struct<new: int, old: int>)",
    "comment": "edit_comment",
    "lengthNew": "length_new",
    "lengthOld": "length_old",
}


def with_defaults(events: DataFrame) -> DataFrame:
    """Add the non-null columns used for grouping and aggregation.

    They are ``site``, ``editor``, ``is_bot``, ``length_new``, ``length_old`` and ``edit_size``.
    """
    return events.selectExpr(
        "*",
        f"coalesce(server_name, '{UNKNOWN_SITE}') AS site",
        f"coalesce(user_name, '{ANONYMOUS_USER}') AS editor",
        "coalesce(bot, false) AS is_bot",
        "coalesce(page_length.new_len, 0) AS length_new",
        "coalesce(page_length.old_len, 0) AS length_old",
    ).selectExpr("*", "abs(bigint(length_new) - length_old) AS edit_size")


def decode_events(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``well_formed``, ``valid`` and the event columns decoded from ``json_col``.

    ``checked_meta`` is a copy of ``meta`` that tells :func:`encode_events` it has already been
    validated as a JSON object.
    """
    meta = lossless_json_sql("decoded.meta", f"`{json_col}`", "meta")
    return _flatten_decoded(
        decode(df, json_col, EVENT_SCHEMA), meta=meta, checked_meta=meta
    )


def decode_valid_events(records: DataFrame) -> DataFrame:
    """Decode valid events without ``meta``, using each record's publish time as ``event_time``."""
    return (
        _flatten_decoded(decode(records, "record_value", EVENT_SCHEMA_WITHOUT_META))
        .filter("valid")
        .withColumnRenamed("record_time", "event_time")
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Add ``record_key`` (the site) and ``record_value`` (the event serialized as JSON)."""
    if "checked_meta" not in events.columns:
        meta_object_sql = (
            "if(try_cast(meta_object AS struct<>) IS NULL, NULL, meta_object)"
        )
        events = parse_variant(events, "meta", "meta_object")
        events = events.withColumn(
            "checked_meta", F.expr(lossless_json_sql(meta_object_sql, "meta"))
        )
    other_fields = F.substr(
        to_json_with_nulls(F.expr(named_struct_sql(_COLUMNS_TO_JSON))), F.lit(2)
    )
    meta = F.coalesce("checked_meta", F.lit("null"))
    value = F.concat(F.lit('{"meta":'), meta, F.lit(","), other_fields)
    return events.withColumns({"record_key": F.col("site"), "record_value": value})


def to_json_with_nulls(value: Column) -> Column:
    """Serialize ``value`` as JSON, including null fields because consumers expect them."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _flatten_decoded(df: DataFrame, **extra_exprs: str) -> DataFrame:
    columns = [
        f"{sql} AS {name}" for name, sql in {**_JSON_TO_COLUMNS, **extra_exprs}.items()
    ]
    return with_defaults(df.selectExpr("*", *columns).drop("decoded"))
