"""Extract payloads from server-sent event (SSE) feed lines and classify each line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.events import decode_events
from editpulse.rules import EXCERPT_LENGTH

DATA_PREFIX = "data:"
_TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))


def with_payload(lines: DataFrame) -> DataFrame:
    """Add ``payload``: the line's content if it looks like a JSON object, otherwise null.

    Only lines with the data prefix are trimmed, so an unprefixed object with leading whitespace
    yields null.
    """
    text = F.col("line_text")
    trimmed = F.btrim(F.substr(text, F.lit(len(DATA_PREFIX) + 1)), F.lit(_TRIM_CHARS))
    is_prefixed_object = text.startswith(DATA_PREFIX) & text.rlike(
        rf"\A{DATA_PREFIX}[\x00-\x20]*+\{{"
    )
    payload = F.when(text.startswith("{"), text).when(is_prefixed_object, trimmed)
    return lines.withColumn("payload", payload)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the event columns and ``outcome``: accepted, rejected, skipped or empty."""
    outcome = F.expr("""CASE
            WHEN payload IS NOT NULL THEN if(valid, 'accepted', 'rejected')
            WHEN line_text <> '' THEN 'skipped'
            ELSE 'empty' END""")
    return decode_events(with_payload(lines), "payload").withColumn("outcome", outcome)


def with_rejection_reason(decoded_lines: DataFrame) -> DataFrame:
    """Add ``excerpt`` and ``fault`` (malformed or mistyped) to rejected lines; null elsewhere."""
    is_rejected = F.col("outcome") == "rejected"
    return decoded_lines.withColumns(
        {
            "excerpt": F.when(is_rejected, F.substring("line_text", 1, EXCERPT_LENGTH)),
            "fault": F.when(
                is_rejected, F.expr("if(well_formed, 'mistyped', 'malformed')")
            ),
        }
    )
