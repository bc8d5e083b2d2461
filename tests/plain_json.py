"""Pure-Python, row-at-a-time reference implementation for testing the SQL JSON decoder."""

import json
import math
import re
from decimal import Decimal

TEXT_FIELDS = ("id", "type", "wiki", "title", "user", "server_name", "comment")
EVENT = {
    **dict.fromkeys(TEXT_FIELDS, "text"),
    "bot": "boolean",
    "timestamp": "long",
    "length": {"new": "int", "old": "int"},
    "meta": "object",
}
MESSAGE_SCHEMAS = {
    "stats": {
        "windowStart": "millis",
        "windowEnd": "millis",
        "totalEdits": "long",
        "uniqueUsers": "long",
        "avgEditSize": "double",
        "editsPerMinute": "double",
    },
    "top-wikis": [{"wiki": "text", "edits": "long", "percentage": "double"}],
    "bot-ratio": {
        "botEdits": "long",
        "humanEdits": "long",
        "botPercentage": "double",
        "windowStart": "millis",
    },
    "alerts": {
        **dict.fromkeys(("alertId", "wiki", "severity", "message"), "text"),
        "editCount": "long",
        "baseline": "double",
        "detectedAt": "millis",
    },
}
RANGES = {
    "int": range(-(2**31), 2**31),
    "long": range(-(2**63), 2**63),
    "millis": range(-62135596800000, 253402300800000),
}


class RawNumber(str):
    """A JSON number stored as its original source text."""


def parse_first_value(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_int=RawNumber, parse_float=RawNumber, parse_constant=reject_constant
    )
    return decoder.raw_decode((text or "").lstrip(" \t\r\n"))[0]


def is_well_formed(text: str | None) -> bool:
    try:
        parse_first_value(text)
    except ValueError:
        return False
    return True


def decode(text: str | None, schema):
    """Parse JSON text and coerce it to the schema, returning None if it is invalid."""
    try:
        return _coerce_to_schema(parse_first_value(text), schema)
    except ValueError:
        return None


def payload(line: str | None) -> str | None:
    if line and line.startswith("data:"):
        line = line[5:].strip("".join(map(chr, range(33))))
    return line if line and line.startswith("{") else None


def _coerce_to_schema(value, schema):
    if isinstance(schema, dict) and isinstance(value, dict):
        return {
            name: (
                None
                if value.get(name) is None
                else _coerce_to_schema(value[name], field_schema)
            )
            for name, field_schema in schema.items()
        }
    if isinstance(schema, list) and isinstance(value, list):
        return [_coerce_to_schema(entry, schema[0]) for entry in value]
    if schema == "object" and isinstance(value, dict):
        return _unwrap_number(value)
    if schema == "text" and isinstance(value, (str, bool)):
        return json.dumps(value) if isinstance(value, bool) else str(value)
    is_integer = isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value)
    if schema == "boolean":
        if isinstance(value, bool) or value in ("true", "false"):
            return value in (True, "true")
        if isinstance(value, RawNumber) and is_integer:
            return int(value) != 0
    if schema in tuple(RANGES) and (isinstance(value, RawNumber) or is_integer):
        if int(Decimal(value)) in RANGES[schema]:
            return int(Decimal(value))
    if schema == "double" and isinstance(value, str):
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value):
            if math.isfinite(float(value)):
                return float(value)
    raise ValueError(f"{value!r} is no {schema}")


def _unwrap_number(value):
    if isinstance(value, dict):
        return {name: _unwrap_number(member) for name, member in value.items()}
    if isinstance(value, list):
        return [_unwrap_number(entry) for entry in value]
    return json.loads(value) if isinstance(value, RawNumber) else value
