"""Test JSON decoding and encoding of events and results. All malformed inputs are synthetic."""

import json

import pyarrow as pa
import pytest

from editpulse.functions.events import (
    EVENT_SCHEMA,
    EVENT_SCHEMA_WITHOUT_META,
    decode_events,
    encode_events,
)
from editpulse.functions.feed import decode_lines, with_rejection_reason
from editpulse.functions.json_shapes import decode
from editpulse.functions.results import (
    CHANNEL_SCHEMAS,
    encode_result,
    decode_results,
    with_delivery_columns,
)
from tests import plain_json
from tests.helpers import (
    make_change,
    collect_dicts,
    events,
    make_df,
    make_line,
    make_message,
    collect_sorted_tuples,
)

VALUES = [
    *"null true false 0 1 -7 1.0 1.50 -0.9 1e3 2E-2 1e400 -1e400 0.1e1".split(),
    *"2147483647 2147483648 -2147483648 -2147483649 2147483647.9 2147483648.5".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808 1e19".split(),
    *"253402300799999 253402300800000 -62135596800000 -62135596800001".split(),
    "1" * 45,
    *"NaN Infinity 01 1. .5 +1 tru 'x'".split(),
    *(
        json.dumps(text)
        for text in ["", " ", "true", "false", "True", "yes", "null", "NaN"]
    ),
    *(
        json.dumps(text)
        for text in ["0", "17", "-17", "1.5", "1e3", "17\n", " 17", "1e400", "1d"]
    ),
    *(
        json.dumps(text)
        for text in ["{}", '{"a":1}', "[1]", "[[link]]", "10.0.0.1", "Infinity"]
    ),
    *(json.dumps(text) for text in ['a"b\\c', "é\U0001f600", "2147483648", "١"]),
    '"raw\ttab"',
    r'"bad \x escape"',
    *"{} [] [1] [{}] [null]".split(),
    '["line\\u2028break"]',
    '{"a":{"b":[1,"1",2.5,null]}}',
    '{"a":1,"a":"last"}',
    '{ "a" : 1 }',
    '{"new":5,"old":"6","other":[]}',
    '{"new":"x","new":5}',
    '{"new":5,"new":"x"}',
    '{"new":true}',
    '{"New":true,"old":3000000000}',
]
WRAPPER_TEMPLATES = [
    "%s",
    " \n%s",
    "%s trailing",
    "%s}",
    "%s%s",
    "[%s]",
    "﻿%s",
    "\x0b%s",
    "/**/%s",
]


def generate_json_objects(schema: dict) -> list[str]:
    texts = []
    for name in [*schema, "other", "_unread", next(iter(schema)).upper()]:
        for value in VALUES:
            texts += [f'{{"{name}":{value}}}', f'{{"{name}":[],"{name}":{value}}}']
            texts += [f'{{"{name}":1,"{name}":{value}}}']
    return [*texts, '{"a":1,}', "{a:1}", '{"a" 1}', '{"\\u0069d":5}']


def generate_framing_variants(text: str) -> list[str | None]:
    truncated = [text[:length] for length in range(len(text))]
    return [
        None,
        *VALUES,
        *truncated,
        *(template.replace("%s", text) for template in WRAPPER_TEMPLATES),
    ]


def assert_decoding_matches_reference(spark, texts, schema, reference_schema):
    decoded = decode(spark.createDataFrame(pa.table({"text": texts})), "text", schema)
    json_expr = "to_json(decoded, map('ignoreNullFields', 'false')) AS value"
    mismatches = []
    for row in collect_dicts(
        decoded.selectExpr("text", "well_formed", "valid", json_expr)
    ):
        value = plain_json.decode(row["text"], reference_schema)
        expected = (plain_json.is_well_formed(row["text"]), value is not None, value)
        actual = (row["well_formed"], row["valid"], json.loads(row["value"] or "null"))
        if actual != expected:
            mismatches.append((row["text"], actual))
    assert mismatches == []


def test_event_decoding_matches_reference(spark):
    length_cases = [f'{{"length":{{"new":{value}}}}}' for value in VALUES]
    valid_event = '{"id":1,"user":"a","length":{"new":1},"meta":{"a":[1]},"x":{"y":"z"},"bot":true}'
    texts = (
        generate_json_objects(plain_json.EVENT)
        + length_cases
        + generate_framing_variants(valid_event)
    )
    assert_decoding_matches_reference(spark, texts, EVENT_SCHEMA, plain_json.EVENT)


def test_skipping_meta_does_not_affect_validation(spark):
    nested_cases = [f'{{"meta":{{"a":{value}}},"user":"ann"}}' for value in VALUES]
    texts = (
        generate_json_objects({"meta": None})
        + nested_cases
        + generate_framing_variants('{"meta":{"a":[1,"b"]},"user":"ann"}')
    )
    decoded = decode(
        spark.createDataFrame(pa.table({"text": texts})),
        "text",
        EVENT_SCHEMA_WITHOUT_META,
    )
    reference_events = {
        text: plain_json.decode(text, plain_json.EVENT) for text in texts
    }
    assert dict(
        collect_sorted_tuples(decoded.filter("valid"), "text", "decoded.user")
    ) == {
        text: event["user"]
        for text, event in reference_events.items()
        if event is not None
    }


@pytest.mark.parametrize("channel", ["stats", "bot-ratio", "alerts"])
def test_result_decoding_matches_reference(spark, channel):
    schema = plain_json.MESSAGE_SCHEMAS[channel]
    texts = generate_json_objects(schema) + generate_framing_variants(
        json.dumps(dict.fromkeys(schema, 1))
    )
    assert_decoding_matches_reference(spark, texts, CHANNEL_SCHEMAS[channel], schema)


def test_top_wikis_decoding_matches_reference(spark):
    schema = plain_json.MESSAGE_SCHEMAS["top-wikis"]
    texts = [
        f'[{{"edits":1}},{entry},{{}}]'
        for entry in generate_json_objects(schema[0]) + VALUES
    ]
    texts += [
        *generate_framing_variants('[{"wiki":"a","edits":1},{"percentage":2}]'),
        '[] ,"list":[{"edits":1}]',
    ]
    assert_decoding_matches_reference(
        spark, texts, CHANNEL_SCHEMAS["top-wikis"], schema
    )


def test_empty_event_uses_default_values(spark):
    decoded = decode_events(spark.createDataFrame([("{}",)], "text string"), "text")
    assert collect_sorted_tuples(decoded, "site", "editor", "is_bot", "edit_size") == [
        ("unknown", "anonymous", False, 0)
    ]
    assert json.loads(encode_events(decoded).first().record_value) == {
        **dict.fromkeys(plain_json.EVENT),
        **{"bot": False, "timestamp": 0, "lengthNew": 0, "lengthOld": 0},
    }


def test_edit_size_does_not_overflow_and_ignores_derived_lengths(spark):
    texts = [
        ('{"length":{"new":10000,"old":8500},"lengthNew":1}',),
        ('{"length":{"new":-2147483648,"old":2147483647}}',),
    ]
    decoded = decode_events(spark.createDataFrame(texts, "text string"), "text")
    assert collect_sorted_tuples(decoded, "edit_size") == [(1500,), (2**32 - 1,)]


def test_every_line_has_one_outcome(spark):
    cases = {
        None: "empty",
        "": "empty",
        **dict.fromkeys(
            [" ", ":ok", "event: message", "data:", "data: [1]"], "skipped"
        ),
        **dict.fromkeys([" {}", "DATA: {}", "data: {}", "data:data:{}"], "skipped"),
        **dict.fromkeys(
            ["{}", "data:{}", "data: \t\x00{}\x01 ", '{"id":1} rest'], "accepted"
        ),
        **dict.fromkeys(['{"id":"x"', "data: {'id':'x'}"], "malformed"),
        **dict.fromkeys(
            ['{"length":{"new":3000000000}}', 'data: {"id":{"a":1}}'], "mistyped"
        ),
    }
    lines = make_df(
        spark, "feed_lines", [make_line(n, 0, text) for n, text in enumerate(cases)]
    )
    outcomes = with_rejection_reason(decode_lines(lines)).selectExpr(
        "line_text", "coalesce(fault, outcome)"
    )
    assert dict(collect_sorted_tuples(outcomes)) == cases


def test_excerpt_truncates_by_code_points_and_keeps_prefix(spark):
    text = 'data: {"comment":"' + "\U0001f600" * 300
    rejected = with_rejection_reason(
        decode_lines(make_df(spark, "feed_lines", [make_line(1, 0, text)]))
    )
    assert collect_sorted_tuples(rejected, "excerpt") == [(text[:200],)]


@pytest.mark.parametrize(
    ("channel", "value", "edits"),
    [
        (
            "stats",
            {
                "windowStart": 1700000000000,
                "windowEnd": 1700000060000,
                "totalEdits": 150,
                "uniqueUsers": 45,
                "avgEditSize": 0.1 + 0.2,
                "editsPerMinute": 150.0,
            },
            150,
        ),
        (
            "top-wikis",
            [
                {"wiki": "b", "edits": 5, "percentage": 100 / 3},
                {"wiki": None, "edits": 10, "percentage": 1e-9},
            ],
            15,
        ),
        ("top-wikis", [], 0),
        (
            "bot-ratio",
            {
                "botEdits": 200,
                "humanEdits": 800,
                "botPercentage": 20.0,
                "windowStart": -1,
            },
            1000,
        ),
        (
            "alerts",
            {
                "alertId": "a-1",
                "wiki": "en",
                "severity": "WARNING",
                "editCount": 300,
                "baseline": 100.0,
                "detectedAt": 1700000000123,
                "message": None,
            },
            300,
        ),
    ],
)
def test_results_round_trip_through_json(spark, channel, value, edits):
    messages = make_df(spark, "result_records", [make_message(1, 0, value, channel)])
    (encoded,) = (
        decode_results(messages, channel).select(encode_result(channel)).first()
    )
    delivery = with_delivery_columns(messages).first()
    assert json.loads(encoded) == json.loads(delivery.payload) == value
    assert (delivery.destination, delivery.edits) == (f"/topic/{channel}", edits)


def test_meta_preserves_numeric_literals(spark):
    def parse_with_raw_numbers(text):
        return json.loads(
            text, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n)
        )

    meta = (
        '{"big":%s,"huge":1e400,"one":1.0,"a|b":["|","1|",{"":-0.0}],"q":"\\":1.5"}'
        % ("1" * 45)
    )
    raw_df = spark.createDataFrame(
        [(f'{{"meta":7.0,"meta":{meta}}} 2.5"',)], "text string"
    )
    archived_df = events(spark, [make_change(0, meta=meta)])
    (decoded_meta,) = collect_sorted_tuples(decode_events(raw_df, "text"), "meta")[0]
    assert parse_with_raw_numbers(decoded_meta) == parse_with_raw_numbers(meta)
    for df in (decode_events(raw_df, "text"), archived_df):
        (value,) = collect_sorted_tuples(encode_events(df), "record_value")[0]
        assert parse_with_raw_numbers(value)["meta"] == parse_with_raw_numbers(meta)
