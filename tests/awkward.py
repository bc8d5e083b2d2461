"""Synthetic input tables covering the edge cases that their schemas allow.

The data is skewed: a third of the rows share one site, user, page or deployment, and a fifth share
one timestamp. Timestamps fall on window boundaries and have microsecond precision, strings differ
only subtly, and any nullable column may be null. Every table is split across several files.
"""

import json
import random
from pathlib import Path

from tests.helpers import at, append_input_file

SITES = ["hot", "Hot", "hot ", "", None, "unknown", "café", "café", "ｚ", "\U0001f600"]
SITES += [f"site{i}" for i in range(8)]
USERS = ["", None, "anonymous", "Ann", "ann", "ｚ", "\U0001f600"]
USERS += [f"user{i}" for i in range(150)]
TITLES = [None, "", "1 2"] + [f"page{i}" for i in range(60)]
LENGTHS = [None, 0, 10, 20, 10, 20, 10, 20, -(2**31), 2**31 - 1]
MALFORMED_PAYLOADS = [None, "", "{", "[]", "null", "{'a': 1}", "7"]


def write_tables(folder: Path, seed: int) -> None:
    rng = random.Random(seed)
    stats, ratios = _generate_snapshots(rng)
    tables = {
        "wiki_changes": _generate_changes(rng, 6000),
        "change_records": _generate_records(rng),
        "feed_lines": _generate_lines(rng),
        "result_records": _generate_messages(rng),
        "latest_cache": _generate_cache_entries(rng),
        "stats_snapshots": stats,
        "ratio_snapshots": ratios,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(3):
            append_input_file(folder, name, rows[file_index::3])


def _skewed_choice(rng: random.Random, hot_key, other_keys: list):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _random_seconds(rng: random.Random, progress: float, duration: float) -> float:
    if rng.random() < 0.2:
        return duration // 10
    seconds = progress * duration
    if 0.5 < progress < 0.6:
        seconds = 0.5 * duration + (progress - 0.5) * 200
    seconds -= rng.choice([0] * 20 + [5, 40, 100, 400, 4000])
    return rng.choice(
        [round(seconds, 6), round(seconds, 1), seconds // 10 * 10, seconds // 60 * 60]
    )


def _generate_changes(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for i in range(count):
        on_hot_page = rng.random() < 1 / 3
        user = _skewed_choice(rng, "busy", USERS)
        event_time = at(_random_seconds(rng, i / count, 14 * 3600))
        lengths = {"new_len": rng.choice(LENGTHS), "old_len": rng.choice(LENGTHS)}
        may_be_bot = user is None or user.endswith("7")
        rows.append(
            {
                "seq": (i - count // 2) ** 3,
                "event_time": event_time,
                "partition_no": _skewed_choice(rng, 0, [1, 2, 5]),
                "change_id": _skewed_choice(
                    rng, "1", [None, "", *map(str, range(300))]
                ),
                "change_type": rng.choice(
                    ["edit"] * 5 + ["new", "new", "log", "unknown", None]
                ),
                "wiki": rng.choice(["w", None]),
                "title": "Main" if on_hot_page else rng.choice(TITLES),
                "user_name": user,
                "bot": rng.choice([may_be_bot, False, None]),
                "server_name": "hot" if on_hot_page else rng.choice(SITES),
                "change_epoch": rng.choice(
                    [None, 0, -5, 2**62]
                    + [int(event_time.timestamp()) - rng.randint(-3, 90)] * 8
                ),
                "page_length": rng.choice([None, lengths, lengths, lengths]),
                "edit_comment": rng.choice([None, "", 'a "b"\n\\ \U0001f600']),
                "meta": rng.choice(
                    [*MALFORMED_PAYLOADS, '{"n": 1, "s": "1", "o": {"l": [null, 2.5]}}']
                ),
            }
        )
    return rows


def _event_json(rng: random.Random, row: dict) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(
            [*MALFORMED_PAYLOADS, '{"user": {}}', '{"length": {"new": 2147483648}}']
        )
    length = row["page_length"]
    event = {
        "id": row["change_id"],
        "user": row["user_name"],
        "bot": rng.choice([row["bot"], "true", 0]),
        "server_name": row["server_name"],
        "timestamp": row["change_epoch"],
        "length": length and {"new": length["new_len"], "old": length["old_len"]},
        "comment": row["edit_comment"],
        "extra": rng.choice([1, 2.5, [], "x"]),
    }
    return json.dumps(event, ensure_ascii=rng.random() < 0.5)


def _generate_records(rng: random.Random) -> list[dict]:
    rows = []
    for row in _generate_changes(rng, 3000):
        record = {
            "record_offset": row["seq"],
            "partition_no": row["partition_no"],
            "record_time": row["event_time"],
            "record_key": rng.choice([row["server_name"], "unknown"]),
            "record_value": _event_json(rng, row),
        }
        rows += [record] * rng.choice([1] * 10 + [2, 3])
    return rows + [rows[1500]] * 1000


def _generate_lines(rng: random.Random) -> list[dict]:
    rows = []
    for row in _generate_changes(rng, 3000):
        payload = _event_json(rng, row)
        prefix = rng.choice(["", "data:", "data: ", "data:\t", " ", "DATA: ", ": "])
        rows.append(
            {
                "line_id": row["seq"],
                "connection_id": _skewed_choice(rng, 1, [2, 3, 4]),
                "received_at": row["event_time"],
                "line_text": payload and prefix + payload,
            }
        )
    return [
        *rows,
        {**rows[-1], "line_id": 2**62, "received_at": at(52000), "line_text": ": ping"},
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(3000):
        seconds = _random_seconds(rng, i / 3000, 4000)
        start_ms = int(at(seconds).timestamp()) // 60 * 60_000
        edits = rng.choice([1, 1, "1", None])
        values_by_channel = {
            "stats": {
                "windowStart": start_ms,
                "totalEdits": edits,
                "avgEditSize": rng.random(),
            },
            "bot-ratio": {
                "windowStart": start_ms,
                "botEdits": edits,
                "humanEdits": 3,
                "other": 1,
            },
            "top-wikis": [
                {"wiki": site, "edits": edits} for site in SITES[: rng.randint(0, 12)]
            ],
            "alerts": {"alertId": rng.choice([None, "", "a", "A", 5]), "editCount": i},
            "Stats": {},
        }
        channel = rng.choice(["stats", *values_by_channel])
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.1
            else json.dumps(values_by_channel[channel])
        )
        rows.append(
            {
                "message_id": i * 7,
                "deployment_id": _skewed_choice(rng, 0, range(-2, 25)),
                "channel": channel,
                "record_time": at(seconds),
                "record_value": payload,
            }
        )
    stale_message = {
        "channel": "stats",
        "record_time": at(-90_000),
        "record_value": "{}",
    }
    return [*rows, {"message_id": -1, "deployment_id": 99, **stale_message}]


def _generate_cache_entries(rng: random.Random) -> list[dict]:
    return [
        {
            "deployment_id": deployment,
            "channel": channel,
            "payload": "stored",
            "written_at": at(rng.choice([0, 3900, 3960, 9000])),
            "expires_at": at(1),
        }
        for deployment in range(10, 30)
        for channel in ("stats", "top-wikis", "retired")
    ]


def _generate_snapshots(rng: random.Random) -> tuple[list[dict], list[dict]]:
    stats, ratios = [], []
    for i in range(4000):
        seconds = _random_seconds(rng, i / 4000, 27 * 3600) - 26 * 3600
        common_fields = {
            "snapshot_id": i * 3,
            "deployment_id": _skewed_choice(rng, 0, range(-2, 25)),
            "recorded_at": at(seconds),
        }
        edits = rng.randint(0, 2)
        stats.append(
            {
                **common_fields,
                "window_start": rng.choice(
                    [None, at(0)] + [at(seconds // 1800 * 1800)] * 5
                ),
                "window_end": rng.choice([None, at(seconds)]),
                "total_edits": edits,
                "unique_users": rng.randint(0, 9),
                "edits_per_minute": float(edits),
                "avg_edit_size": rng.random(),
            }
        )
        if rng.random() < 0.5:
            ratio_fields = {
                "bot_edits": edits,
                "human_edits": 4,
                "bot_percentage": rng.random(),
            }
            ratios.append({**common_fields, **ratio_fields})
    return stats, ratios
