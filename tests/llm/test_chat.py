"""Test role repair against an exhaustive search. All conversation turns are synthetic."""

import random
import re
from functools import cache
from itertools import groupby, product

from editpulse.llm import queries
from editpulse.llm.chat import (
    ROLE_TRANSITIONS,
    ChatTemplate,
    TurnRules,
    render_conversations,
)
from tests.helpers import collect_dicts, read_table_rows, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<{role}>", ";", "+")
RULES = TurnRules()


@cache
def least_cost(roles: tuple, state: str = "", insertions: int = 2) -> float:
    if not roles and state == "assistant":
        return 0
    costs = [float("inf")]
    if insertions:
        costs += [
            RULES.insert + least_cost(roles, next_role, insertions - 1)
            for next_role in ROLE_TRANSITIONS[state]
        ]
    for next_role in [*ROLE_TRANSITIONS[state], state] if roles else []:
        label_cost = (
            0 if roles[0] == next_role else RULES.relabel if roles[0] else RULES.assign
        )
        costs += [
            label_cost
            + RULES.merge * (next_role == state)
            + least_cost(roles[1:], next_role)
        ] * bool(next_role)
    return min(costs)


def assert_repaired(text: str, cost: int, roles: tuple) -> None:
    assert re.fullmatch(r"(<system>[^;]*;)?(<user>[^;]*;<assistant>[^;]*;)+", text)
    assert re.findall(r"\d+", text) == list(map(str, range(len(roles))))
    recomputed_cost = 0
    for role, content in re.findall(r"<(\w+)>([^;]*);", text):
        original_roles = [roles[int(index)] for index in re.findall(r"\d+", content)]
        recomputed_cost += (
            RULES.merge * (len(original_roles) - 1) if original_roles else RULES.insert
        )
        recomputed_cost += sum(
            RULES.relabel if original else RULES.assign
            for original in original_roles
            if original != role
        )
    assert recomputed_cost == cost == least_cost(roles)


def test_repair_cost_is_minimal_for_all_short_role_sequences(spark):
    role_names = ("system", "user", "assistant", None)
    cases = [
        roles for length in range(1, 6) for roles in product(role_names, repeat=length)
    ]
    rows = [
        (i, turn, role, str(turn))
        for i, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    rendered = render_conversations(
        spark.createDataFrame(rows, SCHEMA), template=SHORT_TEMPLATE
    )
    actual = collect_sorted_tuples(rendered, "conv_id", "text", "cost")
    assert len(actual) == len(cases)
    for conv_id, text, cost in actual:
        assert_repaired(text, cost, cases[conv_id])


def test_long_conversation_is_repaired_optimally_in_bounded_parts(spark):
    roles = tuple(
        random.Random(0).choices(["system", "user", "assistant", None], k=150)
    )
    turn_numbers = [-(2**63), *range(148), None]
    rows = [
        (1, turn, role, str(i))
        for i, (turn, role) in enumerate(zip(turn_numbers, roles))
    ]
    tied_rows = [(2, 0, "user", f"tie {i}") for i in range(60)] + [
        (2, 0, "user", "same")
    ] * 60
    turns = spark.createDataFrame(rows + tied_rows, SCHEMA)
    parts = collect_dicts(
        render_conversations(turns, template=SHORT_TEMPLATE, part_turns=16).orderBy(
            "conv_id", "part"
        )
    )
    assert max(part["n_turns"] for part in parts) <= 16
    long_parts, tied_parts = (
        list(group) for _, group in groupby(parts, lambda part: part["conv_id"])
    )
    assert [part["part"] for part in long_parts] == list(
        range(long_parts[0]["n_parts"])
    )
    assert_repaired(
        "".join(part["text"] for part in long_parts),
        sum(part["cost"] for part in long_parts),
        roles,
    )
    assert sum(part["n_turns"] for part in tied_parts) == 61


def test_renders_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (None, 0, " Human ", long_text),
        (1, 0, "assistant", "b"),
        (1, 0, "USER", "a"),
        (1, 0, "USER", "a"),
        (1, None, "narrator", None),
        (1, 5, "user", "c"),
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "cut hash part cost conversation"
    )
    rendered = render_conversations(turns, template=SHORT_TEMPLATE)
    assert collect_sorted_tuples(
        rendered, "conv_id", "text", "n_turns", "n_relabelled", "n_inserted"
    ) == [
        (None, f"<user>{long_text};<assistant>;", 1, 0, 1),
        (1, "<user>a;<assistant>b;<user>c;<assistant>;", 4, 1, 0),
    ]


def test_formatted_chats_preserves_all_texts_in_order(spark, data_dir):
    chats = dict(
        collect_sorted_tuples(
            queries.formatted_chats(spark, data_dir), "conv_id", "text"
        )
    )
    turns = sorted(
        read_table_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    )
    for row in turns:
        _, found, chats[row["conv_id"]] = chats[row["conv_id"]].partition(
            row["text"] or "\n"
        )
        assert found
    assert all(remainder.endswith("<|im_end|>\n") for remainder in chats.values())
