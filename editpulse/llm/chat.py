"""Render conversations as training text after a minimum-cost repair of their role sequence.

A state machine defines the allowed role transitions. Dynamic programming finds the cheapest way to
make a conversation valid by merging a turn into the previous message, relabelling it, or inserting
an empty message. No text is dropped.

The repair is optimal for conversations of any length. Long ones are split into parts, each part is
reduced to a state-to-state cost matrix, and a second pass of the same algorithm over these small
matrices determines the states at the part boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tasks import make_scalar_udf, sanitize_text, with_struct_fields
from editpulse.operators.skew import lookup_join
from editpulse.sources.scratch import materialize

START_STATE = ""
# The roles allowed after each role, and common aliases for role names.
ROLE_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_TURN_ORDER = ("turn", "role", "hash")
_RENDERED_SCHEMA = """struct<text: string, roles: array<string>, n_turns: bigint, n_merged: bigint,
    n_relabelled: bigint, n_inserted: bigint, cost: bigint>"""


class Transition(NamedTuple):
    """How a turn is emitted: as a new message after the ``inserted`` states, or ``merged``."""

    cost: float
    inserted: tuple[int, ...] = ()
    merged: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"


@dataclass(frozen=True)
class TurnRules:
    """The state machine of allowed role transitions and the cost of each repair.

    A state is the role of the last message, indexed by its position in ``followers``, whose first
    key is the start state. Id 0 also represents an unknown role, which costs ``assign`` to label.
    """

    followers: Mapping[str, Sequence[str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    final: str = "assistant"
    merge: int = 1
    assign: int = 1
    insert: int = 2
    relabel: int = 3

    @cached_property
    def roles(self) -> list[str]:
        return list(self.followers)

    def number(self, role: Column) -> Column:
        """Map a role name or alias to its id, ignoring case and surrounding spaces."""
        canonical_names = {**{name: name for name in self.roles}, **self.aliases}
        role_ids = {
            name: self.roles.index(target)
            for name, target in canonical_names.items()
            if target in self.roles
        }
        role_id_map = F.map_from_arrays(
            F.lit(list(role_ids)), F.lit(list(role_ids.values()))
        )
        return F.coalesce(
            F.try_element_at(role_id_map, F.lower(F.trim(role))), F.lit(0)
        )

    @cached_property
    def moves(self) -> list[list[list[Transition]]]:
        """Minimum-cost transitions, indexed by original role, source state and target state."""
        states = range(len(self.roles))
        return [
            [
                [self._move(role, source, target) for target in states]
                for source in states
            ]
            for role in states
        ]

    @cached_property
    def costs(self) -> np.ndarray:
        """The cost of each transition in ``moves``."""
        return np.array(
            [
                [[transition.cost for transition in row] for row in table]
                for table in self.moves
            ]
        )

    @cached_property
    def endings(self) -> list[Transition]:
        """For each state, the transition that inserts empty messages to reach the final role."""
        final_state = self.roles.index(self.final)
        paths = [
            () if state == final_state else self._path(state, final_state)
            for state in range(len(self.roles))
        ]
        return [
            (
                Transition(inf)
                if path is None
                else Transition(self.insert * len(path), path)
            )
            for path in paths
        ]

    def cheapest_states(
        self, cost_matrices: np.ndarray, start_state: int, end_state: int | None
    ) -> list[int]:
        """Return the minimum-cost state sequence from ``start_state`` to ``end_state`` (Viterbi).

        If ``end_state`` is None, use the state with the lowest total cost including its ending.
        """
        path_costs = np.where(np.arange(len(self.roles)) == start_state, 0, inf)
        backpointers = []
        for cost_matrix in cost_matrices:
            candidate_costs = path_costs[:, None] + cost_matrix
            backpointers.append(candidate_costs.argmin(axis=0).tolist())
            path_costs = candidate_costs.min(axis=0)
        if end_state is None:
            end_state = int(
                np.argmin(path_costs + [ending.cost for ending in self.endings])
            )
        states = [end_state]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[::-1]

    def transfer(self, roles: list[int]) -> np.ndarray:
        """Return the state-to-state minimum cost matrix for these turns, flattened row-major."""
        min_plus_product = reduce(
            lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1),
            self.costs[roles],
        )
        return min_plus_product.ravel()

    def _move(self, role: int, source: int, target: int) -> Transition:
        label_cost = 0 if role == target else self.relabel if role else self.assign
        candidates = [Transition(inf)]
        if (path := self._path(source, target)) is not None:
            candidates.append(
                Transition(label_cost + self.insert * (len(path) - 1), path[:-1])
            )
        if source == target != 0:
            candidates.append(Transition(label_cost + self.merge, merged=True))
        return min(candidates)

    def _path(self, source: int, target: int) -> tuple[int, ...] | None:
        """Return the shortest non-empty path from ``source`` to ``target``, or None."""
        queue, visited = [(source,)], set()
        for path in queue:
            for state in map(self.roles.index, self.followers[self.roles[path[-1]]]):
                if state == target:
                    return (*path[1:], state)
                if state not in visited:
                    visited.add(state)
                    queue.append((*path, state))
        return None


def render_conversations(
    turns_df: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts``, the rendered ``text``, the ``roles`` of the messages
    that start in it, the counts ``n_turns``, ``n_merged``, ``n_relabelled`` and ``n_inserted``, and
    the ``cost``. Each conversation is one row unless it exceeds ``part_turns`` turns. In that case,
    concatenating its parts in order gives the full text, and their counts are additive.

    Turns are ordered by number (nulls last), then by role, then by a hash of the text. Duplicate
    rows are dropped. Null text is treated as empty, a null or unknown role gets the lowest-cost
    label, and rows with a null ``conv_id`` form one conversation.
    """
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        rules.number(F.col("role")).cast("bigint").alias("role"),
        F.xxhash64(sanitize_text("text")).alias("hash"),
        sanitize_text("text").alias("text"),
    )
    parts_df = (
        _with_split_keys(normalized_df, part_turns)
        .groupBy("conversation", "cut")
        .agg(F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "text"))).alias("turns"))
    )
    boundaries_df = _resolve_boundary_states(parts_df.filter("size(cut) > 0"), rules)
    render_udf = make_scalar_udf(
        turns_df.sparkSession, partial(_render_part, rules, template), _RENDERED_SCHEMA
    )
    return with_struct_fields(
        lookup_join(parts_df, boundaries_df, ["conversation", "cut"], "left")
        .fillna({"part": 0, "n_parts": 1, "first": 0})
        .select("conversation.conv_id", "part", "n_parts", "turns", "first", "last"),
        render_udf(
            F.expr("struct(turns.role AS roles, turns.text AS texts, first, last)")
        ),
    ).drop("turns", "first", "last")


def _with_split_keys(df: DataFrame, part_turns: int) -> DataFrame:
    """Add ``cut``, an order-preserving split key shared by at most ``part_turns`` distinct turns.

    Oversized parts are split into equal-width buckets on their first non-constant sort column,
    repeatedly until none remain. Only pre-aggregated counts are shuffled.
    """
    df = df.withColumn("cut", F.array().cast("array<bigint>"))
    ranges_expr = ", ".join(
        f"struct({index} AS place, min({name}) AS low, max({name}) AS high)"
        for index, name in enumerate(_TURN_ORDER)
    )
    value_expr = f"cast(array({', '.join(_TURN_ORDER)})[place] AS decimal(20))"
    bucket_expr = (
        f"(({value_expr} - low) * shares) div (cast(high AS decimal(20)) - low + 1)"
    )
    while True:
        oversized_df = materialize(
            df.groupBy("conversation", "cut")
            .agg(
                F.count("*").alias("size"),
                F.expr(
                    f"get(filter(array({ranges_expr}), r -> r.low < r.high), 0) AS range"
                ),
            )
            .filter(f"size > {part_turns} AND range IS NOT NULL")
            .selectExpr(
                "conversation",
                "cut",
                "range.*",
                f"int(2 * size / {part_turns}) AS shares",
            )
        )
        if oversized_df.isEmpty():
            return df
        df = (
            lookup_join(
                df,
                oversized_df,
                ["conversation", "cut"],
                "left",
                spread_by="turn, hash",
            )
            .withColumn(
                "cut",
                F.expr(f"if(shares IS NULL, cut, concat(cut, array({bucket_expr})))"),
            )
            .select(df.columns)
        )


def _resolve_boundary_states(parts_df: DataFrame, rules: TurnRules) -> DataFrame:
    """Return each part's index and ``first`` and ``last`` states. The final ``last`` is null."""

    def resolve_conversation(summaries: pa.Table) -> pa.Table:
        n_parts = len(summaries)
        n_states = len(rules.roles)
        summaries = summaries.take(
            sorted(range(n_parts), key=summaries["cut"].to_pylist().__getitem__)
        )
        cost_matrices = (
            summaries["costs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(n_parts, n_states, n_states)
        )
        states = rules.cheapest_states(cost_matrices, 0, None)
        boundary_cols = {
            "part": range(n_parts),
            "n_parts": [n_parts] * n_parts,
            "first": states[:-1],
            "last": [*states[1:-1], None],
        }
        for name, values in boundary_cols.items():
            summaries = summaries.append_column(name, pa.array(values, pa.int64()))
        return summaries

    cost_matrix_udf = make_scalar_udf(
        parts_df.sparkSession, rules.transfer, "array<double>"
    )
    summaries_df = parts_df.select(
        "conversation", "cut", cost_matrix_udf(F.col("turns.role")).alias("costs")
    )
    placeholder_cols = dict.fromkeys(
        ("part", "n_parts", "first", "last"), F.lit(None).cast("bigint")
    )
    schema = summaries_df.withColumns(placeholder_cols).schema
    return (
        summaries_df.groupBy("conversation")
        .applyInArrow(resolve_conversation, schema)
        .drop("costs")
    )


def _render_part(rules: TurnRules, template: ChatTemplate, part: dict) -> tuple:
    original_roles = part["roles"]
    states = rules.cheapest_states(
        rules.costs[original_roles], part["first"], part["last"]
    )
    transitions = [
        rules.moves[role][source][target]
        for role, source, target in zip(original_roles, states, states[1:])
    ]
    fragments, message_roles = [], []

    def open_messages(*new_states: int) -> None:
        for state in new_states:
            if message_roles or part["first"]:
                fragments.append(template.closing)
            message_roles.append(rules.roles[state])
            fragments.append(template.opening.format(role=message_roles[-1]))

    for transition, state, text in zip(transitions, states[1:], part["texts"]):
        if transition.merged:
            fragments.append(template.joint)
        else:
            open_messages(*transition.inserted, state)
        fragments.append(text)
    if part["last"] is None:
        transitions.append(rules.endings[states[-1]])
        open_messages(*transitions[-1].inserted)
        fragments.append(template.closing)
    return (
        "".join(fragments),
        message_roles,
        len(original_roles),
        sum(transition.merged for transition in transitions),
        sum(role != state for role, state in zip(original_roles, states[1:])),
        sum(len(transition.inserted) for transition in transitions),
        sum(transition.cost for transition in transitions),
    )
