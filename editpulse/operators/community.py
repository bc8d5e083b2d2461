"""Graph analyses of how human editors connect pages and sites.

A human editor is a named user who was never flagged as a bot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from editpulse.functions.measures import build_aggregates
from editpulse.operators.graphs import connected_components, pagerank
from editpulse.operators.ordered import (
    build_balanced_ordering,
    previous_row,
    with_running_aggregates,
)
from editpulse.operators.pages import PAGE_KEY
from editpulse.operators.skew import lookup_join
from editpulse.sources.scratch import materialize

_MEMBERSHIPS_PER_MATRIX = 4096


def filter_human_events(events: DataFrame) -> DataFrame:
    """Return the events of named users who were never flagged as a bot."""
    bots = events.filter("is_bot").select("user_name").distinct()
    unflagged_events = events.filter("user_name IS NOT NULL AND NOT is_bot")
    return lookup_join(
        unflagged_events, bots, ["user_name"], "left_anti", spread_by="seq"
    )


def find_coediting_groups(events: DataFrame) -> DataFrame:
    """Find the connected components of human editors linked by shared pages.

    Linking a page's editors to one hub editor gives the same components as linking every pair.
    """
    page_editors = materialize(
        filter_human_events(events)
        .filter("title IS NOT NULL AND change_type IN ('edit', 'new')")
        .select(*PAGE_KEY, "user_name")
        .distinct()
    )
    hubs = page_editors.groupBy(PAGE_KEY).agg(
        *build_aggregates(a="min(user_name)", editors="count(*)")
    )
    edges = (
        lookup_join(
            page_editors,
            hubs.filter("editors > 1"),
            PAGE_KEY,
            "inner",
            spread_by="user_name",
        )
        .selectExpr("a", "user_name AS b")
        .filter("a <> b")
        .distinct()
    )
    labels = connected_components(materialize(edges)).withColumnRenamed(
        "node", "user_name"
    )
    members = materialize(
        page_editors.select("user_name")
        .distinct()
        .join(labels, "user_name", "left")
        .selectExpr("user_name", "coalesce(component, user_name) AS group_name")
    )
    group_sizes = members.groupBy("group_name").agg(
        *build_aggregates(group_size="count(*)")
    )
    return lookup_join(
        members, group_sizes, ["group_name"], "inner", spread_by="user_name"
    ).select("user_name", "group_name", "group_size")


def compute_site_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared human editor count and Jaccard similarity of each overlapping site pair.

    The co-occurrence counts are ``M.T @ M`` for the user-by-site matrix ``M``. Tasks multiply
    chunks of it and shuffle only partial sums, which avoids a row per user and site pair. A user's
    matrix row is bounded by the number of sites.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            site_lists = batch["sites"]
            chunk_ids = (
                np.cumsum(site_lists.value_lengths().to_numpy())
                // _MEMBERSHIPS_PER_MATRIX
            )
            _, starts, lengths = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for start, length in zip(starts, lengths):
                user_sites = site_lists.slice(start, length)
                sites = pc.unique(user_sites.flatten()).sort()
                matrix = np.zeros((length, len(sites)), np.float32)
                row_indices = np.repeat(np.arange(length), user_sites.value_lengths())
                matrix[row_indices, pc.index_in(user_sites.flatten(), sites)] = 1
                pair_counts = np.triu(matrix.T @ matrix)
                a, b = np.nonzero(pair_counts)
                columns = [
                    sites.take(a),
                    sites.take(b),
                    pair_counts[a, b].astype(np.int64),
                ]
                yield pa.record_batch(columns, ["site_a", "site_b", "shared_users"])

    cooccurrences = materialize(
        events.filter("user_name IS NOT NULL")
        .groupBy("user_name", "site")
        .agg(*build_aggregates(is_bot="bool_or(is_bot)"))
        .groupBy("user_name")
        .agg(*build_aggregates(is_bot="bool_or(is_bot)", sites="collect_list(site)"))
        .filter("NOT is_bot")
        .select("sites")
        .mapInArrow(
            count_cooccurrences, "site_a string, site_b string, shared_users bigint"
        )
        .groupBy("site_a", "site_b")
        .agg(*build_aggregates(shared_users="sum(shared_users)"))
    )
    site_user_counts = cooccurrences.filter("site_a = site_b")
    return (
        cooccurrences.filter("site_a <> site_b")
        .join(
            site_user_counts.selectExpr("site_a", "shared_users AS users_a"), "site_a"
        )
        .join(
            site_user_counts.selectExpr("site_b", "shared_users AS users_b"), "site_b"
        )
        .selectExpr(
            "site_a",
            "site_b",
            "shared_users",
            "users_a",
            "users_b",
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
        )
    )


def compute_site_pagerank(events: DataFrame) -> DataFrame:
    """Score all sites by PageRank over human editors' transitions between sites."""
    unflagged_events = events.filter("user_name IS NOT NULL AND NOT is_bot")
    ordering = build_balanced_ordering(
        unflagged_events, ["user_name"], ["event_time", "seq"]
    )
    transitions = materialize(
        with_running_aggregates(
            filter_human_events(events), ordering, before=previous_row("site")
        )
        .selectExpr("before.site AS source", "site AS target")
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(*build_aggregates(weight="count(*)"))
    )
    scores = pagerank(events.selectExpr("site AS node").distinct(), transitions)
    endpoints_sql = (
        "stack(2, target, weight, 0L, source, 0L, weight) AS (site, arrive, leave)"
    )
    weighted_degrees = (
        transitions.selectExpr(endpoints_sql)
        .groupBy("site")
        .agg(*build_aggregates(moves_in="sum(arrive)", moves_out="sum(leave)"))
    )
    return (
        scores.withColumnRenamed("node", "site")
        .join(weighted_degrees, "site", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .select("site", "moves_in", "moves_out", "score")
    )
