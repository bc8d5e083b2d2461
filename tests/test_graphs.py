"""Test co-editing groups and site PageRank against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from editpulse.operators.graphs import connected_components, pagerank
from editpulse.plans import community
from tests.helpers import read_table_rows, collect_sorted_tuples


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for source, target in edges:
        larger, smaller = sorted(
            (component_by_node.setdefault(node, {node}) for node in (source, target)),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    }


def stationary_distribution(nodes: list, weights: Counter, damping=0.85) -> dict:
    adjacency = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = damping * (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damped_transitions, teleport))
    )


def load_all_and_human_changes(input_dir):
    rows = read_table_rows(input_dir, "wiki_changes")
    for row in rows:
        row["site"] = "unknown" if row["server_name"] is None else row["server_name"]
    excluded_users = {None} | {row["user_name"] for row in rows if row["bot"]}
    return rows, [row for row in rows if row["user_name"] not in excluded_users]


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(1000, 1001 + n) for n in range(300)]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)] * 2
    nodes_by_component = defaultdict(set)
    labels = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    for node, component in collect_sorted_tuples(labels, "node", "component"):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


def test_pagerank_with_cycle_dangling_node_and_isolated_node(spark):
    weights = Counter({("a", "b"): 3, ("b", "a"): 1, ("b", "c"): 9, ("d", "a"): 2})
    edges = [(*pair, weight) for pair, weight in weights.items()]
    scores = pagerank(
        spark.createDataFrame([(node,) for node in "abcde"], "node string"),
        spark.createDataFrame(edges, "source string, target string, weight bigint"),
    )
    expected_scores = stationary_distribution(list("abcde"), weights)
    assert dict(collect_sorted_tuples(scores)) == pytest.approx(
        expected_scores, rel=1e-6
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_coediting_groups(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    edits = [
        (row["user_name"], (row["site"], row["title"]))
        for row in load_all_and_human_changes(input_dir)[1]
        if row["title"] is not None and row["change_type"] in ("edit", "new")
    ]
    groups = [
        [node for node in group if isinstance(node, str)]
        for group in reference_connected_components(edits)
    ]
    expected = [(name, min(group), len(group)) for group in groups for name in group]
    assert collect_sorted_tuples(
        community.coediting_groups(spark, input_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_site_flow_rank(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows, human_rows = load_all_and_human_changes(input_dir)
    transitions = Counter()
    arrivals = Counter()
    departures = Counter()
    last_site = {}
    for row in sorted(human_rows, key=lambda row: (row["event_time"], row["seq"])):
        source = last_site.get(row["user_name"], row["site"])
        target = row["site"]
        last_site[row["user_name"]] = target
        if source != target:
            transitions[source, target] += 1
            departures[source] += 1
            arrivals[target] += 1
    expected_scores = stationary_distribution(
        sorted({row["site"] for row in rows}), transitions
    )
    assert collect_sorted_tuples(community.site_flow_rank(spark, input_dir)) == [
        (site, arrivals[site], departures[site], pytest.approx(score, rel=1e-6))
        for site, score in expected_scores.items()
    ]
