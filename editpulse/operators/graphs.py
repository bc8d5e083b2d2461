"""Connected components and PageRank over edge DataFrames.

Both use iterative joins regardless of graph size and checkpoint to shared storage, so losing an
executor costs only the iterations since the last checkpoint.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.operators.skew import lookup_join
from editpulse.sources.scratch import materialize

CHECKPOINT_INTERVAL = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected ``component``.

    A component is identified by its smallest node, and self-loops are ignored. Each iteration
    merges every node into the lowest-ranked of itself and its neighbours, then continues with the
    edges between different groups. The first iteration ranks nodes by value, which immediately
    resolves pairs, cliques and stars centred on their smallest node. Each later iteration ranks by
    a new hash, which removes a constant fraction of the nodes even from a long chain
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = edges.filter("a <> b")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_merge_into_neighbours(edges, step=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    first_mapping, *later_mappings = mappings
    if not later_mappings:
        return first_mapping
    # Compose the later, smaller mappings first.
    components = later_mappings.pop()
    for mapping in reversed(later_mappings):
        components = relabel_components(mapping, components)
    components = materialize(components)
    min_nodes = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return relabel_components(first_mapping, relabel_components(components, min_nodes))


def relabel_components(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap the components in ``labels`` through ``mapping``, leaving unmatched ones unchanged."""
    label_lookup = mapping.selectExpr("node AS component", "component AS final")
    return lookup_join(
        labels, label_lookup, ["component"], "left", spread_by="node"
    ).selectExpr("node", "coalesce(final, component) AS component")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over the edges ``(source, target, weight)``.

    Scores sum to 1 and are within the relative ``tolerance`` of their converged values. They are
    proportional to the expected visits of random walks that start once at every node and terminate
    instead of teleporting, so dangling nodes need no special handling.

    The walk mass soon decays by the same factor per iteration at all nodes, so the remaining visits
    are extrapolated as a geometric series. A node's deviation from that factor is the residual of
    its estimate, and the largest residual bounds the relative error of every node's visits.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("source").agg(*build_aggregates(total="sum(weight)"))
    normalized_edges = lookup_join(
        edges, out_weights, ["source"], "inner", spread_by="target"
    ).selectExpr(
        "source AS node",
        "target",
        f"{damping}D * weight / total AS chance",
        "0D AS stays",
    )
    # Zero-probability self-loops carry each node's own state into the next iteration.
    self_loops = nodes.selectExpr(
        "node", "node AS target", "0D AS chance", "1D AS stays"
    )
    transitions = materialize(normalized_edges.unionByName(self_loops))

    state = transitions.filter("stays = 1").selectExpr(
        "node", "1D AS walkers", "0D AS visits"
    )
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            state = _pagerank_step(state, transitions)
        state = materialize(state)
        mass, previous_mass, visits = state.selectExpr(
            *(f"coalesce(sum({name}), 0D)" for name in ("walkers", "before", "visits"))
        ).first()
        decay = mass / previous_mass if previous_mass else 0.0
        deviation = F.abs(F.col("walkers") - decay * F.col("before"))
        residual = (state.agg(F.max(deviation)).first()[0] or 0.0) / (1 - decay)
        if math.isnan(residual):
            raise ValueError("the weights must be positive and finite")
        # Normalizing by the estimated total can double the error.
        if 2 * residual <= tolerance * (1 - residual):
            expected_visits = F.col("visits") + F.col("walkers") / (1 - decay)
            total_visits = visits + mass / (1 - decay)
            return state.select("node", (expected_visits / total_visits).alias("score"))


def _pagerank_step(state: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        transitions.join(state, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(
            *build_aggregates(
                walkers="sum(walkers * chance)",
                before="sum(walkers * stays)",
                visits="sum((visits + walkers) * stays)",
            )
        )
    )


def _merge_into_neighbours(edges: DataFrame, step: int) -> DataFrame:
    rank_template = f"xxhash64({step}, {{}})" if step else "{}"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"if({rank_template.format('a')} < {rank_template.format('b')}, a, b) AS choice",
        )
        .groupBy("node")
        .agg(
            *build_aggregates(
                component=f"min_by(choice, {rank_template.format('choice')})"
            )
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    a_labels = mapping.selectExpr("node AS a", "component AS one")
    b_labels = mapping.selectExpr("node AS b", "component AS other")
    edges_with_a_label = lookup_join(edges, a_labels, ["a"], "inner", spread_by="b")
    return (
        lookup_join(edges_with_a_label, b_labels, ["b"], "inner", spread_by="a")
        .filter("one <> other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .distinct()
    )
