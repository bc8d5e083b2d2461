"""Pairwise comparison within hash buckets, without materializing a row per pair.

A skewed bucket may hold a third of all rows, so large buckets are split into slices. Each task gets
a tile: one slice, or two to compare with each other. Tasks emit a spanning forest of the edges they
find, which has the same connected components as the full edge set.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tasks import map_groups
from editpulse.operators.skew import lookup_join

TileComparator = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray],
    Iterable[tuple[np.ndarray, ...]],
]


def map_tiles(
    entries: DataFrame, slice_rows: int, compare: TileComparator, columns: list[str]
) -> DataFrame:
    """Compare each pair of entries in the same bucket but different components exactly once.

    ``entries`` has the integer columns ``bucket``, ``id`` and ``component`` (the id of a member of
    the entry's known component, or null). Slices of a bucket's largest component are never compared
    with each other, so the work is linear when all but a few entries belong to one component.

    ``compare(tile, left, right, pair_mask)`` receives a tile's rows, the row indices of its two
    sides, and a mask of the pairs to compare. It yields an integer array for each of ``columns``.
    """
    large_buckets = (
        entries.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), F.count("component").alias("members"))
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.max(F.struct("members", "component")).alias("largest"),
        )
        .filter(F.col("size") > slice_rows)
        .selectExpr(
            "bucket",
            "largest.component AS largest_group",
            f"int(ceil((size - largest.members) / {slice_rows})) AS open_slices",
            f"int(ceil(largest.members / {slice_rows})) AS settled_slices",
        )
    )
    slice_id = """CASE WHEN open_slices IS NULL THEN 0
        WHEN settled THEN open_slices + pmod(hash(id), settled_slices)
        ELSE pmod(hash(id), open_slices) END"""
    num_tiles = "coalesce(open_slices + if(settled, 0, settled_slices), 1)"
    tiles = (
        lookup_join(entries, large_buckets, ["bucket"], "left", spread_by="id")
        .selectExpr("*", "(component = largest_group) IS TRUE AS settled")
        .filter(f"{num_tiles} > 0")
        .selectExpr(
            "*",
            f"{slice_id} AS own",
            f"explode(sequence(0, {num_tiles} - 1)) AS partner",
        )
        .selectExpr(
            *entries.columns,
            "least(own, partner) AS low",
            "greatest(own, partner) AS high",
            "int(sign(own - partner)) AS side",
        )
    )

    def compare_tile(tile: pa.RecordBatch) -> Iterable[tuple[np.ndarray, ...]]:
        components = pc.coalesce(tile["component"], tile["id"]).to_numpy()
        if (components == components[0]).all():
            return ()
        side = tile["side"].to_numpy()
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        pair_filter = np.not_equal if side[0] else np.less
        return compare(
            tile, left, right, pair_filter.outer(components[left], components[right])
        )

    return map_groups(tiles, ["bucket", "low", "high"], compare_tile, columns)


def find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's connected component. Edges are indices into ``ids``."""
    order = np.argsort(ids, kind="stable")
    rank = np.argsort(order)
    src, dst = rank[src], rank[dst]
    parent = np.arange(len(ids))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return ids[order[parent[rank]]]
