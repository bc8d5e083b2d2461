"""Near-duplicate embedding detection with p-stable locality-sensitive hashing (LSH).

For unit vectors, a cosine similarity of at least c means a distance of at most sqrt(2 - 2c).
Gaussian projections, quantized into cells a few such distances wide, make nearby vectors collide
far more often than distant ones (Datar, Immorlica, Indyk and Mirrokni, 2004). Each table's bucket
key combines several cells, and enough tables are used to reach the target recall. Vectors that
share a bucket are compared by exact cosine similarity, using one matrix product per tile.

Two optimizations reduce the cost. Vectors within half the threshold angle of an oversized bucket's
centroid form a clique, so their links are counted without pairwise comparisons. Candidates are also
prefiltered using a short bit sketch, so a full vector is shuffled only to the buckets in which its
sketch has a candidate match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.tasks import make_scalar_udf, prepare_workers, with_struct_fields
from editpulse.llm.tiles import map_tiles, find_component_roots
from editpulse.operators.graphs import connected_components
from editpulse.operators.skew import lookup_join
from editpulse.sources.scratch import materialize

_CELL_WIDTH_IN_RADII = 4
_MIN_PROJECTIONS = 4
_SKETCH_BITS = 256
_SKETCH_FALSE_NEGATIVE_RATE = 1e-7
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class StableHashing:
    """LSH with ``tables`` keys per vector, each from ``projections`` cells of size ``width``."""

    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def planned(
        cls, n_vectors: int, min_cosine: float, recall: float, bucket_rows: int = 256
    ) -> "StableHashing":
        """Choose parameters that find a pair at exactly ``min_cosine`` with probability ``recall``.

        Key length grows logarithmically with ``n_vectors``, so a vector collides with about
        ``bucket_rows`` unrelated vectors per table regardless of dataset size.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        radius = math.sqrt(2 - 2 * min_cosine)
        width = _CELL_WIDTH_IN_RADII * radius
        p_unrelated = collision_probability(math.sqrt(2), width)
        required_projections = math.log(bucket_rows / max(n_vectors, 1)) / math.log(
            p_unrelated
        )
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        table_recall = collision_probability(radius, width) ** projections
        return cls(
            width,
            projections,
            math.ceil(math.log1p(-recall) / math.log1p(-table_recall)),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in every table, salted by table and dimensionality."""
        directions, offsets, multipliers, salt, _ = _random_parts(
            self, unit_vectors.shape[1]
        )
        cells = np.floor(unit_vectors @ directions / self.width + offsets).astype(
            np.int64
        )
        return (cells * multipliers).reshape(
            len(unit_vectors), self.tables, self.projections
        ).sum(axis=2) + salt

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return packed SimHash sketches, whose Hamming distance estimates angular distance."""
        return np.packbits(
            unit_vectors @ _random_parts(self, unit_vectors.shape[1])[-1] > 0, axis=1
        )


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that a projection maps two points ``distance`` apart to one cell."""
    ratio = width / distance
    p_cross_boundary = -math.sqrt(2 / math.pi) / ratio * math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - p_cross_boundary


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    slice_rows: int = 1024,
) -> DataFrame:
    """Link and group vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (minimum id in
    the connected component) and ``kept`` (whether the vector has that id). There are no false
    positives. A pair at the threshold is found with probability ``recall``, and closer pairs with
    higher probability. Identical vectors always match, as they are deduplicated before hashing.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has no
    id. Vectors of different lengths never match. Duplicate rows are counted and reported once.
    """
    rows = materialize(_prepare_distinct_vectors(vectors, vec_id, embedding))
    unique_vectors = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    hashing = StableHashing.planned(unique_vectors.count(), min_cosine, recall)
    hashed = materialize(
        with_struct_fields(
            unique_vectors.drop("digest"), _hash_vectors(vectors.sparkSession, hashing)
        )
    )
    cliques = materialize(_find_cliques(hashed, min_cosine, slice_rows))
    edges = materialize(
        _find_cross_clique_links(hashed, cliques, hashing, min_cosine, slice_rows)
        .unionByName(cliques)
        .groupBy("id", "root")
        .agg(F.sum("links").alias("links"))
    )
    components = (
        edges.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(
            connected_components(edges.selectExpr("root AS a", "id AS b")).toDF(
                "id", "component"
            ),
            "id",
        )
    )
    duplicate_groups = (
        unique_vectors.join(components, "id", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS least",
        )
    )
    return lookup_join(
        rows.drop("vector"), duplicate_groups, ["digest"], "left", spread_by="id"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(links, 0L) AS n_links",
        "coalesce(least, id) AS component_id",
        "least IS NULL OR least = id AS kept",
    )


def _prepare_distinct_vectors(
    vectors: DataFrame, vec_id: str, embedding: str
) -> DataFrame:
    """Return distinct ``id``, ``vector``, ``digest`` rows; the last two are null if invalid."""
    vector = F.col(embedding)
    is_valid = (
        F.col(vec_id).isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & F.exists(vector, lambda x: x != 0)
    )
    return (
        vectors.select(
            F.col(vec_id).cast("bigint").alias("id"),
            F.when(is_valid, vector).alias("vector"),
        )
        .distinct()
        .withColumn(
            "digest",
            F.expr(
                "if(vector IS NULL, NULL, struct(xxhash64(vector), xxhash64(1, vector)))"
            ),
        )
    )


def _hash_vectors(spark: SparkSession, hashing: StableHashing) -> Column:
    """Return a struct column with each vector's ``buckets`` (one per table) and ``sketch``."""

    def hash_batch(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), hashing.tables), np.int64)
        sketches = np.empty((len(vectors), _SKETCH_BITS // 8), np.uint8)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for chunk in np.array_split(indices, math.ceil(len(indices) / 1024)):
                unit_vectors = _normalize_vectors(vectors.take(chunk))
                buckets[chunk], sketches[chunk] = hashing.buckets(
                    unit_vectors
                ), hashing.sketches(unit_vectors)
        fields = pa.array(list(buckets)), pa.array(map(bytes, sketches), pa.binary())
        return pa.StructArray.from_arrays(fields, ["buckets", "sketch"])

    prepare_workers(spark)
    return F.arrow_udf(hash_batch, "struct<buckets: array<bigint>, sketch: binary>")(
        "vector"
    )


def _find_cliques(hashed: DataFrame, min_cosine: float, slice_rows: int) -> DataFrame:
    """Return each clique member's ``id``, ``root`` (minimum member id) and in-clique ``links``."""
    entries = hashed.select("id", F.explode("buckets").alias("bucket"))
    oversized_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("id").alias("least"), F.count("*").alias("size"))
        .filter(F.col("size") > slice_rows)
    )
    # Use the bucket's minimum id as the cluster key, since a cluster's buckets usually share it.
    assignments = (
        lookup_join(entries, oversized_buckets, ["bucket"], "inner", spread_by="id")
        .groupBy("id")
        .agg(F.expr("max_by(least, struct(size, bucket)) AS home"))
    )
    clustered = materialize(
        lookup_join(
            hashed.select("id", "copies", "vector"), assignments, ["id"], "inner"
        )
    )
    centroids = (
        clustered.selectExpr(
            "home", "vector", "array_max(transform(vector, x -> abs(x))) AS scale"
        )
        .select("home", "scale", F.posexplode("vector").alias("place", "value"))
        .groupBy("home", "place")
        .agg(F.expr("sum(value / scale) AS value"))
        .groupBy("home")
        .agg(F.expr("sort_array(collect_list(struct(place, value))).value AS centre"))
        .filter("exists(centre, x -> x <> 0)")
    )
    is_member = make_scalar_udf(
        hashed.sparkSession, partial(_is_within_half_angle, min_cosine), "boolean"
    )
    members = materialize(
        lookup_join(clustered, centroids, ["home"], "inner", spread_by="id").select(
            "id",
            "copies",
            "home",
            is_member(F.struct("vector", "centre")).alias("is_member"),
        )
    ).filter("is_member")
    totals = members.groupBy("home").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    return lookup_join(members, totals, ["home"], "inner", spread_by="id").selectExpr(
        "id", "root", "total - copies AS links"
    )


def _is_within_half_angle(min_cosine: float, pair: dict) -> bool:
    vector, centroid = _normalize_vectors(pa.array([pair["vector"], pair["centre"]]))
    return bool(vector @ centroid >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN)


def _find_cross_clique_links(
    hashed: DataFrame,
    cliques: DataFrame,
    hashing: StableHashing,
    min_cosine: float,
    slice_rows: int,
) -> DataFrame:
    """Return links not covered by :func:`_find_cliques`, in the same schema. Ids may repeat."""
    vectors = lookup_join(
        hashed, cliques.selectExpr("id", "root AS component"), ["id"], "left"
    )
    sketches = vectors.selectExpr(
        "id", "component", "sketch", "posexplode(buckets) AS (table_no, bucket)"
    )
    find_candidates = partial(_find_tile_candidates, _max_hamming_distance(min_cosine))
    candidate_buckets = (
        map_tiles(sketches, slice_rows, find_candidates, ["id", "table_no", "bucket"])
        .groupBy("id")
        .agg(F.collect_set(F.struct("table_no", "bucket")).alias("wanted"))
    )
    entries = lookup_join(vectors, candidate_buckets, ["id"], "inner").selectExpr(
        "id", "component", "copies", "vector", "inline(wanted)"
    )
    find_links = partial(_find_tile_links, hashing, min_cosine)
    return map_tiles(entries, slice_rows, find_links, ["id", "root", "links"])


def _max_hamming_distance(min_cosine: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold almost never exceeds."""
    p_flip = math.acos(min_cosine) / math.pi
    distance = _SKETCH_BITS + 1
    p_tail = 0.0
    while p_tail <= _SKETCH_FALSE_NEGATIVE_RATE:
        distance -= 1
        n_combinations = math.comb(_SKETCH_BITS, distance)
        p_tail += (
            n_combinations
            * p_flip**distance
            * (1 - p_flip) ** (_SKETCH_BITS - distance)
        )
    return distance


def _find_tile_candidates(
    most_flips: int,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    bits = np.unpackbits(np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8))
    signs = 2 * bits.reshape(len(tile), -1).astype(np.float32) - 1
    is_candidate = wanted & (
        signs[left] @ signs[right].T >= _SKETCH_BITS - 2 * most_flips
    )
    indices = np.union1d(
        left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
    )
    yield tuple(tile[name].to_numpy()[indices] for name in ("id", "table_no", "bucket"))


def _find_tile_links(
    hashing: StableHashing,
    min_cosine: float,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the id, tile-local component root and link count of each linked vector.

    A pair is counted only in the first table where it collides, so the counts can be summed.
    """
    unit_vectors = _normalize_vectors(tile["vector"])
    rows, columns = np.nonzero(
        wanted & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
    )
    if not len(rows):
        return
    matched_indices, endpoints = np.unique(
        [left[rows], right[columns]], return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    for earlier_buckets in hashing.buckets(unit_vectors[matched_indices]).T[
        : tile["table_no"][0].as_py()
    ]:
        is_new = earlier_buckets[src] != earlier_buckets[dst]
        src, dst = src[is_new], dst[is_new]

    ids = tile["id"].to_numpy()[matched_indices]
    copies = tile["copies"].to_numpy()[matched_indices]
    n_links = np.bincount(src, copies[dst], len(ids))
    n_links += np.bincount(dst, copies[src], len(ids))
    yield ids[n_links > 0], find_component_roots(ids, src, dst)[n_links > 0], n_links[
        n_links > 0
    ]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_parts(hashing: StableHashing, dimensions: int) -> tuple[np.ndarray, ...]:
    """Generate the random hash parameters locally from the seed to avoid a broadcast."""
    rng = np.random.default_rng([hashing.seed, dimensions])
    total_projections = hashing.tables * hashing.projections
    return (
        rng.standard_normal((dimensions, total_projections)),
        rng.random(total_projections),
        rng.integers(-(2**63), 2**63, total_projections),
        rng.integers(-(2**63), 2**63, hashing.tables),
        rng.standard_normal((dimensions, _SKETCH_BITS)),
    )
