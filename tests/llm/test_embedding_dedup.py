"""Test embedding deduplication against a full cosine similarity matrix."""

import math

import numpy as np
import pytest

from editpulse.llm.embedding_dedup import StableHashing, group_similar_embeddings
from editpulse.session import default_settings
from tests.helpers import NO_BROADCASTS, collect_sorted_tuples
from tests.llm.corpora import connected_component_ids, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("vectors", [100, 10**6, 10**9])
def test_lsh_meets_target_recall_at_threshold_across_dataset_sizes(vectors):
    rng = np.random.default_rng(0)
    unit_vectors = normalize(rng.normal(size=(1000, 64)))
    hashing = StableHashing.planned(vectors, 0.9, recall=0.999)
    bucket_keys = hashing.buckets(unit_vectors)
    assert (
        bucket_keys == hashing.buckets(rotate_to_cosine(rng, unit_vectors, 0.9))
    ).any(axis=1).mean() >= 0.99
    assert (bucket_keys[1:] == bucket_keys[:-1]).mean() <= max(2 * 256 / vectors, 1e-4)


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"])
def test_link_counts_and_groups_match_brute_force_on_skewed_data(
    side_by_side, settings
):
    def check(spark, settings):
        rng = np.random.default_rng(1)
        base = normalize(rng.normal(size=(200, 32)))
        neighbors = rotate_to_cosine(rng, base[:40], 0.9001)
        cluster = rotate_to_cosine(rng, np.repeat(base[-1:], 200, axis=0), 0.99)
        parts = [
            base,
            neighbors,
            rotate_to_cosine(rng, neighbors, 0.91),
            rotate_to_cosine(rng, base[40:80], 0.8999),
            cluster,
        ]
        vectors = rng.permutation(
            np.vstack([*parts, cluster[:1].repeat(30, axis=0), 3 * base[:5]])
        )
        adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
            len(vectors), dtype=bool
        )
        component_ids = connected_component_ids(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        )
        embeddings_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
        with default_settings(spark, settings):
            actual = collect_sorted_tuples(
                group_similar_embeddings(embeddings_df, recall=0.99999, slice_rows=64)
            )
        assert actual == [
            (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
            for n in component_ids
        ]

    side_by_side(check)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    valid_vectors = [[1e-320, 0.0], [1e300, 1e299], [1.0, 0.0, 0.0]]
    rows = [
        *enumerate(valid_vectors + invalid_vectors * 2),
        (0, valid_vectors[0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "id vector digest kept n_links"
    )
    assert collect_sorted_tuples(group_similar_embeddings(embeddings_df)) == [
        (None, 0, None, True),
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((n, 0, n, True) for n in range(2, 15)),
    ]
