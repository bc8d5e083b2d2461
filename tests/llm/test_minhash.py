"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from editpulse.llm import tiles
from editpulse.llm.minhash import MinHash, drop_near_duplicates, group_near_duplicates
from editpulse.llm.shingles import (
    may_be_similar,
    build_parity_sketch,
    select_prefix_members,
    find_similar_pairs,
)
from editpulse.llm.tiles import map_tiles
from editpulse.session import default_settings
from tests.helpers import NO_BROADCASTS, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    connected_component_ids,
    with_conflicting_columns,
    random_words,
)


def groups_by_brute_force(texts: list[str | None]) -> list[tuple]:
    sequences = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(s[n : n + 5]) for n in range(max(len(s) - 4, 1))} - {()}
        for s in sequences
    ]
    edges = [
        (m, n)
        for (m, left), (n, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 85 * (len(left) + len(right) - overlap)
    ]
    component_ids = connected_component_ids(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def make_corpus() -> list[str | None]:
    """Build large near-threshold clusters, a transitive chain, a shared passage and edge cases."""
    rng = random.Random(0)
    original, passage, chain_words, boundary_words = (
        random_words(rng, n) for n in (150, 60, 300, 104)
    )
    sequences = [original] * 20 + [
        boundary_words,
        boundary_words[:89],
        boundary_words[16:],
    ]
    for _ in range(150):
        edit_positions = rng.sample(range(150), rng.randint(1, 4))
        sequences.append(
            [
                random_words(rng, 1)[0] if n in edit_positions else w
                for n, w in enumerate(original)
            ]
        )
    sequences += [passage + random_words(rng, rng.randint(1, 30)) for _ in range(80)]
    sequences += [chain_words[::-1][:104] + random_words(rng, 9) for _ in range(60)]
    sequences += [chain_words[start : start + 100] for start in range(0, 200, 6)]
    texts = [" ".join(sequence) for sequence in sequences] + [
        *EDGE_CASE_TEXTS,
        "TWICE\n",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_groups_match_brute_force_across_block_sizes(side_by_side, block_rows):
    def check(spark, block_rows):
        texts = make_corpus()
        with default_settings(spark, NO_BROADCASTS if block_rows == 16 else {}):
            groups_df = group_near_duplicates(
                make_documents(spark, texts), MinHash(block_rows=block_rows)
            )
            assert collect_sorted_tuples(groups_df) == groups_by_brute_force(texts)

    side_by_side(check)


def test_prunes_large_below_threshold_cluster_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    minhash = MinHash(block_rows=16)
    sequences = []
    original = random_words(rng, 104)
    for n in range(400):
        sequences.append(original + random_words(rng, 12))
        if n % 10 == 0:
            sequences.append(sequences[-1][:-2] + random_words(rng, 2))
    texts = [" ".join(sequence) for sequence in sequences]
    row_counts = []
    original_map_groups = tiles.map_groups

    def count_and_map(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(tiles, "map_groups", count_and_map)
    groups_df = group_near_duplicates(make_documents(spark, texts), minhash)
    assert collect_sorted_tuples(groups_df) == groups_by_brute_force(texts)
    assert 0 < sum(row_counts) < 20 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(random_words(random.Random(0), 200_000))
    texts = [long_text, long_text + " more", "same", "same", "same", None, None, "same"]
    docs_df = make_documents(spark, texts, ids=[2, 1, 3, 3, 4, 5, 6, None])
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "id row size kept digest")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (n, "clutter") for n in (None, 1, 3, 5, 6)
    ]


def test_candidate_rate_at_threshold_matches_theoretical_recall():
    rng = random.Random(0)
    minhash = MinHash(collections=6)
    candidate_count = 0
    for _ in range(1000):
        sequence = random_words(rng, 104)
        left_keys, right_keys = (
            minhash.signature(" ".join(s).encode())[2]
            for s in (sequence, sequence[:89])
        )
        candidate_count += (left_keys == right_keys).sum() >= 2
    assert candidate_count / 1000 == pytest.approx(minhash.recall(0.85), abs=0.03)
    assert MinHash().recall(0.85) > 0.9998


@pytest.mark.parametrize("size", [20, 140, 1100, 40_000])
def test_sketch_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 2 * size, np.uint64)
    sets = [hashes[:size], hashes[: size * 85 // 100], hashes[size // 4 :][:size]]
    sizes = np.array([len(s) for s in sets])
    sketches = [build_parity_sketch(s) for s in sets]
    is_candidate = may_be_similar(
        sketches, sizes, np.array([0, 0]), np.array([1, 2]), 85
    )
    assert is_candidate.tolist() == [True, False]


@pytest.mark.parametrize("min_percent", [50, 85, 100])
def test_prefix_filter_keeps_similar_pairs_and_bounds_their_overlap(min_percent):
    rng = np.random.default_rng(0)
    hashes = np.sort(rng.integers(0, 2**64, 20, np.uint64))
    sets = [hashes[rng.random(20) < fraction] for fraction in np.linspace(0, 1.1, 150)]
    shared_hashes, frequencies = np.unique(np.concatenate(sets), return_counts=True)
    prefixes = [
        dict(zip(*select_prefix_members(s, shared_hashes, frequencies, min_percent)))
        for s in sets
    ]
    pairs = [
        (m, n) for m, n in zip(*find_similar_pairs(sets, min_percent)) if len(sets[m])
    ]
    assert pairs
    for m, n in pairs:
        overlap_bounds = [
            min(prefixes[m][s], prefixes[n][s])
            for s in prefixes[m].keys() & prefixes[n]
        ]
        assert max(overlap_bounds) >= len(np.intersect1d(sets[m], sets[n]))


def test_tiles_have_bounded_size_and_emit_each_unconnected_pair_once(spark):
    def emit_pairs(tile, left, right, pair_mask):
        assert len(tile) <= 40
        for row, column in np.argwhere(pair_mask):
            yield np.sort(tile["id"].to_numpy()[[left[row], right[column]]]).reshape(
                2, 1
            )

    entries_df = spark.range(105).selectExpr(
        "id", "id div 100 AS bucket", "if(id < 70, 0L, NULL) AS component"
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = Counter(
            collect_sorted_tuples(
                map_tiles(entries_df, 10, emit_pairs, ["one", "other"])
            )
        )
    expected = [
        (m, n)
        for m, n in combinations(range(105), 2)
        if m // 100 == n // 100 and n >= 70
    ]
    assert actual == Counter(expected)
