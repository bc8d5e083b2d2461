"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each document gets a few small
collections of minhashes, and every pair of collections forms a table key (Andoni and Indyk, 2006):
20 collections of 4 give 190 tables with keys of 8 minhashes, from 80 minhashes instead of 1,520.

Documents that share a key are candidates, and every match is verified on the full shingle sets.
Bucket sizes are not capped, yet large duplicate clusters never expand to one row per pair:

1. Documents with identical shingle sets are deduplicated before bucketing.
2. Candidates are grouped by the minimum document id they share a bucket with, and each group is
   compared in blocks. This connects nearly all of a cluster in linear time.
3. Only buckets that still span several components are searched further, using a lossless sketch
   filter. If two blocks may contain a cross-block match, only the documents involved are compared.
4. If such a bucket is larger than a block, its documents are first rebucketed by their rarest
   shingles (prefix filtering; Xiao, Wang, Lin and Yu, 2008). This loses no matches, and documents
   that share only common boilerplate, too little to meet the threshold, are never paired.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from editpulse.llm.shingles import (
    may_be_similar,
    build_parity_sketch,
    select_prefix_members,
    build_shingle_set,
    find_similar_pairs,
)
from editpulse.llm.tasks import map_groups, make_scalar_udf, with_struct_fields
from editpulse.llm.tiles import map_tiles, find_component_roots
from editpulse.operators.graphs import connected_components, relabel_components
from editpulse.operators.skew import lookup_join
from editpulse.sources.scratch import materialize

_SIGNATURE_SCHEMA = (
    "struct<size: bigint, digest: binary, halves: array<bigint>, sketch: binary>"
)
_SHINGLES_PER_STEP = 8192
_SHINGLES_PER_BLOCK_ROW = 1000
_NUM_REPRESENTATIVES = 8
_IS_MIXED_BUCKET = "min(component) < max(component) AND min(home) < max(home)"


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``min_percent``. They are candidates if any two of the ``collections`` agree on all
    their ``minhashes``. ``block_rows`` bounds per-task memory and never affects the results.
    """

    min_percent: int = 85
    shingle_words: int = 5
    collections: int = 20
    minhashes: int = 4
    seed: int = 0
    block_rows: int = 512

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair becomes a candidate (by default 0.99999 at 0.85)."""
        collision_prob = similarity**self.minhashes
        n = self.collections
        return (
            1
            - (1 - collision_prob) ** n
            - n * collision_prob * (1 - collision_prob) ** (n - 1)
        )

    def signature(self, text: bytes | None) -> tuple:
        """Return the shingle set's size, digest, half keys (one per collection) and sketch."""
        shingles = build_shingle_set(text or b"", self.shingle_words)
        if not len(shingles):
            return 0, None, None, None
        multipliers, increments, mix_weights = self._random_parts
        chunk_starts = range(0, len(shingles), _SHINGLES_PER_STEP)
        minhashes = np.minimum.reduce(
            [
                (multipliers * shingles[i : i + _SHINGLES_PER_STEP] + increments).min(
                    axis=1
                )
                for i in chunk_starts
            ]
        )
        half_keys = (
            (minhashes * mix_weights.ravel())
            .reshape(self.collections, -1)
            .sum(axis=1)
            .view(np.int64)
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            half_keys,
            build_parity_sketch(shingles),
        )

    @cached_property
    def _random_parts(self) -> np.ndarray:
        shape = (3, self.collections * self.minhashes, 1)
        return np.random.default_rng(self.seed).integers(
            0, 2**64, shape, np.uint64
        ) | np.uint64(1)


def group_near_duplicates(
    docs_df: DataFrame,
    config: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    For each row, returns ``doc_id``, ``n_shingles`` (shingle set size), ``component_id`` (minimum
    id in the component) and ``kept`` (whether the row has that id). Rows with null text, no words
    or a null id never match and are kept. Duplicate rows get identical results.
    """
    texts_df = docs_df.select(
        F.col(doc_id).cast("bigint").alias("id"),
        F.col(text).cast("string").cast("binary").alias("text"),
    )
    signature_udf = make_scalar_udf(
        docs_df.sparkSession, config.signature, _SIGNATURE_SCHEMA
    )
    signatures_df = materialize(
        with_struct_fields(texts_df, signature_udf("text")).drop("text")
    )
    unique_sets_df = materialize(
        signatures_df.filter("id IS NOT NULL AND size > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", "halves", "sketch")),
        )
    )
    entries_df = materialize(_find_shared_buckets(unique_sets_df))
    candidates_df = materialize(
        lookup_join(
            texts_df, _assign_blocks(entries_df, config), ["id"], "inner"
        ).distinct()
    )

    blocks_df = candidates_df.selectExpr(
        "explode(blocks) AS block", "id AS node", "text"
    )
    labels_df = candidates_df.selectExpr("id AS node", "id AS component").distinct()
    labels_df = materialize(
        relabel_components(labels_df, _find_verified_components(blocks_df, config))
    )
    labelled_df = lookup_join(
        candidates_df, labels_df.withColumnRenamed("node", "id"), ["id"], "inner"
    )
    cross_block_df = materialize(
        _build_cross_block_candidates(entries_df, labelled_df, unique_sets_df, config)
    )
    if not cross_block_df.isEmpty():
        cross_block_texts_df = lookup_join(
            labelled_df, cross_block_df, ["id"], "inner"
        ).selectExpr("block", "component AS node", "text")
        labels_df = relabel_components(
            labels_df, _find_verified_components(cross_block_texts_df, config)
        )

    components_df = (
        lookup_join(
            unique_sets_df, labels_df.withColumnRenamed("node", "id"), ["id"], "left"
        )
        .filter("copies > 1 OR component < id")
        .selectExpr("digest", "coalesce(component, id) AS least")
    )
    digests_df = signatures_df.select("id", "size", "digest")
    return lookup_join(
        digests_df, components_df, ["digest"], "left", spread_by="id"
    ).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "if(least < id, least, id) AS component_id",
        "coalesce(least >= id, true) AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    Unmatched rows are all kept, except that duplicate rows with the same id are kept only once.
    """
    duplicate_ids_df = materialize(
        group_near_duplicates(docs_df, config, doc_id, text)
        .filter("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    keyed_df = docs_df.select(
        F.col(doc_id).cast("bigint").alias("id"), F.struct("*").alias("row")
    )
    retained_df = lookup_join(
        keyed_df, duplicate_ids_df.select("id"), ["id"], "left_anti"
    )
    repeated_ids_df = duplicate_ids_df.filter("kept").select("id")
    if not repeated_ids_df.isEmpty():
        deduplicated_df = (
            lookup_join(keyed_df, repeated_ids_df, ["id"], "left_semi")
            .groupBy("id", F.xxhash64(F.col("row")[text]))
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        retained_df = retained_df.unionByName(deduplicated_df.select("id", "row"))
    return retained_df.select("row.*")


def _find_shared_buckets(unique_sets_df: DataFrame) -> DataFrame:
    """Return the entries of LSH buckets with multiple sets, with the bucket's min id as ``least``.

    Two keys can collide only if both halves do, so keys are built from shared half keys only.
    Most documents therefore produce one narrow row per collection rather than one per table.
    """
    half_keys_df = unique_sets_df.select(
        "id", "size", F.explode("halves").alias("half")
    )
    shared_half_keys_df = (
        half_keys_df.groupBy("half").count().filter("count > 1").select("half")
    )
    bucket_keys_expr = """flatten(transform(halves, (one, place) ->
        transform(slice(halves, place + 2, size(halves)), other -> xxhash64(one, other))))"""
    entries_df = materialize(
        lookup_join(
            half_keys_df, shared_half_keys_df, ["half"], "left_semi", spread_by="id"
        )
        .groupBy("id", "size")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .filter("size(halves) > 1")
    ).selectExpr("id", "size", f"explode({bucket_keys_expr}) AS bucket")
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("id").alias("least"), F.count("*").alias("sets")
    )
    return lookup_join(
        entries_df,
        buckets_df.filter("sets > 1").drop("sets"),
        ["bucket"],
        "inner",
        "id",
    )


def _assign_blocks(entries_df: DataFrame, config: MinHash) -> DataFrame:
    """Assign each candidate a primary block (``home``) and all the ``blocks`` it is compared in.

    Candidates are grouped by ``leader``, the minimum id they share a bucket with. Large groups are
    split into blocks by row and shingle count. The leader and a few random representatives are
    replicated to every block, which connects the blocks without comparing them pairwise.
    """
    leaders_df = entries_df.groupBy("id", "size").agg(F.min("least").alias("leader"))
    large_groups_df = (
        leaders_df.groupBy("leader")
        .agg(F.count("*").alias("members"), F.sum("size").alias("shingles"))
        .selectExpr(
            "leader",
            "members",
            f"ceil((members + shingles / {_SHINGLES_PER_BLOCK_ROW}) / {config.block_rows}) AS parts",
        )
        .filter("parts > 1")
    )
    is_representative = f"parts > 1 AND (id = leader OR pmod(xxhash64(1, id), members) < {_NUM_REPRESENTATIVES})"
    all_blocks_expr = (
        "transform(sequence(0L, parts - 1), part -> xxhash64(leader, part))"
    )
    return (
        lookup_join(leaders_df, large_groups_df, ["leader"], "left", spread_by="id")
        .selectExpr(
            "*", "xxhash64(leader, pmod(xxhash64(id), coalesce(parts, 1))) AS home"
        )
        .selectExpr(
            "id",
            "size",
            "home",
            f"if({is_representative}, {all_blocks_expr}, array(home)) AS blocks",
        )
    )


def _build_cross_block_candidates(
    entries_df: DataFrame,
    labelled_df: DataFrame,
    unique_sets_df: DataFrame,
    config: MinHash,
) -> DataFrame:
    """Return a ``block`` per pair of primary blocks, with each ``id`` that may match across it."""
    assignments_df = materialize(
        labelled_df.select("id", "size", "component", "home").distinct()
    )
    labelled_entries_df = lookup_join(
        entries_df, assignments_df, ["id", "size"], "inner"
    )
    mixed_buckets_df = materialize(
        labelled_entries_df.groupBy("bucket")
        .agg(
            F.expr(f"{_IS_MIXED_BUCKET} AS is_mixed"),
            F.expr(f"count(*) > {config.block_rows} AS is_crowded"),
        )
        .filter("is_mixed")
    )
    search_entries_df = lookup_join(
        labelled_entries_df,
        mixed_buckets_df.filter("NOT is_crowded"),
        ["bucket"],
        "left_semi",
        "id",
    )
    oversized_buckets_df = mixed_buckets_df.filter("is_crowded")
    if not oversized_buckets_df.isEmpty():
        members_df = lookup_join(
            entries_df, oversized_buckets_df, ["bucket"], "left_semi", spread_by="id"
        )
        member_docs_df = lookup_join(
            labelled_df,
            members_df.select("id", "size").distinct(),
            ["id", "size"],
            "inner",
        )
        rebucketed_df = _build_prefix_filter_buckets(
            materialize(member_docs_df), config
        )
        search_entries_df = search_entries_df.select(rebucketed_df.columns).union(
            rebucketed_df
        )
    sketches_df = materialize(
        search_entries_df.groupBy(assignments_df.columns)
        .agg(F.collect_set("bucket").alias("buckets"))
        .join(unique_sets_df.select("id", "size", "sketch"), ["id", "size"])
    ).select(*assignments_df.columns, "sketch", F.explode("buckets").alias("bucket"))
    find_candidates = partial(_find_tile_candidates, config.min_percent)
    return (
        map_tiles(
            sketches_df, config.block_rows, find_candidates, ["id", "home", "other"]
        )
        .selectExpr(
            "id", "xxhash64(least(home, other), greatest(home, other)) AS block"
        )
        .distinct()
    )


def _build_prefix_filter_buckets(docs_df: DataFrame, config: MinHash) -> DataFrame:
    """Rebucket ``docs_df`` by prefix filtering so that every matching pair shares a bucket.

    A pair is found in the bucket of its rarest shared shingle, so rarer shingles of either set
    cannot be in the intersection. A document is excluded from a bucket if too few shingles remain
    to match even the smallest set in it. Buckets are keyed by their minimum id, which merges the
    many near-identical buckets produced by a shared passage.
    """
    label_cols = ["id", "component", "home"]

    def count_doc_frequencies(
        block: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        shingles, doc_freqs = np.unique(
            np.concatenate(_build_shingle_sets(block, config)), return_counts=True
        )
        yield np.full(len(shingles), block["home"][0].as_py()), shingles, doc_freqs

    def extract_prefixes(block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        docs = block.filter(block["id"].is_valid())
        counts = block.filter(block["id"].is_null())
        shared_shingles, indices = np.unique(
            counts["shingle"].to_numpy().view(np.uint64), return_index=True
        )
        doc_freqs = counts["holders"].to_numpy()[indices]
        for doc, shingles in zip(
            docs.select(label_cols).to_pylist(), _build_shingle_sets(docs, config)
        ):
            prefix, overlaps = select_prefix_members(
                shingles, shared_shingles, doc_freqs, config.min_percent
            )
            yield np.broadcast_arrays(*doc.values(), len(shingles), prefix, overlaps)

    doc_freqs_df = (
        map_groups(
            docs_df, ["home"], count_doc_frequencies, ["home", "shingle", "holders"]
        )
        .withColumn("holders", F.sum("holders").over(Window.partitionBy("shingle")))
        .filter("holders > 1")
    )
    blocks_df = docs_df.unionByName(doc_freqs_df, allowMissingColumns=True)
    prefixes_df = materialize(
        map_groups(
            blocks_df,
            ["home"],
            extract_prefixes,
            [*label_cols, "size", "shingle", "overlap"],
        )
    )
    buckets_df = (
        prefixes_df.groupBy("shingle")
        .agg(
            F.min("id").alias("bucket"),
            F.min("size").alias("smallest"),
            F.expr(f"{_IS_MIXED_BUCKET} AS is_mixed"),
        )
        .filter("is_mixed")
    )
    return (
        lookup_join(prefixes_df, buckets_df, ["shingle"], "inner", spread_by="id")
        .filter(f"100 * overlap >= {config.min_percent} * (size + smallest - overlap)")
        .select(*label_cols, "size", "bucket")
    )


def _find_tile_candidates(
    min_percent: int,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    wanted: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each document's id and primary block with every other block where it may match."""
    ids, sizes, primary_blocks = (
        tile[name].to_numpy() for name in ("id", "size", "home")
    )
    rows, columns = np.nonzero(
        wanted & np.not_equal.outer(primary_blocks[left], primary_blocks[right])
    )
    left_idx, right_idx = left[rows], right[columns]
    is_candidate = may_be_similar(
        tile["sketch"].to_pylist(), sizes, left_idx, right_idx, min_percent
    )
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]
    block_ids, block_codes = np.unique(primary_blocks, return_inverse=True)
    doc_block_mask = np.zeros((len(tile), len(block_ids)), bool)
    doc_block_mask[left_idx, block_codes[right_idx]] = doc_block_mask[
        right_idx, block_codes[left_idx]
    ] = True
    doc_idx, block_idx = np.nonzero(doc_block_mask)
    yield ids[doc_idx], primary_blocks[doc_idx], block_ids[block_idx]


def _find_verified_components(blocks_df: DataFrame, config: MinHash) -> DataFrame:
    """Verify pairs within each block on full shingle sets and return the connected components."""

    def find_edges(block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        if len(block) > 1:
            nodes = block["node"].to_numpy()
            roots = find_component_roots(
                nodes,
                *find_similar_pairs(
                    _build_shingle_sets(block, config), config.min_percent
                ),
            )
            yield roots[roots != nodes], nodes[roots != nodes]

    return connected_components(
        materialize(map_groups(blocks_df, ["block"], find_edges, ["a", "b"]))
    )


def _build_shingle_sets(block: pa.RecordBatch, config: MinHash) -> list[np.ndarray]:
    return [
        build_shingle_set(text or b"", config.shingle_words)
        for text in block["text"].to_pylist()
    ]
