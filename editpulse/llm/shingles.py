"""Word shingle sets, with prefix filters and sketches for comparing them by Jaccard similarity.

A shingle is represented by a 64-bit hash, and a set by the sorted array of its hashes.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_PRODUCT = 4096
_WORDS_PER_COMPARISON = 1 << 21


def build_shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``shingle_size`` words.

    A text with fewer words gives one shingle, or none if it is blank. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(words))):
        shingles ^= shingles >> 29
        shingles *= _HASH_MULTIPLIER
        shingles += hashes[offset : offset + num_shingles]
    shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first]


def find_similar_pairs(
    sets: Sequence[np.ndarray], min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs with a Jaccard similarity of at least ``min_percent``.

    Intersection sizes are computed from products of the membership matrix, which only needs columns
    for shingles that occur in more than one set.
    """
    sizes = np.array([len(members) for members in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    splits = np.flatnonzero(np.diff(columns // _COLUMNS_PER_PRODUCT)) + 1
    for rows, cols in zip(
        np.split(set_ids, splits), np.split(columns % _COLUMNS_PER_PRODUCT, splits)
    ):
        membership = np.zeros((len(sets), cols.max(initial=0) + 1), np.float32)
        membership[rows, cols] = 1
        intersection += (membership @ membership.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return np.nonzero(np.triu(100 * intersection >= min_percent * union, 1))


def select_prefix_members(
    members: np.ndarray,
    shared_shingles: np.ndarray,
    doc_freqs: np.ndarray,
    min_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix-filter members, rarest first, and an overlap upper bound for each.

    A member is in the prefix if it could be the rarest shingle shared with a similar set, and its
    bound is the largest intersection possible in that case. ``shared_shingles`` is the sorted array
    of shingles that occur in multiple sets, and ``doc_freqs`` holds their document frequencies.
    """
    indices = np.searchsorted(shared_shingles, members)
    indices = indices[indices < len(shared_shingles)]
    indices = indices[shared_shingles[indices] == members[: len(indices)]]
    by_frequency = shared_shingles[
        indices[np.argsort(doc_freqs[indices], kind="stable")]
    ]
    max_overlaps = np.arange(len(by_frequency), 0, -1)
    in_prefix = 100 * max_overlaps >= min_percent * len(members)
    return by_frequency[in_prefix], max_overlaps[in_prefix]


def build_parity_sketch(members: np.ndarray) -> bytes:
    """Build a bitmap of two to four bits per member, where each member flips the bit it hashes to.

    Common members cancel out, so the Hamming distance between two sketches is at most the size of
    the sets' symmetric difference (Mitzenmacher, Pagh and Pham, "Odd sketches", 2014).
    """
    num_bits = max(128, 2 << len(members).bit_length())
    counts = np.bincount(
        (members & np.uint64(num_bits - 1)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def may_be_similar(
    sketches: Sequence[bytes],
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Return a mask of the index pairs whose sizes and sketches allow ``min_percent`` similarity.

    The filter has no false negatives.
    """
    max_distance = (
        (sizes[left] + sizes[right]) * (100 - min_percent) // (100 + min_percent)
    )
    is_candidate = np.abs(sizes[left] - sizes[right]) <= max_distance
    widths = np.array([len(sketch) // 8 for sketch in sketches])
    min_widths = np.minimum(widths[left], widths[right])
    for width in np.unique(min_widths[is_candidate]):
        pairs = np.flatnonzero(is_candidate & (min_widths == width))
        is_used = np.zeros(len(sketches), bool)
        is_used[left[pairs]] = is_used[right[pairs]] = True
        folded = np.array(
            [_fold_sketch(sketches[idx], width) for idx in np.flatnonzero(is_used)]
        )
        row_idx = np.cumsum(is_used) - 1
        for chunk in np.array_split(
            pairs, len(pairs) * width // _WORDS_PER_COMPARISON + 1
        ):
            diff_bits = np.bitwise_count(
                folded[row_idx[left[chunk]]] ^ folded[row_idx[right[chunk]]]
            )
            is_candidate[chunk] = (
                diff_bits.sum(axis=1, dtype=np.int64) <= max_distance[chunk]
            )
    return is_candidate


def _fold_sketch(sketch: bytes, width: int) -> np.ndarray:
    """XOR-fold a sketch to ``width`` 64-bit words, as if it had been built at that width."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
