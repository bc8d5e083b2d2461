"""Linear-time byte-level BPE using longest-prefix matching with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes, so merges need not be replayed. A pyahocorasick trie finds the longest token at
each position, and the encoder falls back to shorter ones until one is compatible with the previous
token. Dead-end positions are never revisited, which keeps the running time linear in the length of
the text.
"""

from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial
from math import inf

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tasks import BoundedCache, make_scalar_udf, sanitize_text
from editpulse.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    PreTokenizer,
    letters_known_to_tiktoken,
)

# Sentinel characters outside Latin-1, so they cannot occur in any token.
_BETWEEN_TOKENS, _UNKNOWN = "\u0100", "\u0101"


class BacktrackingEncoder:
    """Encodes one pre-token. Tokens are matched as Latin-1 text, one character per byte."""

    def __init__(self, ranks: Mapping[bytes, int], cache_entries: int) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        # Reserve the first id past the vocabulary for the empty token.
        self._empty = max(ranks.values()) + 1
        self._texts = [""] * (self._empty + 1)
        self._next_shorter = array("i", [self._empty]) * len(self._texts)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ranks.items():
            self._texts[rank], longest_id = token, self._empty
            # Each trie node stores the id of the longest token that is a prefix of its path.
            for end in range(1, len(token) + 1):
                self._next_shorter[rank], longest_id = longest_id, self._ranks.get(
                    token[:end], longest_id
                )
                self._automaton.add_word(token[:end], longest_id)
        self._lengths = list(map(len, self._texts))
        self._reach = max(self._lengths)
        self._compatible = BoundedCache(
            partial(_stay_apart, self._ranks, self._texts), cache_entries
        )

    def __call__(self, piece: str) -> bytes:
        """Return the token ids of a pre-token as packed 32-bit integers."""
        data = piece.encode().decode("latin-1")
        exact_match_id = self._ranks.get(data)
        return array(
            "i", self._tokens(data) if exact_match_id is None else [exact_match_id]
        ).tobytes()

    def _tokens(self, data: str) -> list[int]:
        automaton = self._automaton
        compatible = self._compatible
        lengths = self._lengths
        next_shorter = self._next_shorter
        empty_id = self._empty
        # The leading empty token forces a check that the first token is reachable by merges.
        tokens, dead_ends, position = [empty_id], set(), 0
        while lookahead := data[position : position + self._reach]:
            token = automaton.get(lookahead[: automaton.longest_prefix(lookahead)])
            while (
                position + lengths[token] in dead_ends
                or not compatible[tokens[-1] * empty_id + token]
            ):
                token = next_shorter[token]
                while token == empty_id:
                    dead_ends.add(position)
                    position -= lengths[tokens[-1]]
                    token = next_shorter[tokens.pop()]
            tokens.append(token)
            position += lengths[token]
        return tokens[1:]


class Encoder:
    """Encodes text like tiktoken without special tokens. Lookup tables are built lazily."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = BYTE_LEVEL_PATTERN,
        cache_entries: int = 340_000,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._cache_entries = cache_entries
        self._split = PreTokenizer(pattern, letters_known_to_tiktoken)

    @cached_property
    def _encode_piece(self) -> Callable[[str], bytes]:
        return BoundedCache(
            BacktrackingEncoder(self._ranks, self._cache_entries), self._cache_entries
        ).__getitem__

    def __call__(self, text: str) -> np.ndarray:
        packed_ids = (
            b"".join(map(self._encode_piece, pieces)) for pieces in self._split(text)
        )
        return np.frombuffer(b"".join(packed_ids), np.int32)


def with_token_ids(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full text, or an empty array if null or empty.

    All rows are preserved, including duplicates, and no shuffle is needed.
    """
    encode_udf = make_scalar_udf(
        docs_df.sparkSession, Encoder(ranks, pattern), "array<int>"
    )
    return docs_df.withColumn("token_ids", encode_udf(sanitize_text(text)))


def with_decoded(
    rows: DataFrame, ranks: Mapping[bytes, int], ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes decoded from each array of token ids.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokens_by_id = {rank: token.decode("latin-1") for token, rank in ranks.items()}
    serialized_vocab = _BETWEEN_TOKENS.join(
        tokens_by_id.get(rank, _UNKNOWN) for rank in range(max(tokens_by_id) + 1)
    )
    # Spark constant-folds this into a single array, so decoding stays in the JVM.
    tokens = F.split(F.lit(serialized_vocab), _BETWEEN_TOKENS)
    latin1_text = F.array_join(
        F.transform(ids, lambda rank: F.get(tokens, rank)), "", _UNKNOWN
    )
    decoded = F.when(
        ~F.col("decoded").contains(_UNKNOWN), F.encode("decoded", "ISO-8859-1")
    )
    return rows.withColumn("decoded", latin1_text).withColumn("decoded", decoded)


def _stay_apart(vocabulary: Mapping[str, int], texts: Sequence[str], pair: int) -> bool:
    """Return whether merging two tokens' bytes, lowest rank first, yields the same two tokens.

    ``pair`` packs both token ids into one integer to keep the cache small and lookups fast.
    """
    left, right = (texts[token] for token in divmod(pair, len(texts) - 1))
    get_rank = vocabulary.get
    parts = list(left + right)
    ranks = [
        get_rank(part + next_part, inf) for part, next_part in zip(parts, parts[1:])
    ]
    boundary_idx = len(left) - 1
    while (min_rank := min(ranks, default=inf)) < inf:
        merge_idx = ranks.index(min_rank)
        if merge_idx == boundary_idx:
            return False
        boundary_idx -= merge_idx < boundary_idx
        parts[merge_idx] += parts.pop(merge_idx + 1)
        del ranks[merge_idx]
        if merge_idx > 0:
            ranks[merge_idx - 1] = get_rank(
                parts[merge_idx - 1] + parts[merge_idx], inf
            )
        if merge_idx < len(ranks):
            ranks[merge_idx] = get_rank(parts[merge_idx] + parts[merge_idx + 1], inf)
    return len(parts) == 1 + bool(left)
