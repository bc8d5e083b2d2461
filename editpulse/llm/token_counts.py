"""Token counting with a two-tier lookup of pre-token lengths.

A tokenizer encodes each pre-token independently, so a text's token count is the sum of its
pre-tokens' encoded lengths. Frequent pre-tokens are looked up in a compact broadcast hash table; the
rest are encoded by the tokenizer library and cached per worker. Counting runs map-side, so
pre-tokens are never shuffled.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from editpulse.llm.tasks import (
    BoundedCache,
    iter_slices,
    make_scalar_udf,
    prepare_workers,
    sanitize_text,
)
from editpulse.llm.vocabularies import BYTE_LEVEL_PATTERN, PreTokenizer

_SAMPLE_TASKS = 8
_WORD_SEPARATOR = re.compile(r"(?<=[\w.,;:!?]) (?=\w)")
_PROBE_TEXT = "Count these words, 12 of them:  twice über\n the end. Do they add up?"


class Tokenizer:
    """Wraps a ``tokenizers`` (``.json``) or SentencePiece (``.model``) file for pre-tokenization.

    A plain byte-level tokenizer splits text by its own pattern and around its special tokens. Any
    other splits on single spaces between words, and is rejected if that changes the token count of
    a probe text.
    """

    def __init__(self, path: Path | str) -> None:
        self._content = Path(path).read_bytes()
        self._is_json = Path(path).suffix == ".json"
        self._splitter = None
        config = json.loads(self._content) if self._is_json else {}
        if _is_plain_byte_level(config):
            self._splitter = PreTokenizer(
                BYTE_LEVEL_PATTERN, _filter_recognized_letters
            )
            specials = sorted(
                (token["content"] for token in config["added_tokens"]), key=len
            )
            self._specials = re.compile(
                f"({'|'.join(map(re.escape, specials[::-1])) or '(?!)'})"
            )
        count_tokens = self.load()
        if sum(map(count_tokens, chain(*self.pre_tokens(_PROBE_TEXT)))) != count_tokens(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"the tokenizer {path} does not encode words independently"
            )

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """Yield batches of pre-tokens whose token counts sum to that of the full text."""
        if self._splitter is None:
            yield _WORD_SEPARATOR.split(text)
            return
        for idx, part in enumerate(self._specials.split(text)):
            yield from [[part]] if idx % 2 else self._splitter(part)

    def load(self) -> Callable[[str], int]:
        """Return a library-backed token counter that does not add special tokens, truncate or pad."""
        if not self._is_json:
            model = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda text: len(model.encode(text))
        hf_tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return lambda text: len(hf_tokenizer.encode(text, add_special_tokens=False))


class LengthTable:
    """A direct-mapped hash table from pre-tokens to their encoded lengths, at nine bytes per slot.

    Each slot stores a 64-bit hash instead of the text. On a slot collision the more frequent
    pre-token is stored, and the other falls back to the second tier.
    """

    def __init__(
        self, most_frequent_first: Sequence[tuple[str, int]], slots: int
    ) -> None:
        entries = [
            (piece, length) for piece, length in most_frequent_first if length < 256
        ]
        hashes = _hashes([piece for piece, _ in entries])
        used_slots, first_indices = np.unique(hashes % slots, return_index=True)
        self._hashes = np.zeros(slots, np.uint64)
        self._lengths = np.zeros(slots, np.uint8)
        self._hashes[used_slots] = hashes[first_indices]
        self._lengths[used_slots] = [entries[idx][1] for idx in first_indices]

    def lengths(self, pieces: Sequence[str]) -> np.ndarray:
        """Return the encoded length of each pre-token, or 0 if it is not in the table."""
        hashes = _hashes(pieces)
        slots = hashes % len(self._hashes)
        return self._lengths[slots] * (self._hashes[slots] == hashes)


class TokenCounter:
    """Counts tokens by table lookup, falling back to the tokenizer behind a bounded cache."""

    def __init__(
        self, tokenizer: Tokenizer, table: LengthTable, cache_entries: int
    ) -> None:
        self._tokenizer = tokenizer
        self._table = table
        self._cache_entries = cache_entries

    @cached_property
    def _encoded_length(self) -> Callable[[str], int]:
        return BoundedCache(self._tokenizer.load(), self._cache_entries).__getitem__

    def __call__(self, text: str) -> int:
        return sum(map(self._count, self._tokenizer.pre_tokens(text)))

    def _count(self, pieces: list[str]) -> int:
        lengths = self._table.lengths(pieces)
        misses = map(pieces.__getitem__, np.flatnonzero(lengths == 0).tolist())
        return int(lengths.sum()) + sum(map(self._encoded_length, misses))


def build_length_table(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    max_entries: int = 1 << 16,
    sample_size: int = 4000,
) -> LengthTable:
    """Build a table of the top ``max_entries`` pre-tokens in about ``sample_size`` documents.

    Sampling only affects which tier serves a pre-token, never the token count. A fixed number of
    tasks each emit their ``max_entries`` most frequent pre-tokens, so the data collected to the
    driver does not grow with the corpus.
    """

    def count_top_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for doc_text in chain.from_iterable(iter_slices(batch.column(0))):
                counts.update(chain.from_iterable(tokenizer.pre_tokens(doc_text)))
        if repeated := [
            entry for entry in counts.most_common(max_entries) if entry[1] > 1
        ]:
            yield pa.record_batch(
                list(map(list, zip(*repeated))), names=["piece", "count"]
            )

    prepare_workers(docs.sparkSession)
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.select(text).sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    texts = sample.select(sanitize_text(text).alias("text"))
    counts = Counter()
    for piece, count in texts.mapInArrow(
        count_top_pieces, "piece string, count bigint"
    ).collect():
        counts[piece] += count
    count_tokens = tokenizer.load()
    entries = [
        (piece, count_tokens(piece)) for piece, _ in counts.most_common(max_entries)
    ]
    return LengthTable(entries, slots=4 * max_entries)


def with_token_counts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    table: LengthTable | None = None,
    cache_entries: int = 650_000,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text (0 for null or empty text).

    All rows are preserved, including duplicates. If ``table`` is omitted, it is built from ``docs``.
    """
    table = table or build_length_table(docs, tokenizer, text)
    count_udf = make_scalar_udf(
        docs.sparkSession, TokenCounter(tokenizer, table, cache_entries), "bigint"
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text(text)))


def _hashes(pieces: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, pieces)), np.uint64, len(pieces)
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
    )


def _filter_recognized_letters(text: str) -> str:
    non_alphanumeric = tokenizers.Regex(r"[^\p{L}\p{N}]+")
    return tokenizers.normalizers.Replace(non_alphanumeric, "").normalize_str(text)
