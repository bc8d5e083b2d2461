"""Vocabulary loading and pre-tokenization (splitting text into independently encoded pieces).

Files are read on the driver and broadcast to the executors.
"""

import base64
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import chain, islice
from pathlib import Path

import regex
import tiktoken

# Standard byte-level pre-tokenization: contractions, letters, numbers, symbols, whitespace.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LETTER_OR_NUMBER = r"[\p{L}\p{N}]"

_PLACEHOLDER_SYMBOL = "\ufffd"
_PIECES_PER_LIST = 1 << 18


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tiktoken_encoding(
    ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN
) -> tiktoken.Encoding:
    """Build a tiktoken encoding from ``ranks``, without special tokens."""
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


class PreTokenizer:
    """Splits text by a pattern exactly as a tokenizer library does.

    A library may use an older Unicode version than the ``regex`` module and treat newer letters as
    symbols. ``known_letters`` takes a text and returns the letters and numbers it recognizes.
    """

    def __init__(self, pattern: str, known_letters: Callable[[str], str]) -> None:
        self._pattern = regex.compile(pattern)
        self._too_new = _too_new(known_letters)

    def __call__(self, text: str) -> Iterator[list[str]]:
        """Yield the pre-tokens in order, in batches of bounded size regardless of text length."""
        masked = (
            text if text.isascii() else self._too_new.sub(_PLACEHOLDER_SYMBOL, text)
        )
        if len(text) <= _PIECES_PER_LIST and masked == text:
            yield self._pattern.findall(text, concurrent=False)
            return
        pieces = (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        )
        while batch := list(islice(pieces, _PIECES_PER_LIST)):
            yield batch


def letters_known_to_tiktoken(text: str) -> str:
    """Return the characters in ``text`` that tiktoken classifies as letters or numbers."""
    encoding = build_tiktoken_encoding(
        {bytes([byte]): byte for byte in range(256)}, LETTER_OR_NUMBER
    )
    return encoding.decode(encoding.encode_ordinary(text))


@cache
def _too_new(known_letters: Callable[[str], str]) -> re.Pattern:
    code_points = array("I", chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    letters = "".join(
        regex.findall(f"{LETTER_OR_NUMBER}+", code_points.tobytes().decode("utf-32"))
    )
    unknown = set(map(ord, letters)) - set(map(ord, known_letters(letters)))
    if not unknown:
        return re.compile("(?!)")
    starts = sorted(
        code_point for code_point in unknown if code_point - 1 not in unknown
    )
    ends = sorted(code_point for code_point in unknown if code_point + 1 not in unknown)
    ranges = "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
    # One wide range rules out most characters before the many narrow ones are tried.
    return re.compile(f"[{chr(starts[0])}-{chr(ends[-1])}](?<=[{ranges}])")
