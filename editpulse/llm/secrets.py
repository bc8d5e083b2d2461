"""Secret detection using known patterns and a tokenizer-based randomness check.

A vocabulary trained on text averages three or more characters per token on words and names, but
fewer than two on a random key. A long sequence of key characters with a low characters-per-token
ratio is therefore reported, unless it is a digest or an identifier, which are just as random but
not confidential.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tasks import make_scalar_udf, sanitize_text
from editpulse.llm.vocabularies import build_tiktoken_encoding

# Regex-detected secret kinds, mapped to (pattern, minimum length). Group 1 captures the secret.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_WHOLE_MATCH, _SECRET = 0, 1

# Digests and identifiers: hexadecimal and decimal numbers, UUIDs, ULIDs, integrity and content ids.
_ALLOWLISTED_FORMAT = re.compile(
    r"(?:0x)?[0-9a-fA-F_/+-]+"
    r"|.*[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}.*"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|sha(?:1|256|384|512)-.+"
    r"|Qm[1-9A-HJ-NP-Za-km-z]{44}|bafy[a-z2-7]{50,}"
)
_ALLOWLISTED_LABEL = re.compile(
    r"(?:md5|sha-?\d+|hash|digest|checksum|etag|fingerprint|integrity|base64|\bh1)\W{1,4}\Z",
    re.IGNORECASE,
)
_LABEL_LOOKBEHIND_CHARS = 16
_IDENTIFIER_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# Split identifiers on symbols and case changes, but not on digits alone, which keys also contain.
_WORD_BREAK = re.compile(r"[+/_=-]|(?<=[a-z])[0-9]*+(?=[A-Z])|(?=[A-Z][a-z])")
_MIN_WORD_CHARS, _MAX_WORD_CHARS = 3, 19
_CHARS_PER_IDENTIFIER_PART = 3.5
_IDENTIFIER_VOWEL_RATIO = 0.25


class Span(NamedTuple):
    """The location of a secret, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class Scanner:
    """Detects secrets in a single text.

    A sequence of at least ``min_chars`` key characters is classified as ``random`` if it averages
    fewer than ``max_chars_per_token`` under the vocabulary ``ranks``. Sequences already fully
    covered by pattern matches are not reported again.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        min_chars: int = 20,
        max_chars_per_token: float = 2.0,
    ) -> None:
        self._ranks = dict(ranks)
        self._max_chars_per_token = max_chars_per_token
        self._candidate = re.compile(
            rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}"
        )

    def spans(self, text: str) -> list[Span]:
        """Return all secret spans, sorted by start offset and then by ``SECRET_KINDS`` order."""
        return self._find(text, _WHOLE_MATCH)

    def redact(self, text: str, placeholder: str) -> str | None:
        """Return the text with secrets replaced by ``placeholder``, or None if it has none.

        Overlapping or adjacent secrets share one placeholder. The name in an assignment is not
        confidential and is preserved.
        """
        parts, position = [], 0
        for _, start, end in self._find(text, _SECRET):
            if start > position or not parts:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None

    @cached_property
    def _encoding(self):
        return build_tiktoken_encoding(self._ranks)

    def _find(self, text: str, group: int) -> list[Span]:
        """Return sorted spans of all kinds, using capture ``group`` for pattern matches."""
        matches = [
            (kind, match)
            for kind, (pattern, min_chars) in SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[_SECRET]) >= min_chars
        ]
        spans = [Span(kind, *match.span(group)) for kind, match in matches]
        if random_spans := list(self._random_runs(text)):
            covered = bytearray(len(text))
            for start, end in (match.span(_SECRET) for _, match in matches):
                covered[start:end] = b"\1" * (end - start)
            spans += [
                span for span in random_spans if 0 in covered[span.start : span.end]
            ]
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def _random_runs(self, text: str) -> Iterator[Span]:
        for match in self._candidate.finditer(text):
            value, start = match[0], match.start()
            is_allowlisted = (
                _ALLOWLISTED_FORMAT.fullmatch(value)
                or _ALLOWLISTED_LABEL.search(
                    text, max(0, start - _LABEL_LOOKBEHIND_CHARS), start
                )
                or _looks_like_identifier(value)
            )
            if not is_allowlisted and len(
                value
            ) < self._max_chars_per_token * self._tokens(value):
                yield Span(RANDOM_KIND, *match.span())

    def _tokens(self, value: str, chunk_size: int = 1024) -> int:
        """Count tokens in chunks, because tiktoken takes quadratic time on a single long word."""
        chunks = (
            value[start : start + chunk_size]
            for start in range(0, len(value), chunk_size)
        )
        return sum(map(len, map(self._encoding.encode_ordinary, chunks)))


def with_secrets(docs: DataFrame, scanner: Scanner, text: str = "text") -> DataFrame:
    """Add ``secrets``, the array of spans found in each full text (empty for null or empty text).

    An ``assign`` span runs from the keyword to the end of the value. Spans of different kinds may
    overlap. All rows are preserved, including duplicates, and no shuffle is required.
    """
    spans_schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    scan_udf = make_scalar_udf(docs.sparkSession, scanner.spans, spans_schema)
    return docs.withColumn("secrets", scan_udf(sanitize_text(text)))


def redact_secrets(
    docs: DataFrame,
    scanner: Scanner,
    text: str = "text",
    placeholder: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Redact secrets in the ``text`` column and update the ``length`` column, if present.

    All rows are preserved. Rows with null text or no secrets are unchanged.
    """
    redact = partial(scanner.redact, placeholder=placeholder)
    redacted = make_scalar_udf(docs.sparkSession, redact, "string")(sanitize_text(text))
    updates = {text: redacted, length: F.length(redacted)}
    return docs.withColumns(
        {
            name: F.coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def _looks_like_identifier(value: str) -> bool:
    """Check if a string consists of pronounceable words and numbers, like a path or a variable."""
    lengths = [len(word) for word in _WORD_BREAK.split(value) if not word.isdigit()]
    if (
        sum(length >= _MIN_WORD_CHARS for length in lengths) < 2
        or max(lengths) > _MAX_WORD_CHARS
    ):
        return False
    parts = _IDENTIFIER_PART.findall(value)
    letters = "".join(filter(str.isalpha, parts))
    vowel_count = sum(map(letters.lower().count, "aeiou"))
    has_long_parts = sum(map(len, parts)) >= _CHARS_PER_IDENTIFIER_PART * len(parts)
    return has_long_parts and vowel_count >= _IDENTIFIER_VOWEL_RATIO * len(letters)
