"""Compression-based language identification.

Each language is represented by a zstandard raw-content dictionary, which is simply sample text in
that language. A document is compressed with every dictionary, and the smallest output determines
its language. If the margin over the runner-up is too small, the document is rejected as uncertain.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tasks import make_scalar_udf, sanitize_text, with_struct_fields

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"
# Search thoroughly for short (syllable-length) matches and minimize frame overhead.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 4,
    "hash_log": 18,
    "chain_log": 18,
    "window_log": 20,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}
_LETTER = regex.compile(r"\p{L}")
_NON_LETTERS_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)
)


class Prediction(NamedTuple):
    lang_pred: str
    score: float
    rejected: bool


class LanguageModel:
    """Language classifier backed by one compression dictionary per language.

    Text is compressed in chunks of ``chunk_bytes`` so that long documents match against the
    dictionary rather than their own earlier content. The score is the fraction of bytes the best
    language saves over the second best (or over no dictionary, for a single-language model).
    Predictions scoring below ``min_margin`` are rejected.
    """

    def __init__(
        self,
        dictionaries: Mapping[str, bytes],
        min_margin: float = 0.02,
        chunk_bytes: int = 4096,
    ) -> None:
        self.dictionaries = dict(dictionaries)
        self.min_margin = min_margin
        self.chunk_bytes = chunk_bytes

    def __call__(self, text: str) -> Prediction:
        if not self.dictionaries or not _LETTER.search(text):
            return Prediction(UNDETERMINED, 0.0, True)
        data = _normalize_text(text)
        step = self.chunk_bytes
        chunks = [data[start : start + step] for start in range(0, len(data), step)]
        sizes = [sum(map(len, map(compress, chunks))) for compress in self._compressors]
        languages = list(self.dictionaries)
        best_idx = min(range(len(languages)), key=sizes.__getitem__)
        margin = max(0.0, 1 - sizes.pop(best_idx) / min(sizes))
        return Prediction(languages[best_idx], margin, margin < self.min_margin)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_compressors"
        }

    @cached_property
    def _compressors(self) -> list:
        """One compressor per language, plus a no-dictionary baseline if there is only one."""
        parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        dictionaries = []
        for content in self.dictionaries.values():
            dictionaries.append(
                zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            )
            dictionaries[-1].precompute_compress(compression_params=parameters)
        return [
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            ).compress
            for dictionary in dictionaries + [None] * (len(dictionaries) == 1)
        ]


def fit_dictionaries(
    training_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_docs: int = 256,
    excerpt_chars: int = 1024,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary per language from excerpts of at most ``sample_docs`` documents each.

    Texts are hashed into ``sample_docs`` buckets per language, keeping the minimum hash in each.
    The sample is therefore bounded, needs one pass with partial aggregation, and is unaffected by
    duplicates or row order. Excerpts can start anywhere in a text, so shared headers are not
    overrepresented. Rows with a null language or no letters are ignored. Languages are ordered by
    descending frequency, so prediction ties resolve to the most frequent one.
    """
    excerpts_df = training_df.filter(
        F.col(lang).isNotNull() & sanitize_text(text).rlike(r"\p{L}")
    ).select(
        F.col(lang).cast("string").alias("lang"),
        F.xxhash64(text).alias("hash"),
        _sample_excerpt(sanitize_text(text), excerpt_chars).alias("excerpt"),
    )
    max_rows = max_languages * sample_docs
    sample_rows = (
        excerpts_df.groupBy("lang", F.pmod("hash", F.lit(sample_docs)))
        .agg(F.min_by("excerpt", "hash"), F.count("*"))
        .take(max_rows + 1)
    )
    excerpts_by_lang = defaultdict(list)
    doc_counts = defaultdict(int)
    for language, _, excerpt, count in sorted(sample_rows):
        excerpts_by_lang[language].append(_normalize_text(excerpt))
        doc_counts[language] += count
    if len(excerpts_by_lang) > max_languages:
        raise ValueError(f"the column {lang} holds more than {max_languages} languages")
    by_frequency = sorted(excerpts_by_lang, key=lambda language: -doc_counts[language])
    return {language: b"".join(excerpts_by_lang[language]) for language in by_frequency}


def with_language(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Classify each full text and add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` columns.

    Rejected texts still get their best-scoring language. Texts that are null or have no letters,
    and all texts if the model has no languages, are rejected as ``und`` with score 0. All rows are
    preserved, including duplicates, and no shuffle is needed.
    """
    return with_struct_fields(
        docs_df,
        make_scalar_udf(docs_df.sparkSession, model, _PREDICTION_SCHEMA)(
            sanitize_text(text)
        ),
    )


def drop_rejected(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`with_language` rejects, preserving the input schema."""
    return docs_df.filter(
        ~make_scalar_udf(docs_df.sparkSession, model, _PREDICTION_SCHEMA)(
            sanitize_text(text)
        ).rejected
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _sample_excerpt(text: Column, max_chars: int) -> Column:
    """Extract up to ``max_chars`` characters at a hash-derived offset.

    If that excerpt has no letters, start from the first letter of the text instead.
    """
    num_offsets = F.greatest(F.length(text) - max_chars + 1, F.lit(1))
    # Hash twice so that the offset is independent of the text's sampling bucket.
    start = F.pmod(F.xxhash64(F.xxhash64(text)), num_offsets).cast("int") + 1
    excerpt = F.substring(text, start, max_chars)
    fallback = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{max_chars - 1}}}", 0)
    return F.when(excerpt.rlike(r"\p{L}"), excerpt).otherwise(fallback)


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and delimit its words with single spaces.

    ASCII digits and punctuation are removed because they carry no language signal.
    """
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )
