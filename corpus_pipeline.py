"""Corpus preprocessing: language ID, near-dedup, decontamination, secret redaction and BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.bpe import with_token_ids
from editpulse.llm.decontamination import drop_contaminated
from editpulse.llm.language import (
    LanguageModel,
    drop_rejected,
    fit_dictionaries,
    is_held_out,
)
from editpulse.llm.minhash import MinHash, drop_near_duplicates
from editpulse.llm.queries import ENCODING_VOCABULARY, SCANNING_VOCABULARY
from editpulse.llm.secrets import Scanner, redact_secrets
from editpulse.llm.tables import read_repartitioned, read_table
from editpulse.llm.vocabularies import read_ranks, get_vocabulary_path
from editpulse.sources.scratch import materialize

# With 20 MinHash collections, a pair at the similarity threshold is found with probability 0.9996.
NEAR_DEDUP_CONFIG = MinHash(min_percent=80, shingle_words=5, collections=20)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit dictionaries on the corpus's own labels and drop documents of uncertain language."""
    return drop_rejected(
        docs, LanguageModel(fit_dictionaries(docs.filter(~is_held_out())))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for the redacted documents."""
    scanner = Scanner(read_ranks(get_vocabulary_path(SCANNING_VOCABULARY)))
    return redact_secrets(docs, scanner, length="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    encoded = with_token_ids(docs, read_ranks(get_vocabulary_path(ENCODING_VOCABULARY)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory and return the cleaned, tokenized documents.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir``, so losing an
    executor never causes an earlier stage to be recomputed.
    """
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
