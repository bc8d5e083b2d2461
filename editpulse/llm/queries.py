"""Queries that run each operator on a full table in a corpus directory with production settings.

Large outputs such as token ids and spans are reported as counts and digests, which makes runs cheap
to store and compare. Vocabulary files are loaded from ``tokenizer_dir``, which defaults to
``$TOKENIZER_DIR``.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.bpe import with_decoded, with_token_ids
from editpulse.llm.chat import render_conversations
from editpulse.llm.decontamination import compute_benchmark_overlap
from editpulse.llm.embedding_dedup import group_similar_embeddings
from editpulse.llm.extraction import fit_extractor, with_main_text
from editpulse.llm.language import (
    LanguageModel,
    fit_dictionaries,
    is_held_out,
    with_language,
)
from editpulse.llm.licenses import scan_licenses
from editpulse.llm.minhash import MinHash, group_near_duplicates
from editpulse.llm.secrets import RANDOM_KIND, SECRET_PATTERNS, Scanner, with_secrets
from editpulse.llm.tables import read_repartitioned, read_table
from editpulse.llm.token_counts import Tokenizer, with_token_counts
from editpulse.llm.vocabularies import read_ranks, get_vocabulary_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
SCANNING_VOCABULARY = "byte_bpe_50k.tiktoken"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
NEAR_DEDUP_CONFIG = MinHash(min_percent=85, shingle_words=5)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    tokenizer = Tokenizer(get_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir))
    return with_token_counts(
        read_repartitioned(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML after a minimum-cost repair of its role sequence."""
    return render_conversations(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using a model trained on pages with article markup."""
    model = fit_extractor(read_table(spark, data_dir, "pages"))
    return with_main_text(
        read_repartitioned(spark, data_dir, "pages"), model
    ).selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's secret spans and counts by kind, without the secret values."""

    def count_secrets(kind: str) -> Column:
        return F.expr(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    scanner = Scanner(
        read_ranks(get_vocabulary_path(SCANNING_VOCABULARY, tokenizer_dir))
    )
    pattern_matches = F.filter("secrets", lambda span: span.kind != RANDOM_KIND)
    return with_secrets(
        read_repartitioned(spark, data_dir, "documents"), scanner
    ).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on the 75% training split."""
    training_df = read_table(spark, data_dir, "documents").filter(~is_held_out())
    model = LanguageModel(fit_dictionaries(training_df))
    return with_language(
        read_repartitioned(spark, data_dir, "documents"), model
    ).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's matches (cosine similarity >= 0.9) and its duplicate group."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute digests of each document's token ids and of the bytes they decode to."""
    ranks = read_ranks(get_vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir))
    encoded_df = with_token_ids(read_repartitioned(spark, data_dir, "documents"), ranks)
    return with_decoded(encoded_df, ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(_join_with_commas(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and the benchmark items matched."""
    docs_df = read_repartitioned(spark, data_dir, "documents")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return compute_benchmark_overlap(
        docs_df, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(_join_with_commas(item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.85 over five-word shingles)."""
    return group_near_duplicates(
        read_repartitioned(spark, data_dir, "documents"), NEAR_DEDUP_CONFIG
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_repartitioned(spark, data_dir, "documents"))


def load_reference_sql(query: Callable[..., DataFrame]) -> str:
    """Load a query's brute-force DuckDB reference SQL. Requires a matching file in ``sql``."""
    return (resources.files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        "utf-8"
    )


def _join_with_commas(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")
