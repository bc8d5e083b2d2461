"""Test token counts against the reference tokenizer libraries."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer as Library

from editpulse.llm import queries
from editpulse.llm.token_counts import (
    LengthTable,
    TokenCounter,
    Tokenizer,
    build_length_table,
    with_token_counts,
)
from editpulse.llm.vocabularies import get_vocabulary_path
from tests.helpers import read_table_rows, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    with_conflicting_columns,
)

BYTE_LEVEL_VOCABULARY = queries.COUNTING_VOCABULARY


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer(get_vocabulary_path(name))


@cache
def counter(name: str) -> TokenCounter:
    return TokenCounter(
        tokenizer(name), LengthTable([("the", 1)], slots=8), cache_entries=4
    )


@cache
def library_count(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(get_vocabulary_path(name)))
        return lambda text: len(model.encode(text or ""))
    hf_tokenizer = Library.from_file(str(get_vocabulary_path(name)))
    return lambda text: len(
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n", "the", "'s", *EDGE_CASE_TEXTS[1:9]])
    )
)
def test_summed_pre_token_lengths_match_reference_count(name, parts):
    assert counter(name)("".join(parts)) == library_count(name)("".join(parts))


def test_hash_collision_keeps_more_frequent_pre_token():
    table = LengthTable([("long", 300), ("first", 2), ("second", 3)], slots=1)
    assert table.lengths(["second", "first", "long", "unknown"]).tolist() == [
        0,
        2,
        0,
        0,
    ]


def test_length_table_stores_only_repeated_pre_tokens(spark):
    table = build_length_table(
        make_documents(spark, ["once qzx qzx"]), tokenizer(BYTE_LEVEL_VOCABULARY)
    )
    assert table.lengths([" qzx", "once"]).tolist() == [
        library_count(BYTE_LEVEL_VOCABULARY)(" qzx"),
        0,
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "A very long text. " * 50_000]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "n_tokens piece count"
    )
    counts_df = with_token_counts(docs_df, tokenizer(BYTE_LEVEL_VOCABULARY))
    assert counts_df.columns == docs_df.columns
    expected = list(enumerate(map(library_count(BYTE_LEVEL_VOCABULARY), texts)))
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == expected


def test_token_counting_does_not_shuffle(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts_df = with_token_counts(
        docs_df, tokenizer(BYTE_LEVEL_VOCABULARY), table=LengthTable([], 1)
    )
    assert "Exchange" not in physical_plan(counts_df)


def test_token_counts_query_matches_reference_for_every_document(spark, data_dir):
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row in read_table_rows(data_dir, "documents")
        for count in [library_count(BYTE_LEVEL_VOCABULARY)(row["text"])]
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, data_dir)) == sorted(
        expected
    )
