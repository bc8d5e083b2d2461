"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import random
from functools import cache
from hashlib import sha256
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from editpulse.llm import bpe, queries
from editpulse.llm.bpe import BacktrackingEncoder, Encoder, with_decoded, with_token_ids
from editpulse.llm.vocabularies import (
    read_ranks,
    build_tiktoken_encoding,
    get_vocabulary_path,
)
from tests.helpers import read_table_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@cache
def ranks() -> dict[bytes, int]:
    return read_ranks(get_vocabulary_path(queries.ENCODING_VOCABULARY))


@cache
def encoders():
    return Encoder(ranks()), build_tiktoken_encoding(ranks()).encode_ordinary


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text()
    | st.text("abeinrst é.'\n0", max_size=200)
    | st.sampled_from(EDGE_CASE_TEXTS[1:])
)
def test_encoding_matches_tiktoken(text):
    encode, reference_encode = encoders()
    assert encode(text).tolist() == reference_encode(text)


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabulary_with_unreachable_tokens_matches_tiktoken(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    vocabulary = BYTE_VOCABULARY | {
        token: 256 + rank for rank, token in enumerate(tokens)
    }
    encode = Encoder(vocabulary)
    reference = build_tiktoken_encoding(vocabulary)
    for _ in range(100):
        text = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert encode(text).tolist() == reference.encode_ordinary(text)


def test_long_word_is_encoded_in_linear_time():
    word = "".join(random.Random(0).choices("aeinrst", k=20_000))
    with patch.object(bpe, "_stay_apart", wraps=bpe._stay_apart) as spy:
        BacktrackingEncoder(ranks(), cache_entries=0)(word)
    assert 0 < spy.call_count < 2 * len(word)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Encoder({b"a": 0})


def test_edge_case_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Ein sehr langer Text über Äpfel. " * 50_000,
        *map(str, range(1500)),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "token_ids decoded")
    decoded_df = with_decoded(with_token_ids(docs, ranks()), ranks())
    assert collect_sorted_tuples(decoded_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, encoders()[1](text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [-1], [256], [200]]
    df = spark.createDataFrame(
        enumerate(token_id_lists), "n int, token_ids array<int>"
    ).coalesce(1)
    decoded = [
        value
        for _, value in collect_sorted_tuples(
            with_decoded(df, BYTE_VOCABULARY), "n", "decoded"
        )
    ]
    assert decoded == [b"hi", b"", None, None, None, None, b"\xc8"]


def test_round_trip_query_hashes_every_document(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = encoders()[1](row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(queries.token_round_trips(spark, data_dir)) == sorted(
        expected
    )
