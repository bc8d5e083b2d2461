"""Test secret detection and redaction. All keys, passwords and digests are fake test data."""

import random
import re
import string
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from editpulse.llm import queries
from editpulse.llm.secrets import Scanner, redact_secrets, with_secrets
from editpulse.llm.vocabularies import (
    read_ranks,
    build_tiktoken_encoding,
    get_vocabulary_path,
)
from tests.helpers import read_table_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

KEY = "q7Zx2LmV9tRb4KcW8nYd1HsP"


@pytest.fixture(scope="module")
def scanner() -> Scanner:
    return Scanner(read_ranks(get_vocabulary_path(queries.SCANNING_VOCABULARY)))


def pattern_matches_by_brute_force(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('🙂 Token" = "0123456789abcdef"', [("assign", 2, 28), ("hex", 12, 28)]),
        ("password: elevenchars, API_KEY=twelve.chars", [("assign", 23, 43)]),
        ("token=token : abcdefghijklmnop", []),
        ("ſecret=abcdefghijklmnop", []),
        ("AKIA0123456789ABC AKIA0123456789ABCD", [("access", 18, 36)]),
        (f"Bearer {KEY}.", [("random", 7, 31)]),
        (f"secret={KEY}", [("assign", 0, 31)]),
    ],
)
def test_scanner_returns_expected_spans(scanner, text, expected):
    assert scanner.spans(text) == expected


def test_reports_full_assignment_and_redacts_only_the_value(scanner):
    # The password is fake test data.
    text = "é db_PassWd : 'open.sesame.123' end"
    assert scanner.spans(text) == [("assign", 5, 30)]
    assert scanner.redact(text, "***") == "é db_PassWd : '***' end"


@pytest.mark.parametrize(
    "text",
    [
        "123e4567-e89b-12d3-a456-426614174000",
        "commit 9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
        f'integrity="sha384-{KEY}{KEY}"',
        f"SHA256:{KEY}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean getHTTP2ResponseCodeOrNull",
        "/usr/lib/x86_64-linux-gnu/libssl Donaudampfschifffahrtsgesellschaft",
        "-" * 80,
    ],
)
def test_digests_identifiers_and_words_are_not_flagged(scanner, text):
    assert scanner.spans(text) == []


def test_detects_random_keys_without_false_positives_in_prose(scanner, data_dir):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits + "+/"
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 64))) for _ in range(500)]
    is_detected = [
        scanner.spans(f"use {key} here") == [("random", 4, 4 + len(key))]
        for key in keys
    ]
    assert sum(is_detected) >= 0.98 * len(keys)
    for row in read_table_rows(data_dir, "documents"):
        assert scanner.spans(row["text"]) == pattern_matches_by_brute_force(row["text"])


@pytest.mark.parametrize("length", [20, 32])
@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_lowercase, string.ascii_uppercase, string.ascii_uppercase + "234567"],
)
def test_detects_single_case_keys_by_token_count_regardless_of_vowels(
    scanner, alphabet, length
):
    # The keys are fake test data.
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    encoding = build_tiktoken_encoding(
        read_ranks(get_vocabulary_path(queries.SCANNING_VOCABULARY))
    )
    detected_keys = [
        key
        for key in keys
        if scanner.spans(f"use {key} here") == [("random", 4, 4 + length)]
    ]
    assert detected_keys == [
        key for key in keys if length < 2 * len(encoding.encode_ordinary(key))
    ]
    assert len(detected_keys) >= 0.8 * len(keys)


def test_redaction_replaces_only_secrets_and_updates_length_of_changed_rows(
    spark, scanner
):
    raw_text = f"token=0123456789abcdefXYZ and {KEY}" + " more" * 200_000
    docs_df = with_conflicting_columns(
        make_documents(spark, [raw_text, *EDGE_CASE_TEXTS]), "secrets"
    ).selectExpr("*", "7L AS n")
    redacted_df = redact_secrets(docs_df, scanner, length="n")
    redacted_text = "token=[REDACTED] and [REDACTED]" + " more" * 200_000
    expected = [
        (n, "[REDACTED]", 10) if text == "a" * 5000 else (n, text, 7)
        for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n") == [
        (0, redacted_text, len(redacted_text)),
        *expected,
    ]
    assert with_secrets(redacted_df, scanner).filter("size(secrets) <> 0").isEmpty()


def test_secret_findings_query_reports_pattern_and_random_spans_separately(
    spark, tmp_path
):
    texts = [None, f'{KEY} token="0123456789abcdef" AKIA0123456789ABCD']
    pq.write_table(
        pa.table({"doc_id": [0, 1], "text": texts}), tmp_path / "documents.parquet"
    )
    pattern_spans = "assign:25:48,hex:32:48,access:50:68"
    assert collect_sorted_tuples(queries.secret_findings(spark, str(tmp_path))) == [
        (0, 0, 0, 0, sha256(b"").hexdigest(), "", 0),
        (
            1,
            1,
            1,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"random:0:24,{pattern_spans}",
            1,
        ),
    ]
