"""Test the queries against reference SQL and empty tables, and the pipeline end to end."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from editpulse.llm import queries
from editpulse.llm.vocabularies import (
    read_ranks,
    build_tiktoken_encoding,
    get_vocabulary_path,
)
from tests.helpers import assert_same, collect_dicts, read_table_rows
from tests.llm.corpora import physical_plan

TABLES = ("documents", "embeddings", "pages", "benchmark", "conversations")
QUERIES_WITH_SQL = [
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.near_duplicates,
]
QUERIES_WITHOUT_SQL = [
    corpus_pipeline.run,
    queries.token_counts,
    queries.formatted_chats,
    queries.page_texts,
    queries.secret_findings,
    queries.document_languages,
    queries.token_round_trips,
    queries.document_licenses,
]


@pytest.fixture(scope="module")
def empty_corpus(data_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(side_by_side, data_dir, query):
    def check(spark, query):
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            expected = connection.sql(
                queries.load_reference_sql(query)
            ).to_arrow_table()
        assert_same(query(spark, data_dir), expected)

    side_by_side(check)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL + QUERIES_WITH_SQL)
def test_query_runs_on_empty_tables(side_by_side, empty_corpus, query):
    def check(spark, query):
        assert query(spark, empty_corpus).collect() == []

    side_by_side(check)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, data_dir, tmp_path
):
    items = read_table_rows(data_dir, "benchmark")
    contaminated_text = max((item["text"] for item in items), key=len)
    clean_docs = {}
    for row in read_table_rows(data_dir, "documents"):
        # Reversing the word order preserves the language but avoids benchmark overlap.
        words = [word for word in row["text"].split() if word.isalpha()][::-1]
        if len(set(words)) > 100 and all(
            len(set(words) - seen) > 50 for seen in clean_docs
        ):
            clean_docs[frozenset(words)] = {
                **row,
                "text": " ".join(words),
                "n_chars": 0,
            }
    first, second, *rest = clean_docs.values()
    # The password is fake test data.
    doc_with_secret = {
        **second,
        "text": second["text"] + " password = correct.horse.battery",
    }
    texts_to_drop = [
        first["text"],
        first["text"] + " extra",
        contaminated_text,
        "1 2 3",
        None,
    ]
    rows = [first, doc_with_secret, *rest]
    rows += [
        {**first, "doc_id": 10**9 + n, "text": text, "lang": None}
        for n, text in enumerate(texts_to_drop)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(items), tmp_path / "benchmark.parquet")

    redacted = second["text"] + " password = [REDACTED]"
    expected = [first, {**second, "text": redacted, "n_chars": len(redacted)}, *rest]
    encoding = build_tiktoken_encoding(
        read_ranks(get_vocabulary_path(queries.ENCODING_VOCABULARY))
    )
    for row in expected:
        row["token_ids"] = encoding.encode_ordinary(row.pop("text"))
        row["n_tokens"] = len(row["token_ids"])
    assert (
        collect_dicts(corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id"))
        == expected
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.document_licenses]
)
def test_query_plan_has_no_python_udfs_or_cross_joins(
    spark, data_root, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(physical_plan(query(spark, str(data_root / "sf0.001"))))
    assert len(plans) > 2
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
