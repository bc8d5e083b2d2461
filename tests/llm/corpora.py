"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n  x  ",
    "It's they'll 'S ''re don't",
    "naïve café İSTANBUL ΟΔΟΣ ß 中文字符 🙂👩‍👩‍👧 ١٢٣",
    "a<|endoftext|>b  <|endoftext|> <|endoftext",
    "\x00\x01\x1c\x1f\x85\xa0\u2028 \ufeff",
    "letters of a recent Unicode version: a\u0558!b \U000323b0x 1\U00011de0",
    "a" * 5000,
    " " * 3000 + "end",
    "twice",
    "twice",
]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``. IDs default to each text's index."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(2)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.selectExpr("*", *(f"'clutter' AS {name}" for name in names.split()))


def random_words(rng: random.Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def connected_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
