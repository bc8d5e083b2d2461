"""Test benchmark overlap detection against a brute-force n-gram search."""

import random
import re

import pytest

from editpulse.llm.decontamination import (
    Winnowing,
    compute_benchmark_overlap,
    drop_contaminated,
)
from editpulse.session import default_settings
from tests.helpers import NO_BROADCASTS, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    random_words,
)


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def overlap_by_brute_force(text: str | None, items: list[str | None]) -> tuple:
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(split, items)):
        length = min(len(item), 13)
        ngrams = {
            item[start : start + length] for start in range(len(item) - length + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark(spark, items, ids=None):
    return make_documents(spark, items, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("vocabulary", [2, 1000])
def test_overlap_matches_brute_force_across_item_lengths(side_by_side, vocabulary):
    def check(spark, vocabulary):
        rng = random.Random(vocabulary)
        lengths = range(1, 30) if vocabulary > 2 else range(9, 20)
        sequences = [random_words(rng, length, vocabulary) for length in lengths] + [
            ["la"] * 15
        ]
        items = [
            *map(" ".join, sequences),
            " ".join(sequences[-2]),
            None,
            "?!",
            "café İstanbul",
        ]
        texts = [*EDGE_CASE_TEXTS, "La, " * 12, "La, " * 40]
        for sequence in sequences * 4:
            excerpt = sequence[rng.randrange(3) :][: rng.choice([12, 13, 30])]
            padding = [
                random_words(rng, rng.choice([0, 1, 150]), vocabulary) for _ in range(2)
            ]
            texts.append(
                rng.choice([" ", "_", ",\n"])
                .join(padding[0] + excerpt + padding[1])
                .upper()
            )
        with default_settings(spark, NO_BROADCASTS if vocabulary == 2 else {}):
            rows = collect_dicts(
                compute_benchmark_overlap(
                    make_documents(spark, texts), make_benchmark(spark, items)
                )
            )
        assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
        for row in rows:
            hit_positions = [
                n
                for span in row["hit_spans"]
                for n in range(span["start"], span["end"])
            ]
            actual = row["n_words"], hit_positions, row["item_ids"], row["contaminated"]
            assert actual == overlap_by_brute_force(texts[row["doc_id"]], items)
            assert row["n_hit"] == len(hit_positions)

    side_by_side(check)


def test_drop_contaminated_applies_five_percent_threshold_and_preserves_columns(spark):
    rng = random.Random(0)
    item = random_words(rng, 13)
    sequences = [random_words(rng, n) + item for n in (247, 248, 248, 200_000, 0)] + [
        ["clean"]
    ]
    docs_df = make_documents(
        spark, list(map(" ".join, sequences)), ids=[1, 2, 2, 3, None, None]
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark(spark, [" ".join(item)], ids=[None]), "words length"
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(docs_df, "key row words contaminated"), benchmark_df
    )
    assert collect_sorted_tuples(clean_df, "doc_id", "key") == [
        (n, "clutter") for n in (None, 2, 2, 3)
    ]


def test_winnowing_keeps_about_a_quarter_of_the_hashes(spark):
    hashes_df = spark.range(1).selectExpr("sequence(1L, 20000L) AS hashes")
    (run_count,) = (
        Winnowing(13).with_runs(hashes_df, "runs").selectExpr("size(runs)").first()
    )
    assert run_count == pytest.approx(5000, rel=0.05)


def test_shared_prefix_reports_all_matching_items(spark):
    rng = random.Random(0)
    prefix = random_words(rng, 40)
    items, texts = (
        [" ".join([*prefix, f"{kind}{n}"]) for n in range(300)] for kind in "ab"
    )
    overlap_df = compute_benchmark_overlap(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert (
        collect_sorted_tuples(overlap_df, "n_words", "n_hit", "item_ids")
        == [(41, 40, list(range(300)))] * 300
    )
