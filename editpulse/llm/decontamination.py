"""Benchmark decontamination with winnowing fingerprints, using only built-in Spark functions.

A window is a sequence of consecutive words in a benchmark item. Winnowing (Schleimer, Wilkerson and
Aiken, 2003) hashes all k-grams of a text and uses the minimum hash in each sliding window as its
fingerprint. Identical windows have identical fingerprints, so there are no false negatives, even
though adjacent windows usually share a fingerprint and only about one k-gram in four is kept.

Document fingerprints are prefiltered map-side with a bounded-size Bloom filter, and the few that
remain are joined to the benchmark fingerprints. Only documents with a hit are read again: each hit
is expanded to the windows that have that fingerprint, which are then verified by exact match.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.keys import document_key
from editpulse.operators.skew import lookup_join, with_bloom_filter_match
from editpulse.sources.scratch import materialize

# Word separators after lowercasing A-Z: every ASCII character except digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinting scheme that detects every shared span of at least ``guarantee`` words."""

    guarantee: int

    @property
    def gram_words(self) -> int:
        return max(min(self.guarantee, 3), (self.guarantee + 1) // 2)

    def with_minima(self, df: DataFrame) -> DataFrame:
        """Add the column ``minima``: the fingerprint of the span that starts at each word."""
        kgram_hashes = _apply_sliding_window(
            df.withColumn("minima", F.col("hashes")), self.gram_words, F.xxhash64
        )
        min_hashes = _apply_sliding_window(
            kgram_hashes, self.guarantee - self.gram_words + 1, F.least
        )
        n_spans = F.greatest(F.size("minima") - self.guarantee + 1, F.lit(0))
        return min_hashes.withColumn("minima", F.slice("minima", 1, n_spans))

    def with_runs(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add run-length encoded fingerprints, each with its ``first`` and ``last`` start index."""
        minima = F.col("minima")
        changes = F.col("changes")
        run_starts = F.filter(
            _index_range(F.size(minima)),
            lambda i: ~minima[i].eqNullSafe(F.get(minima, i - 1)),
        )
        runs = F.transform(
            changes,
            lambda first, i: F.struct(
                minima[first].alias("fingerprint"),
                first.alias("first"),
                (F.coalesce(F.get(changes, i + 1), F.size(minima)) - 1).alias("last"),
            ),
        )
        return (
            self.with_minima(df)
            .withColumn("changes", run_starts)
            .withColumn(output_col, runs)
        )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a matching window),
    ``item_ids`` (sorted ids of the matched items), ``hit_spans`` (word ranges ``[start, end)``)
    and ``contaminated`` (``n_hit`` is positive and at least ``min_percent`` percent of all words).

    Null or empty texts have no words and are clean, as is every document if the benchmark is empty.
    Rows are deduplicated by id and text. Items with a null id match but are not in ``item_ids``.
    """
    overlap = _compute_overlap(docs, benchmark, window_words, min_percent, doc_id, text)
    return overlap.select(F.col("key.id").alias("doc_id"), *overlap.drop("key").columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`compute_benchmark_overlap`, preserving all columns."""
    overlap = _compute_overlap(docs, benchmark, window_words, min_percent, doc_id, text)
    keyed_docs = docs.select(document_key(doc_id, text), F.struct("*").alias("row"))
    contaminated_keys = overlap.filter("contaminated").select("key")
    return lookup_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    texts = docs.select(document_key(doc_id, text), F.col(text).alias("text"))
    windows, levels = _build_benchmark_windows(benchmark, window_words)
    lengths = F.collect_set("length").alias("lengths")
    fingerprints = materialize(windows.groupBy("fingerprint").agg(lengths))
    runs = materialize(_find_candidate_runs(texts, fingerprints, levels))
    hits = (
        lookup_join(
            runs.filter("may_hit"),
            fingerprints,
            ["fingerprint"],
            "inner",
            spread_by="key",
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("first", "last", "lengths")).alias("hits"))
    )
    word_counts = runs.filter("is_first").select("key", "n_words").distinct()
    n_hit = F.aggregate(
        "hit_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return (
        lookup_join(word_counts, _verify_matches(texts, hits, windows), ["key"], "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("item_ids", "hit_spans")}
        )
        .withColumn("n_hit", n_hit.cast("bigint"))
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
        .select("key", "n_words", "n_hit", "item_ids", "hit_spans", "contaminated")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, list[Winnowing]]:
    """Return the distinct windows with fingerprints and ``item_ids``, and their winnowing levels.

    Short items need a smaller guarantee threshold. Window lengths of the same bit length share a
    level, so a text is winnowed at most four times for 13-word windows, or once if no item is short.
    """
    items = materialize(
        _with_words(benchmark.select("item_id", "text"))
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .drop("text")
    )
    lengths = [
        row.length
        for row in items.filter("length > 0").select("length").distinct().collect()
    ]
    min_lengths = {
        length.bit_length(): length for length in sorted(lengths, reverse=True)
    }
    levels = [Winnowing(length) for length in min_lengths.values()] or [
        Winnowing(window_words)
    ]

    length = F.col("length")
    item_windows = F.transform(
        _index_range(F.size("words") - length + 1),
        lambda start: F.struct(
            F.col("minima")[start].alias("fingerprint"),
            _window_text(start, length).alias("window"),
        ),
    )
    windows_by_level = [
        level.with_minima(
            items.filter(
                length.between(level.guarantee, (1 << level.guarantee.bit_length()) - 1)
            )
        ).select("item_id", "length", F.inline(item_windows))
        for level in levels
    ]
    windows = (
        reduce(DataFrame.unionByName, windows_by_level)
        .groupBy("window", "length", "fingerprint")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return materialize(windows), levels


def _find_candidate_runs(
    texts: DataFrame, fingerprints: DataFrame, levels: Sequence[Winnowing]
) -> DataFrame:
    """Find the runs that ``may_hit`` the benchmark ``fingerprints`` with a map-side Bloom filter.

    One ``is_first`` row per document is always kept to avoid recomputing its word count.
    """
    texts = _with_words(texts)
    run_cols = [f"runs_{level.guarantee}" for level in levels]
    for level, run_col in zip(levels, run_cols):
        texts = level.with_runs(texts, run_col)
    n_words = F.size("words").cast("bigint").alias("n_words")
    runs = (
        texts.select("key", n_words, F.concat(*run_cols).alias("runs"))
        .select("key", "n_words", F.posexplode_outer("runs").alias("place", "run"))
        .selectExpr("key", "n_words", "coalesce(place, 0) = 0 AS is_first", "run.*")
    )
    return with_bloom_filter_match(
        runs, fingerprints, ["fingerprint"], "may_hit"
    ).filter("may_hit OR is_first")


def _verify_matches(texts: DataFrame, hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify hits by exact match and return the matched item ids and spans per document."""

    def expand_hit(hit: Column) -> Column:
        def build_windows(length: Column) -> Column:
            starts = F.filter(
                F.sequence(hit.first, hit.last), lambda s: s + length <= F.size("words")
            )
            return F.transform(
                starts,
                lambda s: F.struct(
                    s.alias("start"), _window_text(s, length).alias("window")
                ),
            )

        return F.flatten(F.transform(hit.lengths, build_windows))

    candidate_docs = _with_words(lookup_join(texts, hits, ["key"], "inner"))
    candidate_windows = candidate_docs.select(
        "key", F.inline(F.flatten(F.transform("hits", expand_hit)))
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return (
        lookup_join(
            candidate_windows,
            windows.drop("fingerprint"),
            ["window"],
            "inner",
            spread_by="key",
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.collect_set(span).alias("spans"),
        )
        .withColumns(
            {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
        )
        .transform(_with_merged_spans)
        .select("key", "item_ids", "hit_spans")
    )


def _with_merged_spans(rows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, given independently sorted ``starts`` and ``ends``.

    A new span begins wherever a start is greater than the previous end.
    """
    starts = F.col("starts")
    ends = F.col("ends")
    gaps = F.col("gaps")
    gap_indices = F.filter(
        _index_range(F.size(starts)),
        lambda i: starts[i] > F.coalesce(F.get(ends, i - 1), F.lit(-1)),
    )
    merged_spans = F.transform(
        gaps,
        lambda first, i: F.struct(
            starts[first].alias("start"),
            ends[F.coalesce(F.get(gaps, i + 1), F.size(ends)) - 1].alias("end"),
        ),
    )
    return rows.withColumn("gaps", gap_indices).withColumn("hit_spans", merged_spans)


def _with_words(df: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumn(
        "words", F.array_remove(F.split(lowercased, SEPARATORS), "")
    ).withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _window_text(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _apply_sliding_window(
    df: DataFrame, width: int, combine: Callable[..., Column]
) -> DataFrame:
    """Aggregate ``minima`` over forward windows of ``width`` elements by repeated doubling."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        shifted = F.slice("minima", shift + 1, F.size("minima"))
        df = df.withColumn(
            "minima", F.zip_with("minima", shifted, lambda a, b: combine(a, b))
        )
        current_width += shift
    return df
