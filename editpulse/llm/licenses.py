"""License detection using the Dice coefficient over word bigrams and built-in Spark functions.

A license is usually a small part of its document, so passages are compared rather than whole texts.
Bigrams are computed over the whole text. A passage is any span of consecutive sentences, where a
newline also ends a sentence. Passages are scored map-side; only matches are shuffled.

Two lossless rules prune the search. First, Dice can reach t only if the intersection covers at
least t / (2 - t) of each set, which rules out most templates for a text and bounds passage size.
Second, dropping a first or last sentence that adds no template bigram never lowers the score.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.keys import document_key
from editpulse.llm.license_texts import TEMPLATES, LicenseTemplate
from editpulse.operators.skew import lookup_join
from editpulse.sources.scratch import materialize

MAX_TEMPLATE_CHARS = 2_000_000

_SENTENCE_END = r"[.!?]\s|\n"
_WORD = r"[\p{L}\p{N}]+"


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find licenses whose template matches a passage with a Dice score of at least ``min_percent``.

    Scoring ignores case, punctuation, line wrapping and the "licence"/"license" spelling. A passage
    matches only its best template, and is dropped if higher-scoring matches cover at least half of
    it, so a fragment of one license is not mistaken for a similar one. Returns ``doc_id``, the
    ``license`` and ``dice`` of the best match, and a sorted array of all ``licenses`` found. The
    best match shares the most bigrams; ties are broken by higher Dice score, then by license name.

    Unmatched, null and empty texts get null, 0 and an empty array. Rows are deduplicated on id and
    text. The templates are broadcast, so ``ValueError`` is raised if their total length exceeds
    ``MAX_TEMPLATE_CHARS`` characters.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    texts_df = docs_df.select(document_key(doc_id, text), F.col(text).alias("text"))
    candidates_df = _filter_candidates(
        texts_df, _build_template_bigrams(docs_df.sparkSession, templates), min_percent
    )
    sentence_indices = F.sequence(F.lit(0), F.size("cuts") - 2)
    matches = F.flatten(
        F.transform(sentence_indices, lambda i: _find_matches_from(i, min_percent))
    )
    # Scoring dominates the cost. Materialize its small output so executor loss does not rerun it.
    scored_df = materialize(candidates_df.select("key", F.inline(matches)))
    licenses_df = (
        _suppress_overlapping_matches(scored_df)
        .groupBy("key")
        .agg(
            F.expr("min(struct(-common, -dice, license, dice)) AS best"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    return lookup_join(
        texts_df.select("key").distinct(), licenses_df, ["key"], "left"
    ).selectExpr(
        "key.id AS doc_id",
        "best.license",
        "coalesce(best.dice, 0D) AS dice",
        "coalesce(licenses, array()) AS licenses",
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> Column:
    """Build a constant array of each template's ``license`` and distinct ``bigrams``."""
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    rows = (
        spark.range(1, numPartitions=1)
        .select(
            F.inline(
                F.from_json(
                    templates_json, "array<struct<license: string, text: string>>"
                )
            )
        )
        .select("license", F.array_distinct(_extract_bigrams("text")).alias("bigrams"))
        .collect()
    )
    bigrams_json = F.lit(json.dumps([row.asDict() for row in rows if row.bigrams]))
    return F.from_json(
        bigrams_json, "array<struct<license: string, bigrams: array<bigint>>>"
    )


def _filter_candidates(
    texts_df: DataFrame, templates: Column, min_percent: int
) -> DataFrame:
    """Keep texts that share enough bigrams with at least one of ``templates``, without a shuffle.

    Each row has the text's ordered ``bigrams``, its candidate templates' bigrams (``wanted``), the
    size of the ``longest`` candidate, and ``cuts``: the word offsets of each sentence start and of
    the end of the text.
    """

    def filter_templates(shared_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            overlap = F.size(F.array_intersect(template.bigrams, shared_bigrams))
            return _can_meet_threshold(overlap, F.size(template.bigrams), min_percent)

        return F.when(
            F.size(shared_bigrams) > 0, F.filter(templates, has_enough_overlap)
        )

    def find_sentence_boundaries(separators: Column) -> Column:
        num_words = F.size(separators) - 1
        offsets = F.sequence(F.lit(0), num_words)
        return F.filter(
            offsets,
            lambda i: (i == 0) | (i == num_words) | separators[i].rlike(_SENTENCE_END),
        )

    shared_bigrams = F.array_intersect(
        "bigrams", F.array_distinct(F.flatten(templates.bigrams))
    )
    non_empty_candidates = F.filter(
        F.array(_let(shared_bigrams, filter_templates)), lambda arr: F.size(arr) > 0
    )
    search_fields = F.struct(
        F.array_distinct(F.flatten("templates.bigrams")).alias("wanted"),
        F.array_max(
            F.transform("templates.bigrams", lambda bigrams: F.size(bigrams))
        ).alias("longest"),
        _let(F.split(F.lower("text"), _WORD), find_sentence_boundaries).alias("cuts"),
    )
    return (
        texts_df.withColumn("bigrams", _extract_bigrams("text"))
        # Use explode: a filter or plain column would be inlined and recomputed on every reference.
        .withColumn("templates", F.explode(non_empty_candidates)).select(
            "key", "bigrams", "templates", F.inline(F.array(search_fields))
        )
    )


def _find_matches_from(start_sentence: Column, min_percent: int) -> Column:
    """Find matches among the passages that begin at sentence index ``start_sentence``."""
    boundaries = F.col("cuts")
    start = boundaries[start_sentence]

    def find_matches_until(end_sentence: Column) -> Column:
        stops = F.slice(boundaries, start_sentence + 2, end_sentence - start_sentence)
        occurrences = _let(
            _slice_sentence_bigrams(start_sentence, end_sentence),
            lambda bigrams: _first_bigram_occurrences(bigrams, start, min_percent),
        )
        return _let(
            occurrences,
            lambda occurrences: _find_matches_to(
                stops, occurrences, start, min_percent
            ),
        )

    def search(leading_bigrams: Column) -> Column:
        matches = _let(
            _reach(start_sentence, leading_bigrams, min_percent), find_matches_until
        )
        return F.when(F.size(leading_bigrams) > 0, matches).otherwise(F.array())

    leading_bigrams = F.slice(
        "bigrams", start + 1, boundaries[start_sentence + 1] - start
    )
    return _let(F.array_intersect("wanted", leading_bigrams), search)


def _reach(start_sentence: Column, leading_bigrams: Column, min_percent: int) -> Column:
    """Return an upper bound on the end sentence of passages that begin at ``start_sentence``.

    Uses exponential search: the sentence count doubles until the passage is too large to match,
    its later sentences repeat all of ``leading_bigrams``, or the text ends.
    """
    num_sentences = F.size("cuts") - 1

    def probe_bound(acc: Column, exponent: Column) -> Column:
        end_sentence = F.least(
            start_sentence + F.pow(F.lit(2), exponent), num_sentences
        ).cast("int")
        size = F.size(
            F.array_distinct(_slice_sentence_bigrams(start_sentence, end_sentence))
        )
        should_stop = (
            (end_sentence == num_sentences)
            | ~_can_meet_threshold(F.col("longest"), size, min_percent)
            | (
                F.size(
                    F.array_except(
                        leading_bigrams,
                        _slice_sentence_bigrams(start_sentence + 1, end_sentence),
                    )
                )
                == 0
            )
        )
        return F.coalesce(acc, F.when(should_stop, end_sentence))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(31)), F.lit(None).cast("int"), probe_bound
    )


def _first_bigram_occurrences(
    bigrams: Column, start: Column, min_percent: int
) -> Column:
    """Return each distinct ``bigram`` in order, with the smallest ``stop`` offset that includes it.

    The list ends with the first bigram that makes a passage too large for every template.
    """
    bounded_bigrams = F.filter(
        F.array_distinct(bigrams),
        lambda _, size: _can_meet_threshold(F.col("longest"), size, min_percent),
    )
    return F.transform(
        bounded_bigrams,
        lambda bigram: F.struct(
            bigram.alias("bigram"),
            (start + F.array_position(bigrams, bigram) + 1).alias("stop"),
        ),
    )


def _find_matches_to(
    stops: Column, first_occurrences: Column, start: Column, min_percent: int
) -> Column:
    """Find matches among the passages from word offset ``start`` to each of ``stops``."""

    def prune_stops(stops: Column) -> Column:
        def adds_template_bigram(stop: Column, i: Column) -> Column:
            prev_stop = F.coalesce(F.get(stops, i - 1), start)
            return F.exists(
                first_occurrences,
                lambda occurrence: (occurrence.stop > prev_stop)
                & (occurrence.stop <= stop)
                & F.array_contains("wanted", occurrence.bigram),
            )

        return F.filter(stops, adds_template_bigram)

    def match_passage(stop: Column) -> Column:
        passage_bigrams = F.filter(
            first_occurrences, lambda occurrence: occurrence.stop <= stop
        ).bigram
        return _let(
            passage_bigrams,
            lambda bigrams: _find_best_template(bigrams, start, stop, min_percent),
        )

    return F.filter(
        F.transform(_let(stops, prune_stops), match_passage),
        lambda match: match.isNotNull(),
    )


def _find_best_template(
    passage_bigrams: Column, start: Column, stop: Column, min_percent: int
) -> Column:
    """Return the best template match for a passage, or null. Higher-scoring matches sort first."""

    def score_template(template: Column) -> Column:
        sizes = F.size(passage_bigrams), F.size(template.bigrams)
        total_size = sizes[0] + sizes[1]

        def build_match(overlap: Column) -> Column:
            dice = 2 * overlap / total_size
            fields = F.struct(
                F.array(-dice, -overlap).alias("rank"),
                template.license.alias("license"),
                start.alias("start"),
                stop.alias("stop"),
                dice.alias("dice"),
                overlap.alias("common"),
            )
            return F.when(200 * overlap >= min_percent * total_size, fields)

        overlap = F.size(F.array_intersect(template.bigrams, passage_bigrams))
        passes_size_filter = _can_meet_threshold(
            F.least(*sizes), F.greatest(*sizes), min_percent
        )
        return F.when(passes_size_filter, _let(overlap, build_match))

    return F.array_min(F.transform("templates", score_template))


def _suppress_overlapping_matches(matches_df: DataFrame) -> DataFrame:
    """Greedily accept matches by score, dropping any at least half covered by accepted ones."""

    def accept_if_uncovered(accepted: Column, match: Column) -> Column:
        def add_overlap(acc: Column, other: Column) -> Column:
            overlap = F.least(match.stop, other.stop) - F.greatest(
                match.start, other.start
            )
            return acc + F.greatest(overlap, F.lit(0))

        has_low_overlap = (
            2 * F.aggregate(accepted, F.lit(0), add_overlap) < match.stop - match.start
        )
        return F.when(has_low_overlap, F.concat(accepted, F.array(match))).otherwise(
            accepted
        )

    position_window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match = F.struct(*matches_df.drop("key").columns)
    return (
        matches_df.withColumn("is_apart", F.col("start") >= prev_max_stop)
        .withColumn("cluster", F.count_if("is_apart").over(position_window))
        .groupBy("key", "cluster")
        .agg(F.sort_array(F.collect_set(match)).alias("rivals"))
        .select(
            "key",
            F.inline(
                F.aggregate("rivals", F.slice("rivals", 1, 0), accept_if_uncovered)
            ),
        )
    )


def _can_meet_threshold(overlap: Column, size: Column, min_percent: int) -> Column:
    """Return whether ``overlap`` shared bigrams out of ``size`` can reach the Dice threshold."""
    return (200 - min_percent) * overlap.cast("bigint") >= min_percent * size.cast(
        "bigint"
    )


def _slice_sentence_bigrams(start_sentence: Column, end_sentence: Column) -> Column:
    """Return the bigrams from ``start_sentence`` (inclusive) to ``end_sentence`` (exclusive)."""
    boundaries = F.col("cuts")
    return F.slice(
        "bigrams",
        boundaries[start_sentence] + 1,
        boundaries[end_sentence] - boundaries[start_sentence] - 1,
    )


def _extract_bigrams(text: str) -> Column:
    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(next_words, lambda word, i: F.xxhash64(words[i], word))

    normalized_text = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return _let(F.regexp_extract_all(normalized_text, F.lit(_WORD), 0), hash_bigrams)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
