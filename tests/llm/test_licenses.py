"""Test license detection on synthetic documents against Dice coefficients computed in Python."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from editpulse.llm import queries
from editpulse.llm.license_texts import TEMPLATES, LicenseTemplate
from editpulse.llm.licenses import MAX_TEMPLATE_CHARS, scan_licenses
from tests.helpers import read_table_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

PROSE = "Some words of the author, who has nothing to say on the matter.\n"


def bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


TEMPLATE_BIGRAMS = [
    (template.license, bigrams(template.text)) for template in TEMPLATES
]


def best_by_brute_force(passage: str) -> tuple[str | None, float]:
    candidate = bigrams(passage)
    neg_dice, _, license = min(
        (
            -2 * len(candidate & reference) / (len(candidate) + len(reference)),
            -len(candidate & reference),
            license,
        )
        for license, reference in TEMPLATE_BIGRAMS
    )
    return (license, -neg_dice) if -neg_dice >= 0.8 else (None, 0)


def test_size_bounds_and_sentence_filter_preserve_all_matches(spark):
    rng, texts = random.Random(0), []
    for template in TEMPLATES * 3:
        sampled_words = [
            word for word in re.findall(r"\w+", template.text) if rng.random() > 0.04
        ]
        noise_words = [
            f"x{n}" for n in range(rng.randrange(len(sampled_words) * 2 // 3 + 1))
        ]
        texts.append(
            " ".join(
                sampled_words[
                    : rng.randint(len(sampled_words) // 2, 2 * len(sampled_words))
                ]
                + noise_words
            )
        )
    expected = [(n, *best_by_brute_force(text)) for n, text in enumerate(texts)]
    assert 0.2 < sum(row[1] is not None for row in expected) / len(texts) < 0.8
    assert (
        collect_sorted_tuples(
            scan_licenses(make_documents(spark, texts)), "doc_id", "license", "dice"
        )
        == expected
    )


def test_detects_templates_embedded_as_rewrapped_comments(spark):
    texts = [
        PROSE * 3
        + textwrap.indent(textwrap.fill(template.text.upper(), 60), " * ")
        + "\n"
        + PROSE
        for template in TEMPLATES
    ]
    actual = collect_sorted_tuples(
        scan_licenses(make_documents(spark, texts)), "doc_id", "license"
    )
    assert actual == list(enumerate(template.license for template in TEMPLATES))


def scan_by_sliding_windows(text: str) -> tuple[str | None, float, list[str]]:
    words, boundaries = [], {0}
    for sentence in re.split(r"[.!?]\s|\n", text.lower()):
        words += re.findall(r"[^\W_]+", sentence)
        boundaries.add(len(words))
    scored_windows = []
    for start, stop in combinations(sorted(boundaries), 2):
        candidate = set(pairwise(words[start:stop]))
        best_match = min(
            (
                -2 * len(candidate & reference) / (len(candidate) + len(reference)),
                -len(candidate & reference),
                license,
            )
            for license, reference in TEMPLATE_BIGRAMS
        )
        scored_windows.append((*best_match, start, stop))
    matches, covered_positions = [], []
    for neg_dice, neg_overlap, license, start, stop in sorted(scored_windows):
        if (
            -neg_dice >= 0.8
            and 2 * sum(start <= pos < stop for pos in covered_positions) < stop - start
        ):
            matches.append((neg_overlap, neg_dice, license))
            covered_positions += range(start, stop)
    _, neg_dice, license = min(matches, default=(0, 0, None))
    return license, -neg_dice, sorted({match[2] for match in matches})


def full_license_text(license: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == license),
        key=len,
    )


def test_adjacent_licenses_and_interrupted_clauses_match_sliding_window_scan(spark):
    # The notices and their corruptions are synthetic test data.
    other_licenses = ["BSD-3-Clause", "BSD-2-Clause", "Apache-2.0"]
    texts = [
        full_license_text("MIT") + "\nlibsample\nBy Ann\n" + full_license_text(name)
        for name in other_licenses
    ]
    for gap in ["3. <deleted>\n4. ", "(omitted)\n" * 40, "All rights reserved.\n"]:
        texts.append(
            full_license_text("BSD-3-Clause").replace("Neither", gap + "Neither")
        )
    rng = random.Random(0)
    for _ in range(30):
        templates = rng.choices(TEMPLATES[:14], k=2) + rng.choices(TEMPLATES, k=2)
        lines = [
            line
            for template in rng.sample(templates, 4)
            for line in textwrap.wrap(template.text, 60)
        ]
        separators = rng.choices(
            ["\n", " ", " x\n", "\n1. 2. 3. ", "\n" + PROSE], [12, 2, 2, 2, 1], k=99
        )
        texts.append(
            "".join(
                line + sep
                for line, sep in zip(lines, separators)
                if rng.random() > 0.05
            )
        )
    actual = collect_sorted_tuples(scan_licenses(make_documents(spark, texts)))
    assert [row[3] for row in actual[:6]] == [
        *([name, "MIT"] for name in other_licenses),
        ["BSD-3-Clause"],
        ["BSD-3-Clause"],
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
    ]
    assert actual == [
        (n, *scan_by_sliding_windows(text)) for n, text in enumerate(texts)
    ]


def test_templates_match_exactly_regardless_of_line_wrapping(spark):
    cases = [
        (
            "By Ann and contributors. All\nrights reserved.",
            "LicenseRef-All-Rights-Reserved",
        )
    ]
    for license, text in TEMPLATES:
        words = text.split()
        cases.append(("\n".join(words), license))
        for n in range(1, len(words)):
            cases.append(
                (
                    f"{PROSE}{' '.join(words[:n])}\n{' '.join(words[n:])}\n{PROSE}",
                    license,
                )
            )
    actual = collect_sorted_tuples(
        scan_licenses(make_documents(spark, [text for text, _ in cases]))
    )
    assert actual == [
        (n, license, 1, [license]) for n, (_, license) in enumerate(cases)
    ]


def test_handles_edge_cases_and_multiple_notices(spark):
    two_notices = (
        PROSE * 20_000
        + "By Ann. All rights reserved. Released under the MIT Licence. Bye."
    )
    texts = [
        two_notices,
        two_notices,
        "All rights reserved",
        "She has a licence to drive.",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents(spark, texts, ids=[0, 0, None, *range(1, len(texts) - 2)])
    licenses_df = scan_licenses(
        with_conflicting_columns(docs_df, "key license words place")
    )
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert collect_sorted_tuples(licenses_df) == [
        (None, all_rights_reserved, 1, [all_rights_reserved]),
        (0, "MIT", 1, [all_rights_reserved, "MIT"]),
        *((n, None, 0, []) for n in range(1, len(texts) - 2)),
    ]


def test_accepts_custom_templates_within_size_limit(spark):
    docs_df = make_documents(spark, ["Share it freely"])
    tied_templates = [LicenseTemplate(name, "share it freely") for name in "BA"]
    assert collect_sorted_tuples(scan_licenses(docs_df, tied_templates), "license") == [
        ("A",)
    ]
    assert collect_sorted_tuples(scan_licenses(docs_df, []), "license") == [(None,)]
    with pytest.raises(ValueError, match="more than"):
        scan_licenses(
            docs_df, [LicenseTemplate("Huge", "x" * (MAX_TEMPLATE_CHARS + 1))]
        )


def test_document_licenses_query_detects_license_lines_in_corpus(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        licenses = {best_by_brute_force(line)[0] for line in row["text"].split("\n")}
        expected.append((row["doc_id"], sorted(licenses - {None})))
    assert any(licenses for _, licenses in expected)
    assert (
        collect_sorted_tuples(
            queries.document_licenses(spark, data_dir), "doc_id", "licenses"
        )
        == expected
    )
