"""Test language identification: held-out accuracy, rejection and edge cases."""

import zlib

import pytest

from editpulse.llm import queries
from editpulse.llm.language import (
    LanguageModel,
    drop_rejected,
    fit_dictionaries,
    with_language,
)
from tests.helpers import read_table_rows, collect_sorted_tuples
from tests.llm.corpora import make_documents, with_conflicting_columns

ENGLISH = "The weather was cold, and the children stayed at home to read their books."
GERMAN = (
    "Das Wetter war kalt, und die Kinder blieben zu Hause, um ihre Bücher zu lesen."
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "fr"),
        ("42", "es"),
        ("x", None),
    ]
    return LanguageModel(
        fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    )


def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_tuples(queries.document_languages(spark, str(tmp_path)))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in sorted(true_labels)
    ]
    assert all(0 <= score <= 1 and lang != "wrong" for _, _, lang, score, _ in rows)
    is_correct = [
        lang == true_labels[n] and not rejected
        for n, held_out, lang, _, rejected in rows
        if held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_training_deduplicates_and_skips_rows_without_label_or_letters(model):
    assert list(model.dictionaries) == ["en", "de"]
    assert model.dictionaries["en"].count(b"weather") == 1


def test_handles_edge_cases_and_rejects_low_margin_predictions(spark, model):
    mostly_german = ENGLISH * 200 + GERMAN * 20_000
    texts = [None, "", "12 + 3!", "Привет", "THE CHILDREN!! STAYED!!", mostly_german]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score rejected lang_pred"
    )
    assert collect_sorted_tuples(
        with_language(docs_df, model), "doc_id", "lang_pred", "rejected"
    ) == [
        (0, "und", True),
        (1, "und", True),
        (2, "und", True),
        (3, "en", True),
        (4, "en", False),
        (5, "de", False),
    ]
    assert collect_sorted_tuples(
        drop_rejected(docs_df, model), "doc_id", "rejected"
    ) == [(4, "clutter"), (5, "clutter")]


def test_single_language_model_uses_baseline_and_empty_model_rejects_all(model):
    english_only = LanguageModel({"en": model.dictionaries["en"]})
    assert (
        english_only("Привет, как дела").rejected and not english_only(ENGLISH).rejected
    )
    assert LanguageModel({})(ENGLISH) == ("und", 0, True)


def test_training_handles_shared_headers_and_numeric_padding(spark):
    # The header and texts are synthetic test data.
    header = "Home | Contact | Imprint\n" * 50
    bodies = {"en": ENGLISH, "de": GERMAN}
    rows = [
        (f"{header}{body * 40}{n}", lang)
        for lang, body in bodies.items()
        for n in range(20)
    ]
    rows.append(("1 " * 2000 + "bonjour" + " 2" * 100_000, "fr"))
    dictionaries = fit_dictionaries(
        spark.createDataFrame(rows, "text string, lang string")
    )
    for lang, body in bodies.items():
        prediction = LanguageModel(dictionaries)(body)
        assert prediction.lang_pred == lang and not prediction.rejected
        assert len(dictionaries[lang].decode()) <= 20 * (1024 + 2)
    assert dictionaries["fr"] == b" bonjour "


def test_training_limits_sample_size_and_language_count(spark):
    train_df = spark.range(500).selectExpr(
        "concat('text ', id) AS text", "string(id % 3) AS lang"
    )
    dictionaries = fit_dictionaries(train_df, sample_docs=4)
    assert [content.count(b"text") for content in dictionaries.values()] == [4, 4, 4]
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(train_df, sample_docs=4, max_languages=2)
