"""Tests for language identification on synthetic languages and held-out sample documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import collect_by_id, documents, generate_text
from tests.support import collect_sorted_rows
from weekwave.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from weekwave.llm.queries import document_languages

SOFT_SYLLABLES = ("la", "mi", "ne", "lu", "ama", "ile")
HARD_SYLLABLES = ("krg", "tz", "dorf", "sch", "ück", "pf")
HARD_CYRILLIC_SYLLABLES = ("крг", "ц", "дорф", "ш", "юк", "пф")
UNKNOWN_SYLLABLES = ("qx", "wy", "jov", "xu", "yb", "vaw")


@pytest.fixture(scope="module")
def training(spark):
    language_specs = [
        ("soft", SOFT_SYLLABLES),
        ("hard", HARD_SYLLABLES),
        ("hard", HARD_CYRILLIC_SYLLABLES),
        (None, UNKNOWN_SYLLABLES),
    ] * 30
    texts = [
        generate_text(seed, 5 + 2 * seed, syllables)
        for seed, (_, syllables) in enumerate(language_specs)
    ]
    return documents(
        spark,
        [*texts, None, "123"],
        langs=[*(lang for lang, _ in language_specs), "soft", "digits"],
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_identifies_language_written_in_two_scripts(spark, model):
    texts = [
        generate_text(500, 80, SOFT_SYLLABLES).upper(),
        generate_text(501, 80, HARD_SYLLABLES),
        generate_text(502, 80, HARD_CYRILLIC_SYLLABLES),
        "Lami.",
    ]
    result = collect_sorted_rows(
        identify_languages(documents(spark, texts, langs=["misleading"] * 4), model)
    )
    assert [(row[1], row[3]) for row in result] == [
        ("soft", False),
        ("hard", False),
        ("hard", False),
        ("soft", False),
    ]
    assert all(0.85 < row[2] <= 1 for row in result[:3])
    assert set(model.languages) == {"soft", "hard"}


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    docs = documents(
        spark,
        [
            generate_text(1, 80, UNKNOWN_SYLLABLES),
            "日本語のテキストです",
            None,
            "",
            "12 + 3 ²",
            generate_text(2, 80, SOFT_SYLLABLES),
        ],
    )
    result = collect_sorted_rows(identify_languages(docs, model))
    assert [row[3] for row in result] == [True] * 5 + [False]
    assert {row[1] for row in result[:2]} <= {"soft", "hard"}
    assert [row[1:3] for row in result[2:5]] == [("und", 0.0)] * 3
    conflicting_df = docs.withColumn("rejected", lit(True))
    assert (
        collect_sorted_rows(keep_identified(conflicting_df, model))
        == collect_sorted_rows(conflicting_df)[5:]
    )


def test_long_text_is_not_truncated(spark, model):
    docs = documents(spark, ["la " * 1_000_000 + generate_text(1, 500, HARD_SYLLABLES)])
    assert identify_languages(docs, model).first().lang_pred == "hard"


def test_sampled_model_is_independent_of_partitioning_and_duplicates(training):
    first, second = (
        fit_language_model(docs, 20)
        for docs in (training, training.union(training).repartition(5))
    )
    np.testing.assert_array_equal(first.centroids, second.centroids)


def test_model_without_labels_predicts_undetermined_and_accepts_prose(spark):
    docs = documents(spark, ["some words", None], langs=[None, None])
    assert collect_sorted_rows(identify_languages(docs, fit_language_model(docs))) == [
        (0, "und", 0.0, False),
        (1, "und", 0.0, True),
    ]


def test_held_out_accuracy_on_sample_data(spark, data_dir, stored_documents, is_good):
    result = collect_by_id(document_languages(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in result.items()
    )
    is_correct = [
        row.lang_pred == stored_documents[doc_id]["lang"]
        for doc_id, row in result.items()
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98
    assert (
        np.mean([result[doc_id].rejected for doc_id in is_good if is_good[doc_id]])
        <= 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = [
        "hidden" if zlib.crc32(str(i).encode()) % 4 == 2 else "seen" for i in range(20)
    ]
    texts = [
        generate_text(i, 40, HARD_SYLLABLES if lang == "hidden" else SOFT_SYLLABLES)
        for i, lang in enumerate(langs)
    ]
    documents(spark, texts, langs=langs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"seen"}
