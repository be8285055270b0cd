"""Tests for line-level quality rules and document-level metrics."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    split_on_whitespace,
)
from weekwave.llm.quality import QualityRules, assess_quality, clean_documents
from weekwave.llm.queries import quality_verdicts


def reference_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a ", "b ", "A ", "\n", "#\t", "😀 "], k=rng.randrange(90))
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *random_texts,
        generate_text(1, 100_000),
        "again " * 100_000,
    ]
    result = collect_by_id(assess_quality(documents(spark, texts)))
    assert [result[i][1:7] for i in range(len(texts))] == [
        reference_quality_metrics(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in result.values())


def test_cleaning_removes_low_quality_lines_and_preserves_article(spark):
    article = [generate_text(1, 60), generate_text(2, 60)]
    noise_lines = [
        "Home | News | Contact",
        " Read more > ",
        "© Example. All Rights Reserved.",
        "BUY!! NOW!!",
        "no end",
    ]
    docs = documents(
        spark,
        [
            "\n".join(
                [
                    *noise_lines[:2],
                    article[0],
                    "",
                    *noise_lines[2:],
                    article[1],
                    noise_lines[0],
                ]
            )
        ],
    )
    docs = docs.withColumns({"kept": lit(False), "clean_text": lit(1)})
    row = assess_quality(docs).first()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
        row.n_dup_lines,
    ) == (2, 1, 2, 1)
    assert (row.kept, row.clean_text) == (True, "\n".join(article))
    assert clean_documents(docs).first().asDict() == docs.first().asDict() | {
        "text": "\n".join(article)
    }


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    sentence = "a" * 59 + "."
    docs = documents(spark, [f"{sentence}\n{'b' * 39}", f"{sentence}\n{'b' * 40}"])
    result = collect_by_id(
        assess_quality(
            docs,
            QualityRules(min_words=1, navigation_labels=(), boilerplate_phrases=()),
        )
    )
    assert [(result[i].base_failed, result[i].kept) for i in (0, 1)] == [
        (False, True),
        (False, False),
    ]
    assert result[0].lost_share == 0.4


def test_quality_verdicts_match_stored_labels(
    spark, data_dir, stored_documents, is_good
):
    result = collect_by_id(quality_verdicts(spark, data_dir))
    assert all(
        result[doc_id][1:7] == reference_quality_metrics(row["text"])
        for doc_id, row in stored_documents.items()
    )
    good_verdicts = [
        result[doc_id].kept
        for doc_id in is_good
        if is_good[doc_id] and not result[doc_id].base_failed
    ]
    bad_verdicts = [result[doc_id].kept for doc_id in is_good if not is_good[doc_id]]
    assert sum(good_verdicts) >= 0.98 * len(good_verdicts)
    assert sum(bad_verdicts) <= 0.05 * len(bad_verdicts)


def test_cleaning_runs_in_one_pass_without_shuffles_or_python_udfs(spark, data_dir):
    plan = get_executed_plan(quality_verdicts(spark, data_dir).filter("kept"))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("split(") == 1
